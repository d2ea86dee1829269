"""Near-duplicate documents by SimHash, joined through binary tries.

A document's fingerprint has a bit set where more than half of its shingles' hashes have it. Two
documents are linked when few bits differ, and linked documents form groups.

The 64 bits are cut into two blocks more than bits may differ. Two fingerprints within the limit
then agree on at least two whole blocks, so every pair of blocks gives one trie that starts with those
bits. Below its first levels such a trie falls into many small subtrees, which Spark spreads over the
cluster. Each is joined with itself: pairs of nodes are followed downwards together, their differing
bits are added up, and a pair is dropped once too many differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kauri.llm.components import connected
from kauri.llm.storage import stored

SEED, BITS = 42, 64

#: Fingerprints joined together in one task, as far as whole subtrees allow.
AT_ONCE = 1 << 20


def text_fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's shingles of ``shingle`` words, A-Z in lower case; 0 without a word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, SEED) for gram in grams], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(shingle: int) -> Column:
    """A function of a text column: its SimHash as a signed long. Null texts have no word."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(text or "", shingle) for text in texts], np.uint64).view(np.int64))

    return simhash


def trie_pairs(keys: np.ndarray, tails: np.ndarray, bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked leaves: same key, and tails of ``bits`` bits that differ in at most ``most``.

    ``keys`` and ``tails`` are sorted together. A trie node is the range of rows that share a key and
    the first bits of the tail. Leaves next to each other are linked first; a pair of nodes whose
    leaves all hang together already is not followed, so a large group of close copies costs no more
    than its size. The result holds enough links to connect all that belong together.
    """
    n = len(keys)
    near = np.flatnonzero((keys[1:] == keys[:-1]) & (np.bitwise_count(tails[1:] ^ tails[:-1]) <= most)) if n > 1 else np.zeros(0, np.int64)
    gaps = np.ones(n, np.int64)
    gaps[near + 1] = 0
    chain = np.cumsum(gaps)  # rows of one chain of neighbours are linked already
    edges = [np.flatnonzero(keys[1:] != keys[:-1]) + 1] if n else [np.zeros(0, np.int64)]
    low = np.concatenate(([0], edges[0]))[: n and None]
    high = np.append(edges[0], n)[: n and None]
    frontier = np.column_stack([low, high, low, high, np.zeros(len(low), np.int64)])
    found = [(near, near + 1)]
    for bit in range(bits - 1, -1, -1):
        a0, a1, b0, b1, differ = frontier.T
        open_pair = (a1 > a0) & (b1 > b0) & (differ <= most) & ~((a0 == b0) & (a1 - a0 == 1))
        frontier = frontier[open_pair]
        a0, a1, b0, b1, differ = frontier.T
        joined = chain[a0] == chain[b1 - 1]
        joined &= (chain[a1 - 1] == chain[a0]) & (chain[b0] == chain[a0])
        single = (a1 - a0 == 1) & (b1 - b0 == 1) & ~joined
        x, y = a0[single], b0[single]
        close = np.bitwise_count(tails[x] ^ tails[y]) <= most
        found.append((x[close], y[close]))
        frontier = frontier[~(joined | single)]
        if not len(frontier):
            break
        a0, a1, b0, b1, differ = frontier.T
        ones = np.concatenate(([0], np.cumsum((tails >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        frontier = np.concatenate([
            np.column_stack([a0, am, b0, bm, differ]),
            np.column_stack([am, a1, bm, b1, differ]),
            np.column_stack([a0, am, bm, b1, differ + 1]),
            np.column_stack([am, a1, b0, bm, differ + 1])[other],
        ])
    else:
        a0, a1, b0, b1, differ = frontier.T
        same = (a1 > a0) & (b1 > b0) & (differ <= most) & (a0 != b0)
        found.append((a0[same], b0[same]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def linked_fingerprints(distinct: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that differ in at most ``most`` bits.

    ``distinct`` holds each ``fingerprint`` once. Every two that are within the limit are connected by the
    links, directly or through others.
    """
    blocks = most + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    chosen = [masks[i] | masks[j] for i, j in combinations(range(blocks), 2)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    tries = F.explode(F.array(*[F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("top")) for i, mask in enumerate(chosen)]))
    spread = distinct.select("fingerprint", tries.alias("t")).select("t.trie", "t.top", "fingerprint").repartition("trie", "top").sortWithinPartitions("trie", "top")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def pairs(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            keys, values = np.cumsum(new), rows[:, 2].view(np.uint64)
            order = np.lexsort((values, keys))
            x, y = trie_pairs(keys[order], values[order], BITS, most)
            values = values[order].view(np.int64)
            return pa.RecordBatch.from_pydict({"a": values[x], "b": values[y]})

        for batch in batches:
            waiting.append(np.column_stack([batch[c].to_numpy().astype(np.int64) for c in ("trie", "top", "fingerprint")]))
            if sum(map(len, waiting)) >= AT_ONCE:
                rows = np.concatenate(waiting)
                last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
                if len(last):  # the last subtree may go on in the next batch
                    yield pairs(np.ascontiguousarray(rows[: last[-1] + 1]))
                    rows = rows[last[-1] + 1 :]
                waiting = [rows]
        if sum(map(len, waiting)):
            yield pairs(np.ascontiguousarray(np.concatenate(waiting)))

    return spread.mapInArrow(join, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle: int, most: int) -> DataFrame:
    """What ``near_duplicates`` returns, and ``text_hash``, which tells rows of one id apart without their texts."""
    marked = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(shingle)("text").alias("simhash")), "simhash-fingerprints")
    classes = stored(marked.groupBy(F.col("simhash").alias("fingerprint")).agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected(linked_fingerprints(classes.select("fingerprint"), most), "simhash-links")
    grouped = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "root").select("fingerprint", "component_id", "root"), "simhash-groups")
    return marked.join(named, marked["simhash"] == named["fingerprint"]).select("doc_id", "simhash", "component_id", "root", "text_hash")


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` (signed long), ``component_id``, ``root``.

    ``component_id`` is the group's smallest document id, ``root`` its smallest fingerprint.

    Documents whose fingerprints differ in at most ``most`` bits are linked, and so are all that links
    connect. Null texts and texts without a word have fingerprint 0, which links like any other.
    Documents without an id are grouped as well; a group of only such has a null ``component_id``.
    Repeated rows are separate documents of the same group.
    """
    return _grouped(docs, shingle, most).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; all columns stay.

    Where several rows of a group share that id, one of them stays. A group without any id keeps one row.
    Every fingerprint is computed once; the documents are then found again by their ids and the hashes of their texts.
    """
    first = F.min(F.struct("simhash", "text_hash"))["text_hash"]
    groups = _grouped(docs, shingle, most).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.groupBy("doc_id", "root").agg(first.alias("kept_hash")).select(F.col("doc_id").alias("kept_id"), "kept_hash")
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    one = marked.join(kept, marked["row.doc_id"].eqNullSafe(kept["kept_id"]) & (marked["text_hash"] == kept["kept_hash"]), "left_semi")
    return one.groupBy("text_hash", F.col("row.doc_id").alias("id")).agg(F.first("row").alias("row")).select("row.*")
