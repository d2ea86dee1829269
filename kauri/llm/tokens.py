"""Token counts by byte-pair merging with a heap and a linked list.

A piece of text starts as a linked list of its bytes. The adjacent pair that the vocabulary merges
first is popped from a heap again and again, until no pair is left to merge. Each merge makes one
symbol out of two, so the count is the number of bytes less the number of merges; the tokens'
identifiers are never looked up.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into pieces that are merged on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Pieces whose count one task remembers at a time.
REMEMBERED = 400_000


@dataclass(frozen=True)
class Merges:
    """The rank of every pair that the vocabulary merges, and the strings it treats as one token."""

    ranks: dict[tuple[bytes, bytes], int]
    special: tuple[str, ...]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in printable)
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> Merges:
    """Read a byte-level ``tokenizer.json`` on the driver; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_letters()
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"])
    ranks = {tuple(bytes(letters[c] for c in side) for side in pair): rank for rank, pair in enumerate(pairs)}
    return Merges(ranks, tuple(token["content"] for token in content.get("added_tokens", [])))


def count_merged(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Symbols left of ``piece`` after all merges, in time n log n for n bytes."""
    symbols: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    before, after = list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))
    heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    left = len(piece)

    def push(i: int, j: int) -> None:
        if i >= 0 and j < len(symbols) and (rank := ranks.get((symbols[i], symbols[j]))) is not None:
            heapq.heappush(heap, (rank, i, symbols[i], symbols[j]))

    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
            continue  # one of the two has been merged with another neighbour since
        symbols[i], symbols[j] = a + b, None
        after[i] = after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
        left -= 1
        push(before[i], i)
        push(i, after[i])
    return left


class _Counts(dict):
    """Token counts of the pieces seen lately: once full, only those met again are carried over."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        super().__init__()
        self.ranks, self.earlier = ranks, {}

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        n = self.earlier.get(piece) or count_merged(piece.encode("utf-8", "surrogatepass"), self.ranks)
        self[piece] = n
        return n


def token_counter(merges: Merges):
    """A function from a text to its number of tokens, which remembers the pieces it has merged."""
    counts = _Counts(merges.ranks)
    special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None

    def count(text: str) -> int:
        parts = special.split(text) if special else [text]
        return len(parts) - 1 + sum(counts[piece] * n for part in parts for piece, n in Counter(PIECES.findall(part)).items())

    return count


def token_count(merges: Merges, spark) -> Column:
    """A function of a text column: its number of tokens, with no token added at either end.

    Strings of special tokens inside a text count as one token each. Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(merges)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(shared.value)
        for batch in texts:
            yield pd.Series([counter(text) if text else 0 for text in batch], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer_path`` names a byte-level ``tokenizer.json``; by default ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names. Null texts count as empty. Repeated rows are counted one by one.
    """
    merges = read_merges(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(merges, docs.sparkSession)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
