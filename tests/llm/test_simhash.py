"""SimHash groups against brute force. All rows are made up."""

from __future__ import annotations

import numpy as np
import xxhash

from kauri.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicates, text_fingerprint
from kauri.llm.components import connected


def test_fingerprint_by_hand():
    text = "The cat\tsat ON the mat"
    grams = ["the cat sat on", "cat sat on the", "sat on the mat"]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    assert text_fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert text_fingerprint("", 4) == 0 == text_fingerprint(" \n", 4)


def test_components_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    values = set(rng.integers(0, 2**63, 200, dtype=np.uint64).tolist())
    for value in list(values)[:60]:
        for _ in range(6):
            value ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False))
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    links = linked_fingerprints(spark.createDataFrame([(int(x),) for x in signed], "fingerprint long"), 4)
    roots = {r.node: r.root for r in connected(links, "test-links").collect()}
    parent = {int(x): int(x) for x in signed}

    def find(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    close = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None, :]) <= 4
    for i, j in zip(*np.nonzero(close), strict=True):
        a, b = sorted((find(int(signed[i])), find(int(signed[j]))))
        parent[b] = a
    assert {x: roots.get(x, x) for x in parent} == {x: find(x) for x in parent}


def test_odd_rows(odd_docs, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.doc_id in (2, 3, 4)} == {2}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.root for r in got})
    assert near_duplicates(no_docs).count() == 0 == drop_near_duplicates(no_docs).count()


def test_documents_are_fingerprinted_once(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (3, "p q r s t u v"), (3, "k l m n o"), (None, "w x y z")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted({(1, "a b c d e f"), (3, "p q r s t u v"), (3, "k l m n o"), (None, "w x y z")}, key=str)
    assert "EvalPython" not in kept._jdf.queryExecution().toString()
