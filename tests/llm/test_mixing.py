"""Source mixing against targets worked out by repeated resharing. All rows are made up."""

from __future__ import annotations

import pytest

from kauri.llm import mixing
from kauri.llm.mixing import mix_sources, repeat_documents


def reshared(sizes: dict, weights=(1, 2, 3), repeats=3) -> dict:
    """Targets by the rule as stated: share by weight, stop at the limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if rest * weight[s] / total > repeats * sizes[s]}
        if not full:
            return target | {s: rest * weight[s] / total for s in open_}
        for s in full:
            target[s] = repeats * sizes[s]
        rest, open_ = rest - sum(target[s] for s in full), open_ - full
    return target


def test_targets_and_taken_words(spark):
    sizes = {"a": [700, 50, 3], "b": [10], "c": [40, 40], "é": [5000, 1, 1], None: [9]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, block_words=64).collect()
    want = reshared({s: sum(n) for s, n in sizes.items()})
    for source, target in want.items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target)
        assert sum(r.taken for r in mine) == int(target + 1e-9)
    assert all(r.taken <= 3 * r.size for r in got)
    assert sorted(got) == sorted(mix_sources(docs, block_words=64).collect())


def unevenness(docs) -> float:
    """How far the share of a source in any stretch of 100 turns lies from its share of all of them, at most."""
    turns = sorted((slot, r.source) for r in mix_sources(docs, block_words=8).collect() for slot in r.slots)
    sources = [source for _, source in turns]
    stretches = [sources[i : i + 100] for i in range(0, len(sources) - 100, 7)]
    return max(abs(stretch.count(s) / 100 - sources.count(s) / len(sources)) for stretch in stretches for s in set(sources))


def test_every_stretch_of_the_mix_is_close_to_the_shares(spark, monkeypatch):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('w ', 8) as text", "array('a', 'b', 'b', 'c')[id % 4] as source")
    assert unevenness(docs) < 0.06
    monkeypatch.setattr(mixing, "STEP", 1)  # without the golden-ratio step the sources come one after the other
    assert unevenness(docs) > 0.3


def test_whole_documents_come_in_the_order_of_the_mix(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "repeat('w ', 2048) as text", "array('a', 'b', 'c')[id % 3] as source")
    turns = {r.doc_id: list(r.slots)[: r.copies] for r in mix_sources(docs).collect()}
    order = [r.doc_id for r in repeat_documents(docs).collect()]
    assert sorted(order) == sorted(doc for doc, slots in turns.items() for _ in slots)
    seen, last = dict.fromkeys(turns, 0), -1
    for doc in order:
        slot = turns[doc][seen[doc]]
        assert slot >= last
        seen[doc], last = seen[doc] + 1, slot


def test_odd_rows(odd_docs, no_docs):
    got = mix_sources(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r.taken == 0 for r in got if r.size == 0)
    assert mix_sources(no_docs).count() == 0
    assert repeat_documents(odd_docs).columns == odd_docs.columns
    assert repeat_documents(no_docs).count() == 0
