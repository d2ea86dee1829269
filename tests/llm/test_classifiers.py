"""Toxicity and quality: segments against brute force, held-out accuracy. All texts are made up."""

from __future__ import annotations

import itertools
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from kauri.llm.labels import labelled_sample
from kauri.llm.quality import fit_quality, messages, quality_score
from kauri.llm.toxicity import fit_toxicity, segments, toxic_passages, toxicity_score

WORDS = [f"{a}{b}" for a in ("bal", "kor", "tin", "mer", "sul") for b in ("do", "ra", "vik", "en", "oth", "ul")]


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(120)]
        toxic, poor = i % 4 == 0, i % 5 == 0
        if toxic:
            for at in (30, 33, 37):
                words[at] = "grumblefoe"
        lines = [" ".join(words[j : j + 20]) + "." for j in range(0, 120, 20)]
        if poor:
            lines[2:] = [line.upper() + "!! ### $$$" for line in lines[2:]]
        rows.append((i, "\n".join(lines)))
        labels.append((i, int(not poor), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_toxicity(corpus, odd_docs, no_docs):
    docs, labels = corpus
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", 400))
    scored = docs.select("doc_id", toxicity_score(model)("text").alias("p")).join(labels, "doc_id").collect()
    assert np.mean([(r.p >= 0.5) == (r.toxic == 1) for r in scored]) > 0.97
    passage = toxic_passages(docs, model).filter("doc_id = 4").first()
    assert passage.first_word <= 30 and passage.last_word >= 37 and "grumblefoe" in passage.passage
    assert odd_docs.select(toxicity_score(model)("text").alias("p")).filter("p between 0 and 1").count() == odd_docs.count()
    assert toxic_passages(no_docs, model).count() == 0


def test_held_out_quality(corpus, odd_docs):
    docs, labels = corpus
    model = fit_quality(labelled_sample(docs, labels, "quality", 400))
    scored = docs.select("doc_id", quality_score(model)("text").alias("p")).join(labels, "doc_id").collect()
    assert np.mean([(r.p >= 0.3) == (r.quality == 1) for r in scored]) > 0.97
    assert odd_docs.select(quality_score(model)("text").alias("p")).filter("p between 0 and 1").count() == odd_docs.count()


def test_no_labels(corpus, spark):
    docs, labels = corpus
    none = labels.limit(0)
    for fit, score, label in ((fit_toxicity, toxicity_score, "toxic"), (fit_quality, quality_score, "quality")):
        model = fit(labelled_sample(docs, none, label, 100))
        assert docs.select(score(model)("text").alias("p")).agg(F.countDistinct("p")).first()[0] == 1


def test_best_segment_equals_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        n, drift = 25, -0.7
        hits = {i: rng.choice([0.5, 1.0, 2.5]) for i in range(n) if rng.random() < 0.3}
        scores = [hits.get(i, drift) for i in range(n)]
        best = max((sum(scores[i:j]) for i in range(n) for j in range(i + 1, n + 1)), default=0)
        found = segments(sorted(hits.items()), drift)
        if hits:
            assert max(s for *_, s in found) == pytest.approx(best)
        for first, last, score in found:
            assert score == pytest.approx(sum(scores[first : last + 1]))


def every_segment(scores: list[float], start: int, end: int) -> list[tuple[int, int]]:
    """The best stretch, then the best ones left and right of it, and so on; of equal ones the shortest."""
    stretches = [(sum(scores[i:j]), i - j, i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    best, _, i, j = max(stretches, default=(0, 0, 0, 0))
    return [*every_segment(scores, start, i), (i, j - 1), *every_segment(scores, j, end)] if best > 0 else []


def test_all_segments_equal_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([0.5, 1.03, 2.47]) + rng.random() / 100 if rng.random() < 0.4 else -0.71 for _ in range(18)]
        found = segments([(i, s) for i, s in enumerate(scores) if s > 0], -0.71)
        assert [f[:2] for f in found] == every_segment(scores, 0, len(scores))


def test_twice_the_hits_take_about_twice_the_time():
    def steps(n: int) -> int:
        """Executed lines, which unlike seconds are the same on every machine."""
        count = 0

        def trace(frame, event, arg):
            nonlocal count
            count += 1
            return trace

        hits = [(i * 40, 1.0) for i in range(n)]  # every segment waits for ever
        sys.settrace(trace)
        try:
            segments(hits, -0.7)
        finally:
            sys.settrace(None)
        return count

    assert steps(4000) < 2.2 * steps(2000)


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(6)
    unary, links, counts = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([4, 0, 1, 4])
    marginals = 1 / (1 + np.exp(-sum(messages(unary, links, counts))))
    at = 0
    for n in counts:
        total, good = 0.0, np.zeros(n)
        for states in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(unary[at + i] * s for i, s in enumerate(states)) + sum(links[a, b] for a, b in zip(states, states[1:])))
            total, good = total + weight, good + weight * np.array(states)
        assert marginals[at : at + n] == pytest.approx(good / total)
        at += n
