"""Toxic passages found as maximum-scoring segments of a document's words.

Every word carries its log-odds of standing in toxic rather than clean documents, estimated with an
informative Dirichlet prior; all other words pull the score down a little. One linear scan finds
all segments whose score cannot be raised by growing or shrinking them. How high such segments
climb in clean text follows an extreme-value law, which turns each score into the number of equally
high segments to expect by chance, and a document's segments into one probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kauri.llm.storage import stored

WORDS = re.compile(r"\w+")

#: A word that is too rare to judge is scored by its first letters, marked with a character no word has.
STEM, MARK = 5, "*"

#: Pseudo-counts of the prior, as a share of what was counted, and the least log-odds and standard score of a toxic word.
PRIOR_SHARE, LEAST_ODDS, LEAST_Z = 0.05, 2.5, 2.4

#: Words whose score is remembered in one task before it starts afresh.
REMEMBERED = 500_000


COUNTS = ("clean0", "toxic0", "clean1", "toxic1")


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the score of every other word, and the extreme-value and logistic constants."""

    weights: dict[str, float]
    drift: float
    decay: float
    scale: float
    slope: float
    intercept: float


class _Scores(dict):
    """Scores of whole words, looked up by word, then by stem; 0 marks an ordinary word."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        score = self.weights.get(word) or (self.weights.get(word[:STEM] + MARK, 0.0) if len(word) > STEM else 0.0)
        self[word] = score
        return score


def segments(hits: Iterable[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in one pass.

    ``hits`` are the words with a positive score, in order; each word between them scores ``drift``.
    Candidates wait on a stack with the running total before and after them. A new one joins an
    earlier one when the stretch from there to here scores more than either alone. Each candidate knows the nearest
    one below it that starts from a lower total, the only one it could join, so the
    time grows with the number of hits.
    """
    stack: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for place, score in hits:
        total += drift * (place - at)
        low, high, first = total, total + score, place
        total, at = high, place + 1
        lower = len(stack) - 1
        while lower >= 0:
            if stack[lower][0] >= low:
                lower = stack[lower][4]
            elif stack[lower][1] >= high:
                break
            else:
                low, _, first, _, below = stack[lower]
                del stack[lower:]
                lower = below
        stack.append((low, high, first, place, lower))
    return [(first, last, high - low) for low, high, first, last, _ in stack]


def _found(text: str, scores: _Scores, drift: float) -> tuple[int, list[tuple[int, int, float]]]:
    words = WORDS.findall(text.lower())
    return len(words), segments([(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s], drift)


def _evidence(n: int, found: Iterable[float], decay: float, scale: float) -> float:
    """Minus the log of the expected number of such segments by chance, added up over the significant ones."""
    chance = math.log(scale * max(n, 1))
    strengths = [decay * score - chance for score in found] or [-chance]
    return sum(x for x in strengths if x > 0) or max(strengths)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each fold and label each word and stem occurs, summed over a task."""
    counts = {column: Counter() for column in COUNTS}
    for batch in batches:
        for text, label, fold in zip(*(batch[c].to_pylist() for c in ("text", "label", "fold")), strict=True):
            words = set(WORDS.findall(text.lower()))
            counts[f"{'toxic' if label else 'clean'}{fold}"].update(words | {w[:STEM] + MARK for w in words if len(w) > STEM})
    names = list(set().union(*counts.values()))
    yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string())} | {c: pa.array([n[x] for x in names], pa.int64()) for c, n in counts.items()})


def _word_weights(counted: DataFrame, folds: tuple[int, ...]) -> dict[str, float]:
    """Log-odds of the words that stand out in the toxic documents of ``folds``, with a Dirichlet prior from all of them."""
    clean, toxic = (sum((F.col(f"{label}{fold}") for fold in folds), F.lit(0)) for label in ("clean", "toxic"))
    counts = counted.select("feature", clean.alias("clean"), toxic.alias("toxic"))
    all_clean, all_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not all_toxic or not all_clean:
        return {}
    prior, all_prior = PRIOR_SHARE * (F.col("clean") + F.col("toxic")), PRIOR_SHARE * (all_clean + all_toxic)
    odds = lambda column, everything: F.log((F.col(column) + prior) / (everything + all_prior - F.col(column) - prior))
    log_odds = odds("toxic", all_toxic) - odds("clean", all_clean)
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    return dict(counts.filter("toxic > 0 and clean + toxic > 0").select("feature", log_odds.alias("weight")).filter((log_odds >= LEAST_ODDS) & (log_odds / spread >= LEAST_Z)).collect())


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn word scores from all of a labelled sample, and the calibration crosswise from its two folds.

    ``labelled`` comes from ``labels.labelled_sample`` and is bounded by its parameter. For the
    calibration each fold is scored with words learnt from the other one, as unseen documents are.
    With no toxic or no clean example the model gives every document the same probability.
    """
    sample = stored(labelled, "toxicity-sample")
    counted = sample.mapInArrow(_count_features, "feature string, " + ", ".join(f"{c} long" for c in COUNTS))
    counted = stored(counted.groupBy("feature").agg(*[F.sum(c).alias(c) for c in COUNTS]), "toxicity-words")
    weights, others = _word_weights(counted, (0, 1)), {0: _word_weights(counted, (1,)), 1: _word_weights(counted, (0,))}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = {fold: _Scores(w) for fold, w in others.items()}
        for batch in batches:
            rows = []
            for text, label, fold in zip(batch["text"], batch["label"], batch["fold"], strict=True):
                words = WORDS.findall(text.lower())
                hits = [s for s in map(scores[fold].__getitem__, words) if s]
                rows.append((label, len(words), len(hits), float(sum(hits))))
            yield pd.DataFrame(rows, columns=["label", "words", "hits", "weight"])

    seen = sample.mapInPandas(scan, "label int, words long, hits long, weight double").groupBy("label").agg(F.sum("words"), F.sum("hits"), F.sum("weight"), F.count("*"))
    by_label = {r[0]: r[1:] for r in seen.collect()}
    words0, hits0, weight0, docs0 = by_label.get(0, (0, 0, 0.0, 0))
    words1, hits1, _, docs1 = by_label.get(1, (0, 0, 0.0, 0))
    if not weights or not docs0 or not docs1:
        return ToxicityModel({}, -0.1, 1.0, 1.0, 0.0, math.log((docs1 + 0.5) / (docs0 + 0.5)))
    rate0, rate1 = (hits0 + 1) / (words0 + 2), (hits1 + 1) / (words1 + 2)
    drift = min(-1e-3, math.log((1 - rate1) / (1 - rate0)))
    typical = weight0 / hits0 if hits0 else float(np.mean(list(weights.values())))
    decay = _positive_root(lambda d: rate0 * math.exp(d * typical) + (1 - rate0) * math.exp(d * drift) - 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = {fold: _Scores(w) for fold, w in others.items()}
        for batch in batches:
            found = [_found(text, scores[fold], drift) for text, fold in zip(batch["text"], batch["fold"], strict=True)]
            yield pd.DataFrame({
                "label": batch["label"],
                "words": [n for n, _ in found],
                "found": [[s for *_, s in f] for _, f in found],
            })

    seen = sample.mapInPandas(score, "label int, words long, found array<double>").toPandas()
    clean = seen[seen["label"] == 0]
    by_chance = sum(n * math.exp(-decay * max(f, default=0.0)) for n, f in zip(clean["words"], clean["found"], strict=True))
    scale = len(clean) / max(1e-9, by_chance)
    evidence = np.array([_evidence(n, f, decay, scale) for n, f in zip(seen["words"], seen["found"], strict=True)])
    slope, intercept = _logistic(evidence, seen["label"].to_numpy())
    return ToxicityModel(weights, drift, decay, scale, slope, intercept)


def _positive_root(f) -> float:
    """The root above 0 of a convex function that is 0 and falling at 0."""
    high = 1.0
    while f(high) <= 0 and high < 1e3:
        high *= 2
    low = 0.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if f(middle) <= 0 else (low, middle)
    return high


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one value, by Newton's method with a small ridge."""
    values, w = np.column_stack([np.clip(x, -20, 60), np.ones(len(x))]), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(values @ w, -30, 30)))
        curve = (values * (p * (1 - p))[:, None]).T @ values + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, values.T @ (y - p) - 1e-2 * w), -2, 2)
    return max(0.0, float(w[0])), float(w[1])


def toxicity_score(model: ToxicityModel) -> Column:
    """A function of a text column: the probability that the document is toxic.

    Null and empty texts hold no words and get the lowest probability the model gives. Texts of any
    length are read to their end.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = _Scores(model.weights)
        for batch in texts:
            out = []
            for text in batch:
                n, found = _found(text or "", scores, model.drift)
                x = min(60.0, max(-20.0, _evidence(n, [s for *_, s in found], model.decay, model.scale))) if n else -20.0
                out.append(1 / (1 + math.exp(-min(30.0, max(-30.0, model.slope * x + model.intercept)))))
            yield pd.Series(out, dtype="float64")

    return score


def toxic_passages(docs: DataFrame, model: ToxicityModel, most_by_chance: float = 0.05) -> DataFrame:
    """Every significant passage: ``doc_id``, ``first_word``, ``last_word``, ``score``, ``by_chance``, ``passage``.

    A passage is significant if clean text of the document's length holds at most ``most_by_chance``
    as strong ones. Documents without one, null and empty texts give no row.
    """

    columns = {"first_word": pa.int64(), "last_word": pa.int64(), "score": pa.float64(), "by_chance": pa.float64(), "passage": pa.string()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model.weights)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"].to_pylist()):
                n, found = _found(text or "", scores, model.drift)
                spans = [m.span() for m in WORDS.finditer(text.lower())] if found else []
                for first, last, score in found:
                    chance = model.scale * n * math.exp(-model.decay * score)
                    if chance <= most_by_chance:
                        rows.append((row, first, last, score, chance, text.lower()[spans[first][0] : spans[last][1]]))
            row, *values = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(row, pa.int64()))} | {k: pa.array(v, t) for (k, t), v in zip(columns.items(), values, strict=True)})

    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, first_word long, last_word long, score double, by_chance double, passage string")
