"""Document quality from its lines, labelled by a linear-chain conditional random field.

Each line is described by its own shape and by that of the lines before and after it, and the chain
prefers neighbouring lines to agree. Forward and backward messages give every line's probability
of being good; weighted by the lines' lengths they add up to the document's quality.

Only whole documents carry labels. The field is first fitted with every line labelled as its
document, then again with the lines of bad documents labelled as the first fit sees them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER, DIGIT, SPACE, PLAIN, BREAK, SYMBOL = range(7)

#: Characters beyond this code point count as lower-case letters.
KNOWN = 0x3000

#: Characters read at once; documents are never cut.
CHUNK = 1 << 21


def _kinds() -> np.ndarray:
    """The kind of every character below ``KNOWN``."""
    kinds = np.full(KNOWN + 1, LOWER, np.uint8)
    for code in range(KNOWN):
        character = chr(code)
        group = unicodedata.category(character)
        if character == "\n":
            kinds[code] = BREAK
        elif character.isspace():
            kinds[code] = SPACE
        elif group == "Lu":
            kinds[code] = UPPER
        elif group[0] == "N":
            kinds[code] = DIGIT
        elif character in ".,;:'\"-()?":
            kinds[code] = PLAIN
        elif group[0] not in "LM":
            kinds[code] = SYMBOL
    return kinds


KINDS = _kinds()
FEATURES = 12


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all non-empty lines of ``texts``, the lines' lengths, and each text's number of lines."""
    repeats, counts = [], []
    for text in texts:
        seen: set[str] = set()
        n = 0
        for line in text.split("\n"):
            if line:
                words = line.split()
                stutter = sum(map(eq, words, words[1:])) / (len(words) or 1)
                repeats.append((len(set(words)) / (len(words) or 1), stutter, float(line in seen), float(n == 0)))
                seen.add(line)
                n += 1
        counts.append(n)
    if not repeats:
        return np.zeros((0, FEATURES)), np.zeros(0), np.array(counts, dtype=np.int64)
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[np.minimum(codes, KNOWN)]
    ends = np.flatnonzero(kinds == BREAK)
    starts = np.concatenate(([0], ends[:-1] + 1))
    kept = ends > starts
    starts, ends = starts[kept], ends[kept]
    length = (ends - starts).astype(np.float64)
    share = lambda kind: np.add.reduceat((kinds == kind).astype(np.int32), starts) / length
    upper, lower, digit, space, plain, symbol = (share(k) for k in (UPPER, LOWER, DIGIT, SPACE, PLAIN, SYMBOL))
    distinct, stutter, repeated, first = np.array(repeats).T
    ending = (kinds[ends - 1] == PLAIN).astype(np.float64)
    features = np.column_stack([upper, np.sqrt(symbol), symbol > 0.02, digit, plain, space, ending, np.log(length) / 5, distinct, stutter, repeated, first])
    return features, length, np.array(counts, dtype=np.int64)


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and after it (0 at a document's ends), and 1."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    ends = np.cumsum(counts)[counts > 0]
    starts = ends - counts[counts > 0]
    before[starts], after[ends - 1] = 0, 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def messages(unary: np.ndarray, links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of all chains, as log-odds of good against bad.

    ``unary`` holds every line's own log-odds, ``links[a, b]`` the weight of state b after state a.
    The chains advance together, one line at a time; shorter ones drop out.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    forward, backward = unary.copy(), np.zeros_like(unary)
    step = lambda m, w: np.logaddexp(w[0, 1], w[1, 1] + m) - np.logaddexp(w[0, 0], w[1, 0] + m)
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        forward[at] = unary[at] + step(forward[at - 1], links)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        backward[at - 1] = step(unary[at] + backward[at], links.T)
    return forward, backward


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line features and links, and the logistic constants of the document's score."""

    weights: np.ndarray
    links: np.ndarray
    slope: float
    intercept: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_chain(inputs: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the line labels by gradient steps of adapted size."""
    weights, links = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    follows = np.ones(len(good), bool)
    follows[(np.cumsum(counts) - counts)[counts > 0]] = False
    later = np.flatnonzero(follows)
    hard = (good > 0.5).astype(int)
    seen = np.array([[np.sum((hard[later - 1] == a) & (hard[later] == b)) for b in (0, 1)] for a in (0, 1)], float)
    mean, spread = [np.zeros(len(weights) + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        unary = inputs @ weights
        forward, backward = messages(unary, links, counts)
        gradient = inputs.T @ (good - _sigmoid(forward + backward)) - 1e-3 * len(good) * weights / 10
        pairs = np.stack([links[a, b] + a * forward[later - 1] + b * (unary[later] + backward[later]) for a in (0, 1) for b in (0, 1)])
        pairs = np.exp(pairs - pairs.max(axis=0, initial=-np.inf))
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
        gradient = np.concatenate([gradient, (seen - expected).ravel()]) / max(1, len(good))
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, links = weights + move[:-4], np.clip(links + move[-4:].reshape(2, 2), -4, 4)
    return weights, links


def _document_share(marginals: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities; 0.5 for documents without a line."""
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.bincount(owner, lengths, len(counts))
    return np.where(total > 0, np.bincount(owner, lengths * marginals, len(counts)) / np.maximum(total, 1), 0.5)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit the field on a sample from ``labels.labelled_sample``, which its parameter bounds.

    The sampled lines' features are fitted on the driver. With one kind of label only, every
    document gets the same score.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [line_features([text]) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "features": [f.astype(np.float32).ravel() for f, _, _ in parts], "lengths": [n.astype(np.float32) for _, n, _ in parts]})

    rows = labelled.mapInPandas(describe, "label int, features array<float>, lengths array<float>").toPandas()
    labels = rows["label"].to_numpy(dtype=float)
    if not 0 < labels.sum() < len(labels):
        return QualityModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))))
    counts = np.array([len(x) for x in rows["lengths"]])
    lengths = np.concatenate(list(rows["lengths"])).astype(float)
    inputs = with_neighbours(np.concatenate(list(rows["features"])).reshape(-1, FEATURES).astype(float), counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    good = labels[owner]
    for _ in range(2):
        weights, links = _fit_chain(inputs, counts, good)
        marginals = _sigmoid(sum(messages(inputs @ weights, links, counts)))
        worst = np.full(len(counts), np.inf)
        np.minimum.at(worst, owner, marginals)
        good = np.where(labels[owner] == 1, 1.0, (marginals > np.maximum(0.5, worst[owner])).astype(float))
    slope, intercept = _logistic(_document_share(marginals, lengths, counts), labels)
    return QualityModel(weights, links, slope, intercept)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, by Newton's method with a small ridge."""
    values, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(values @ w)
        curve = (values * (p * (1 - p))[:, None]).T @ values + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, values.T @ (y - p) - 1e-2 * w), -5, 5)
    return float(w[0]), float(w[1])


def score_texts(texts: list[str], model: QualityModel) -> np.ndarray:
    """Probability of good quality for each text."""
    features, lengths, counts = line_features(texts)
    marginals = _sigmoid(sum(messages(with_neighbours(features, counts) @ model.weights, model.links, counts)))
    return _sigmoid(model.slope * _document_share(marginals, lengths, counts) + model.intercept)


def quality_score(model: QualityModel) -> Column:
    """A function of a text column: the probability that the document is of good quality.

    Null and empty texts have no line to judge and get the probability of an undecided document.
    Texts of any length are read to their end.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out, waiting, size = [], [], 0
            for text in batch:
                waiting.append(text or "")
                size += len(waiting[-1])
                if size >= CHUNK:
                    out.append(score_texts(waiting, model))
                    waiting, size = [], 0
            out.append(score_texts(waiting, model))
            yield pd.Series(np.concatenate(out))

    return score
