"""Embeddings turned to uncorrelated components of equal spread.

The covariance is added up in every task from centred whole numbers, so it does not depend on how rows
are spread. Its leading eigenvectors are found on the driver, on a matrix as large as a vector is long, and
sent to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.llm.eigen import EPS, leading_components
from kauri.llm.storage import stored
from kauri.llm.vectors import matrix, whole_vectors

#: Added to every whole number, so that all are positive.
SHIFT = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors with ``sums``, their eigenvalues ``spread``, the ``components`` (one per column) and ``trace``."""

    n: int
    sums: np.ndarray
    spread: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    def project(self, deviation: np.ndarray) -> np.ndarray:
        """Whitened components of rows given as ``n`` times the vector less ``sums``."""
        return (deviation / self.n) @ (self.components / np.sqrt(self.spread))


def _added_up(rows: DataFrame, width: int, centre: np.ndarray | None) -> np.ndarray:
    """The sum of all vectors or, with a ``centre``, of the products of their centred parts.

    Every task adds up its rows; what the driver receives depends on the length of a vector alone.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width) if centre is None else np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch["vector"])
                if centre is None:
                    total += points.sum(axis=0)
                else:
                    centred = (points - centre).astype(np.float64)
                    total += centred.T @ centred
        cells = np.arange(width) if centre is None else np.flatnonzero(np.triu(np.ones((width, width), bool)))
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": total.ravel()[cells]})

    total = np.zeros(width if centre is None else width * width)
    for cell, value in rows.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    return total


def fit_whitening(distinct: DataFrame, width: int, components: int) -> Whitening | None:
    """Learn from ``distinct``, a stored table of whole-number vectors; None if there are none.

    Directions in which the vectors do not differ, up to rounding, give no component.
    """
    n = distinct.count()
    if not n:
        return None
    sums = _added_up(distinct, width, None)
    centre = np.round(sums / n).astype(np.int64)
    rest = (sums - n * centre) / n
    products = _added_up(distinct, width, centre).reshape(width, width)
    covariance = (products + np.triu(products, 1).T) / n - np.outer(rest, rest)
    spread, vectors = leading_components(covariance, components)
    real = spread > 16 * width * EPS * max(spread[0], 0.0)
    spread, vectors = spread[real], vectors[:, real]
    scaled = vectors / np.sqrt(spread)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(spread))).max(initial=0.0)
    return Whitening(n, sums.astype(np.int64) + n * SHIFT, spread, vectors, float(np.trace(covariance)), float(error))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """The whitened ``components`` of every vector, one row each.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Each number becomes a whole one, ``scale`` times as
    large and shifted by ``SHIFT``. Returns ``vec_id``, ``component`` (from 1, largest spread first), ``n`` (different vectors, each
    counted once in the covariance), ``deviation`` (squared distance from the mean, times n squared; null if too large for
    a long), ``whitened``, ``explained`` (the component's part of the whole spread) and ``identity_error`` (how far the
    whitened covariance is from the identity).

    Rows fall away as in ``whole_vectors``. Repeated rows and ids are projected one by one. If all vectors are equal
    there is no component, and the result is empty, as for an empty table.
    """
    rows, width = whole_vectors(vectors, scale, "vec_id")
    kinds = dict(vectors.dtypes)
    schema = f"vec_id {kinds['vec_id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(stored(rows.select("vector").distinct(), "whitening-vectors"), width, components) if width else None
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        k = len(fitted.spread)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            deviation = fitted.n * (matrix(batch["vector"]) + SHIFT) - fitted.sums
            size = (deviation.astype(np.float64) ** 2).sum(axis=1)
            squared = pa.array((deviation**2).sum(axis=1), mask=size > 0.999 * 2.0**63)
            each = pa.array(np.repeat(np.arange(batch.num_rows), k))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(each),
                "component": pa.array(np.tile(np.arange(1, k + 1), batch.num_rows), pa.int32()),
                "n": np.full(len(each), fitted.n),
                "deviation": squared.take(each),
                "whitened": fitted.project(deviation).ravel(),
                "explained": np.tile(fitted.spread / fitted.trace, batch.num_rows),
                "identity_error": np.full(len(each), fitted.identity_error),
            })

    return rows.mapInArrow(project, schema)
