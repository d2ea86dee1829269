"""Breaks in a trend: the quarters at which a partner's trade leaves one straight line for another."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.functions import quarter_index
from kauri.operators.trends import quarterly_totals


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The squared error of the best straight line through the points i to j, for every i <= j."""
    x, y = x - x.mean(), y - y.mean()
    sums = np.column_stack([np.ones(len(x)), x, y, x * x, x * y, y * y]).cumsum(axis=0)
    before = np.vstack([np.zeros(6), sums[:-1]])
    n, sx, sy, sxx, sxy, syy = np.moveaxis(sums[None] - before[:, None], 2, 0)
    n = np.maximum(n, 1)
    spread = sxx - sx * sx / n
    slope = np.divide(sxy - sx * sy / n, spread, out=np.zeros_like(spread), where=spread > 1e-9)
    return np.maximum(0.0, syy - sy * sy / n - slope * (sxy - sx * sy / n))


def score(error: float, n: int, parts: int, scale: float) -> float:
    """How badly ``parts`` lines with a squared ``error`` describe ``n`` points; each line costs three numbers."""
    return n * np.log(error / n + (1e-6 * scale) ** 2) + 3 * parts * np.log(n)


def best_split(x: np.ndarray, y: np.ndarray, least: int = 4, most: int = 8) -> list[int]:
    """Where each part of the best description by straight lines begins.

    Dynamic programming finds the best split into every number of parts up to ``most``, each of at least ``least`` points; ``score``
    chooses among them, and fewer parts win a tie. Shorter series are one part.
    """
    n, scale = len(x), float(np.abs(y).max()) or 1.0
    errors = line_errors(x, y)
    best = [np.where(np.arange(1, n + 1) >= least, errors[0], np.inf)]  # by the last point covered
    came = []
    for parts in range(2, min(most, n // least) + 1):
        total, start = np.full(n, np.inf), np.zeros(n, int)
        for end in range(parts * least - 1, n):
            starts = np.arange((parts - 1) * least, end - least + 2)
            sums = best[-1][starts - 1] + errors[starts, end]
            start[end], total[end] = starts[sums.argmin()], sums.min()
        best.append(total), came.append(start)
    if n < 2 * least:
        return [0]
    parts = min(range(len(best)), key=lambda k: score(best[k][-1], n, k + 1, scale))
    begins, end = [], n - 1
    for start in reversed(came[:parts]):
        begins.append(int(start[end]))
        end = begins[-1] - 1
    return [0, *reversed(begins)]


SEGMENTS = "country_code string, segment int, first_quarter int, last_quarter int, n_quarters int, mean_value double, slope double"


def partner_trend_breaks(clean: DataFrame, least: int = 4, most: int = 8) -> DataFrame:
    """The straight stretches of each partner's quarterly totals, and the breaks between them.

    One row per stretch: ``country_code``, ``segment`` (from 1), its first and last year and quarter, ``n_quarters`` (with a
    total), ``mean_value`` and ``slope`` in dollars per quarter. A partner without a break has one row.
    A partner has one total per quarter, so each group is as long as the time covered.
    """
    totals = quarterly_totals(clean).where(F.col("total_value").isNotNull())
    points = totals.select("country_code", quarter_index(F.col("year"), F.col("quarter")).alias("x"), F.col("total_value").cast("double").alias("y"))

    def split(partner: pd.DataFrame) -> pd.DataFrame:
        partner = partner.sort_values("x")
        x, y = partner["x"].to_numpy(float), partner["y"].to_numpy()
        begins = best_split(x, y, least, most)
        rows = []
        for number, (i, j) in enumerate(zip(begins, [*begins[1:], len(x)]), 1):
            off = x[i:j] - x[i:j].mean()
            slope = float(off @ y[i:j] / (off @ off)) if j - i > 1 else None
            rows.append((partner["country_code"].iloc[0], number, int(x[i]), int(x[j - 1]), j - i, y[i:j].mean(), slope))
        return pd.DataFrame(rows, columns=["country_code", "segment", "first_quarter", "last_quarter", "n_quarters", "mean_value", "slope"])

    year = lambda q: F.floor((F.col(q) - 1) / 4).cast("int")
    season = lambda q: ((F.col(q) - 1) % 4 + 1).cast("int")
    return points.groupBy("country_code").applyInPandas(split, SEGMENTS).select(
        "country_code", "segment", year("first_quarter").alias("first_year"), season("first_quarter").alias("first_quarter"),
        year("last_quarter").alias("last_year"), season("last_quarter").alias("last_quarter"), "n_quarters", "mean_value", "slope",
    )
