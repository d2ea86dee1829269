"""Arrivals, trend breaks and goods bought together, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from kauri.operators import arrivals, baskets, breaks, cleaning
from kauri.plans.common import exports, goods
from kauri.schemas import RAW_TRADE


def quarter_end(year: int, quarter: int) -> dt.datetime:
    return dt.datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1)


def test_quarters_cut_back_in_time_get_their_final_totals(spark):
    """Every quarter fills up in the same way, so the estimate made early equals what is known later."""
    rows, final = [], {}
    for n in range(12):
        year, quarter = 2018 + n // 4, n % 4 + 1
        final[year, quarter] = 100.0 * (n + 1)
        for share, days in ((0.5, -10), (0.25, 20), (0.15, 100), (0.1, 200)):
            rows.append((year * 100 + 3 * quarter, "Exports", "04", "CN", "Goods", D(str(final[year, quarter] * share)), quarter_end(year, quarter) + dt.timedelta(days)))
    clean = cleaning.clean_trade(spark.createDataFrame(rows, RAW_TRADE))
    early = {(r.year, r.quarter): r for r in arrivals.trade_still_to_arrive(clean, dt.datetime(2020, 7, 2)).collect()}
    assert len(early) == 10 and early[2020, 2].age_steps == 0 and early[2020, 2].expected_final is None
    assert early[2020, 1].age_steps == 1 and float(early[2020, 1].reported_value) == 0.75 * final[2020, 1]
    for key, row in early.items():
        if row.age_steps:
            assert row.expected_final == pytest.approx(final[key]) and row.still_to_arrive == pytest.approx(final[key] - float(row.reported_value))
    late = arrivals.trade_still_to_arrive(clean, dt.datetime(2022, 1, 1)).collect()
    assert len(late) == 12 and all(abs(r.still_to_arrive) < 1e-6 for r in late)
    assert arrivals.trade_still_to_arrive(clean.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_breaks_equal_trying_every_split(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(24, 15, replace=False)).astype(float)
    y = np.where(x < 11, 5 * x, 300 - 7 * x) * (seed != 1) + rng.standard_normal(15) * (seed % 3)

    def error(i: int, j: int) -> float:
        return float(((np.polyval(np.polyfit(x[i:j], y[i:j], 1), x[i:j]) - y[i:j]) ** 2).sum())

    def total(begins) -> float:
        edges = [*begins, 15]
        return breaks.score(sum(error(i, j) for i, j in zip(edges, edges[1:])), 15, len(begins), np.abs(y).max() or 1.0)

    splits = [(0, *rest) for k in range(5) for rest in combinations(range(3, 13), k) if all(b - a >= 3 for a, b in zip((0, *rest), (*rest, 15)))]
    found = breaks.best_split(x, y, least=3)
    assert total(found) == pytest.approx(min(map(total, splits)), abs=1e-6) or total(found) <= min(map(total, splits))
    if seed == 3:  # no noise
        assert found == [0, int((x < 11).sum())]


def test_segments_cover_every_quarter(spark, small):
    clean = cleaning.clean_trade(spark.read.schema(RAW_TRADE).parquet(f"{small}/trade_records.parquet"))
    rows = breaks.partner_trend_breaks(clean).collect()
    totals = breaks.quarterly_totals(clean).where("total_value is not null").groupBy("country_code").count().collect()
    assert {r.country_code: r["count"] for r in totals} == {c: sum(r.n_quarters for r in rows if r.country_code == c) for c in {r.country_code for r in rows}}


def test_rules_equal_counting(spark, small):
    bought, classes = exports(spark, small), goods(spark, small)
    held = [set(r["items"]) for r in baskets.leading_categories(bought, classes).collect()]
    assert max(map(len, held)) <= 10
    n = lambda items: sum(items <= basket for basket in held)
    rules = baskets.goods_bought_together(bought, classes, min_support=0.03, min_confidence=0.2).collect()
    assert rules
    for r in rules:
        before, whole = set(r.antecedent), {*r.antecedent, r.consequent}
        assert r.support == pytest.approx(n(whole) / len(held)) and r.confidence == pytest.approx(n(whole) / n(before))
        assert r.lift == pytest.approx(r.confidence * len(held) / n({r.consequent}))
    pairs = {(a, b) for a in set().union(*held) for b in set().union(*held) if a != b and n({a, b}) >= 0.03 * len(held) and n({a, b}) >= 0.2 * n({a})}
    assert {(r.antecedent[0], r.consequent) for r in rules if len(r.antecedent) == 1} == pairs
