"""Approximate summaries, forecasts and clusters checked against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from kauri.operators import models, sketches, trends
from kauri.plans import common
from kauri.plans import models as plans


def test_distinct_goods_within_ten_percent(spark, small):
    from pyspark.sql import functions as F

    clean = common.cleaned(spark, small)
    approx = {r.country_code: r.n_codes for r in sketches.approx_distinct_goods_per_partner(clean).collect()}
    exact = {
        r.country_code: r.n
        for r in clean.where((F.col("product_type") == "Goods") & F.col("code").isNotNull())
        .groupBy("country_code").agg(F.countDistinct("code").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(approx[code] - n) <= 0.1 * n


def test_quantile_positions(spark, small):
    rows = common.exports(spark, small).where("code IS NOT NULL AND value IS NOT NULL").select("code", "value").collect()
    values = defaultdict(list)
    for r in rows:
        values[r.code].append(r.value)
    out = sketches.approx_value_quantiles_per_code(common.exports(spark, small)).collect()
    assert {r.code for r in out} == set(values)
    for r in out:
        vs = sorted(values[r.code])
        n = len(vs)
        assert r.n_values == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions, (r.code, got)
            assert min(abs(p - target) for p in positions) <= slack


def test_forecast_matches_least_squares(spark, small):
    clean = common.cleaned(spark, small)
    totals = defaultdict(list)
    for r in trends.quarterly_totals(clean).where("total_value IS NOT NULL").collect():
        totals[r.country_code].append((r.year * 4 + r.quarter, float(r.total_value)))
    out = {r.country_code: r for r in models.forecast_next_quarter(clean).collect()}
    assert out.keys() == totals.keys()
    for code, points in totals.items():
        xs, ys = np.array([p[0] for p in points], float), np.array([p[1] for p in points], float)
        nxt = xs.max() + 1
        expected = np.polyval(np.polyfit(xs, ys, 1), nxt) if len(xs) >= 2 else ys[0]
        got = out[code]
        assert got.year * 4 + got.quarter == nxt
        assert math.isclose(got.forecast_value, expected, rel_tol=1e-6, abs_tol=1e-3)


def test_clusters_assign_each_partner_to_its_nearest_centre(spark, small):
    exports, goods = common.exports(spark, small), common.goods(spark, small)
    features = models.mix_vectors(exports, goods)
    model = models.fit_clusters(features, 5, 7)
    centres = np.array(model.clusterCenters())
    out = {r.country_code: r for r in plans.partner_export_clusters(spark, small).collect()}
    vectors = {r.country_code: r.features.toArray() for r in features.collect()}
    assert out.keys() == vectors.keys()
    for code, v in vectors.items():
        d = np.sqrt(((centres - v) ** 2).sum(axis=1))
        assert d[out[code].cluster] <= d.min() + 1e-9
        assert math.isclose(out[code].distance, d[out[code].cluster], rel_tol=1e-6, abs_tol=1e-9)
