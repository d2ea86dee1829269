"""Approximate summaries built from mergeable sketches.

Both are ordinary aggregates: every task builds a sketch of its rows per group
(HyperLogLog for distinct counts, a Greenwald-Khanna summary for quantiles)
and only the sketches cross the shuffle, so a hot group costs one sketch per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.schemas import MONEY


def approx_distinct_goods_per_partner(clean: DataFrame, lg_k: int = 13) -> DataFrame:
    """Approximate number of distinct goods code texts per partner.

    The sketch has ``2 ** lg_k`` buckets, which keeps almost every estimate within
    a few percent of the exact count. Small groups are kept as lists of hashes, so
    their counts err only if two codes share a 26-bit hash.
    """
    goods = clean.where((F.col("product_type") == "Goods") & F.col("code").isNotNull())
    return goods.groupBy("country_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_k)).alias("n_codes")
    )


def approx_value_quantiles_per_code(exports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of export row values per code.

    Each reported quantile is one of the code's values, whose position lies
    within ``n_values / accuracy`` of the exact position.
    """
    rows = exports.where(F.col("code").isNotNull() & F.col("value").isNotNull())
    stats = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(
        "code",
        "n_values",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
    )
