"""Best-selling exported goods and their deviation from the mean: Task 2 and variants.

The winners of a (partner, year) are chosen with ``rank() == 1`` rather than
a join back to the group maxima. Spark plans this as a partial window group
limit before the shuffle: each task keeps only its local leaders of every
group, so a partner holding a third of the rows sends a handful of rows, not
its whole share, to the task that settles the group. Per-code means are
partial aggregates; the tables they meet in joins hold one row per code or
category, and the join strategy is left to adaptive execution, which
broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.functions import cents, is_product_code, mean_half_up, money_sum, percent_half_up, whole_number
from kauri.operators.cleaning import drop_zero_code
from kauri.session import broadcast_checked, broadcast_if_small

WINNER_COLUMNS = (
    "country_code", "value", "year", "time_ref", "account", "code", "product_type", "received_at",
)


def export_row_max(exports: DataFrame) -> DataFrame:
    """The largest single value per (country_code, year); null when all are null."""
    return exports.groupBy("country_code", "year").agg(F.max("value").alias("value"))


def export_winners(exports: DataFrame) -> DataFrame:
    """Per partner and year, the distinct rows holding the largest single value.

    Ties all win. Winners of disjoint inputs merge: the winners of their union
    are the winners among the union of their winners.
    """
    candidates = exports.where(F.col("year").isNotNull() & F.col("value").isNotNull())
    order = Window.partitionBy("country_code", "year").orderBy(F.col("value").desc())
    return (
        candidates.withColumn("_rank", F.rank().over(order))
        .where(F.col("_rank") == 1)
        .select(*WINNER_COLUMNS)
        .distinct()
    )


def largest_export_rows(exports: DataFrame) -> DataFrame:
    """Per partner and year, the row or rows holding the largest single value.

    Ties all win and exact repeats among winners collapse to one. Only then are
    winners with a zero, null or non-numeric code dropped, so a group won by
    such a code gives no row and no runner-up takes its place.
    """
    return drop_zero_code(export_winners(exports))


def category_codes(goods: DataFrame) -> DataFrame:
    """One chapter per goods category: the largest chapter number carrying that text."""
    return goods.groupBy(F.col("Level_1_desc").alias("goods_category")).agg(
        F.max("Level_1").alias("code")
    )


def code_sums(exports: DataFrame) -> DataFrame:
    """Per code text: the sum of its values in cents and the number of values.

    Sums of disjoint inputs merge by adding them up.
    """
    return (
        exports.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.sum(cents(F.col("value"))).cast("decimal(38,0)").alias("cents"),
            F.count("value").alias("n_values"),
        )
    )


def merge_code_sums(*parts: DataFrame) -> DataFrame:
    """Code sums of several inputs combined into the sums of their union."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("code").agg(
        F.sum("cents").cast("decimal(38,0)").alias("cents"), F.sum("n_values").alias("n_values")
    )


def means_from_sums(sums: DataFrame) -> DataFrame:
    """Per code, the mean rounded half-up to cents (``DECIMAL(38,2)``); null without values."""
    return sums.select("code", mean_half_up(F.col("cents"), F.col("n_values")).alias("mean_value"))


def code_means(exports: DataFrame) -> DataFrame:
    """Per code text: the exact mean of the non-null values, rounded half-up to cents.

    ``mean_value`` is ``DECIMAL(38,2)``, null when the code has no value.
    """
    return means_from_sums(code_sums(exports))


def baseline_from_means(means: DataFrame, goods: DataFrame, exact: bool = False) -> DataFrame:
    """Per-code means with the category whose chapter code each code matches."""
    categories = broadcast_if_small(category_codes(goods))
    keyed = means.withColumn("_chapter", whole_number(F.col("code")))
    joined = keyed.join(categories, keyed["_chapter"] == categories["code"], "inner")
    mean = F.col("mean_value") if exact else F.col("mean_value").cast("double")
    return joined.select(keyed["code"], mean.alias("mean_value"), "goods_category")


def category_baseline(exports: DataFrame, goods: DataFrame, exact: bool = False) -> DataFrame:
    """Mean export row value per code, with the category whose chapter code it matches.

    A code is matched by its whole-number reading, so ``'4'`` and ``'04'`` are
    separate rows with separate means under chapter 4's category. Codes that
    match no category are left out. With ``exact`` the mean stays decimal;
    otherwise it is returned as a double.
    """
    return baseline_from_means(code_means(exports), goods, exact)


def deviation_from_parts(winners: DataFrame, means: DataFrame, goods: DataFrame) -> DataFrame:
    """Task 2 from export winners and per-code means (see :func:`deviation_task`)."""
    kept = drop_zero_code(winners)
    baseline = baseline_from_means(means, goods, exact=True)
    joined = kept.join(baseline, "code", "inner")
    return joined.select(
        "code", "country_code", "value", "year", "time_ref", "account", "product_type",
        "received_at",
        F.col("mean_value").cast("double").alias("mean_value"),
        "goods_category",
        (F.col("value") - F.col("mean_value")).cast("double").alias("deviation"),
    )


def deviation_task(exports: DataFrame, goods: DataFrame) -> DataFrame:
    """Task 2 by largest single row: each largest export row with its code's mean and deviation.

    Every winner is paired with each baseline row of the same code text; a
    winner without one is dropped. ``deviation = value - mean_value``, exact in
    cents.
    """
    return deviation_from_parts(export_winners(exports), code_means(exports), goods)


def export_deviation_pct(task2: DataFrame) -> DataFrame:
    """Task 2 with ``deviation_pct = 100 * deviation / mean_value``, rounded half-up.

    Computed from the rounded deviation and mean; null for a zero mean.
    """
    pct = percent_half_up(
        F.col("deviation").cast("decimal(38,2)"), F.col("mean_value").cast("decimal(38,2)")
    )
    return task2.withColumn("deviation_pct", pct.cast("double"))


def export_deviation_report(task2: DataFrame) -> DataFrame:
    """The Task 2 report: the result projected for reading, in year, partner, code order."""
    return task2.select(
        "year", "country_code", "code", "value", "mean_value", "goods_category", "deviation"
    ).orderBy("year", "country_code", "code")


def code_totals(exports: DataFrame) -> DataFrame:
    """Summed export value per (country_code, year, code text) over product-code rows.

    Rows with a null date, a null value or a code that is not a non-zero whole
    number are removed first.
    """
    kept = exports.where(
        F.col("time_ref").isNotNull()
        & F.col("value").isNotNull()
        & is_product_code(F.col("code"))
    )
    return kept.groupBy("country_code", "year", "code").agg(
        money_sum(F.col("value")).alias("total_value")
    )


def top_k_goods(exports: DataFrame, k: int = 3) -> DataFrame:
    """Per partner and year, the codes whose summed value ranks within the first ``k``.

    ``rank`` is 1 plus the number of codes with a strictly larger total, so ties
    can give more than ``k`` rows and skip ranks.
    """
    order = Window.partitionBy("country_code", "year").orderBy(F.col("total_value").desc())
    ranked = code_totals(exports).withColumn("rank", F.rank().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "year", "country_code", "code", "rank", "total_value"
    )


def best_selling_goods(exports: DataFrame) -> DataFrame:
    """Task 2 as described: per partner and year, the code with the largest summed exports."""
    return top_k_goods(exports, 1).select("year", "country_code", "code", "total_value")


def export_row_deviation(exports: DataFrame) -> DataFrame:
    """Every goods-export row with its code's mean value and its deviation from it.

    The per-code means hold one row per code. They are stored and broadcast
    after a size check, so the export rows are never shuffled for the join.
    """
    means = broadcast_checked(code_means(exports))
    joined = exports.join(means, "code", "left")
    return joined.select(
        "time_ref", "account", "code", "country_code", "product_type", "value", "received_at",
        "year",
        F.col("mean_value").cast("double").alias("mean_value"),
        (F.col("value") - F.col("mean_value")).cast("double").alias("deviation"),
    )


def export_value_outliers(exports: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Export rows lying more than ``threshold`` sample standard deviations from their code's mean.

    Codes with fewer than two values or no spread have no outliers. Each
    outlier carries ``z_score = (value - mean) / stddev``.
    """
    rows = exports.where(F.col("code").isNotNull() & F.col("value").isNotNull())
    stats = broadcast_checked(
        rows.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            (F.sum("value").cast("double") / F.count("value")).alias("mean_value"),
            F.stddev_samp(F.col("value").cast("double")).alias("stddev_value"),
        )
        .where((F.col("_n") >= 2) & (F.col("stddev_value") > 0))
        .drop("_n")
    )
    z = (F.col("value").cast("double") - F.col("mean_value")) / F.col("stddev_value")
    return (
        rows.join(stats, "code", "inner")
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > threshold)
        .select(
            "time_ref", "account", "code", "country_code", "product_type", "value",
            "received_at", "year", "mean_value", "stddev_value", "z_score",
        )
    )
