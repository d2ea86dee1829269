"""Period totals and their changes: Task 1 and its variants.

The pattern is always the same: aggregate the records to one row per period
(and partner), then compare neighbouring periods with a window. The window
therefore sorts at most partners x periods rows, however large the input; the
raw records are only ever scanned and partially aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.functions import (
    money_sum,
    percent_half_up,
    quarter_index,
    trend_label,
    whole_dollars_text,
)
from kauri.operators.cleaning import for_partners

_SUM = "decimal(38,2)"


def period_change(
    totals: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    prev_names: Sequence[str] | None = None,
    diff_names: Sequence[str] | None = None,
    trend_names: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each row with the previous row of its group.

    For every measure the previous row's value (in ``order_by`` order, gaps
    ignored), the difference and an ``Increase``/``Decrease`` label are added.
    A row is dropped when any measure or previous value is null: the first row
    of a group, a row with a null measure, and the row after it.
    """
    prev_names = list(prev_names or [f"prev_{m}" for m in measures])
    diff_names = list(diff_names or [f"diff_{m}" for m in measures])
    trend_names = list(trend_names or [f"trend_{m}" for m in measures])
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    with_prev = totals.withColumns(
        {p: F.lag(m, 1).over(window) for m, p in zip(measures, prev_names)}
    )
    complete = with_prev.dropna(how="any", subset=list(measures) + prev_names)
    diffs = {d: (F.col(m) - F.col(p)).cast(_SUM) for m, p, d in zip(measures, prev_names, diff_names)}
    labels = {t: trend_label(F.col(d)) for d, t in zip(diff_names, trend_names)}
    return complete.withColumns(diffs).withColumns(labels)


def total_per_period(clean: DataFrame) -> DataFrame:
    """Per (year, month) of the dated rows: the total of the non-null values."""
    return (
        clean.where(F.col("time_ref").isNotNull())
        .groupBy(F.year("time_ref").alias("year"), F.month("time_ref").alias("month"))
        .agg(money_sum(F.col("value")).alias("total_value"))
    )


def overall_period_change(clean: DataFrame) -> DataFrame:
    """Total trade per period against the previous period, over all partners."""
    changed = period_change(
        total_per_period(clean),
        ["total_value"],
        ["year", "month"],
        prev_names=["prev_value"],
        diff_names=["difference"],
        trend_names=["trend"],
    )
    return changed.select("year", "month", "total_value", "prev_value", "difference", "trend")


def quarterly_totals(clean: DataFrame) -> DataFrame:
    """Per (country_code, year, quarter) of the dated rows: the total value.

    The total is null when every value of the quarter is null.
    """
    return (
        clean.where(F.col("time_ref").isNotNull())
        .groupBy(
            "country_code",
            F.year("time_ref").alias("year"),
            F.quarter("time_ref").alias("quarter"),
        )
        .agg(money_sum(F.col("value")).alias("total_value"))
    )


def _quarter_change(totals: DataFrame) -> DataFrame:
    changed = period_change(
        totals,
        ["total_value"],
        ["year", "quarter"],
        partition_by=["country_code"],
        prev_names=["prev_value"],
        diff_names=["difference"],
        trend_names=["trend"],
    )
    return changed.select(
        "country_code", "year", "quarter", "total_value", "prev_value", "difference", "trend"
    )


def partner_trend_all(clean: DataFrame) -> DataFrame:
    """Quarter-over-quarter totals and trend for every partner.

    Each partner is compared with its own previous observed quarter.
    """
    return _quarter_change(quarterly_totals(clean))


def top_partner_trend(clean: DataFrame, k: int = 2) -> DataFrame:
    """Task 1 as described: quarterly trend of the ``k`` largest partners.

    The partners are computed, not fixed, from their totals over every row,
    undated ones included. Ranking and trend both come from one aggregate per
    (partner, year, quarter), so the records are scanned and shuffled once;
    the ranking windows then run over that aggregate, which holds at most
    partners x quarters rows.
    """
    per_quarter = clean.groupBy(
        "country_code",
        F.year("time_ref").alias("year"),
        F.quarter("time_ref").alias("quarter"),
    ).agg(money_sum(F.col("value")).alias("total_value"))
    partner_total = F.sum("total_value").over(Window.partitionBy("country_code"))
    ranked = per_quarter.withColumn("_partner_total", partner_total).withColumn(
        "_rank",
        F.dense_rank().over(
            Window.orderBy(F.col("_partner_total").desc_nulls_last(), F.col("country_code").asc())
        ),
    )
    leaders = ranked.where((F.col("_rank") <= k) & F.col("year").isNotNull())
    return _quarter_change(leaders.drop("_partner_total", "_rank"))


def calendar_quarter_trend(clean: DataFrame) -> DataFrame:
    """Each partner's quarter against the immediately preceding calendar quarter.

    ``prev_value`` is null when that quarter has no rows or a null total, and no
    row is dropped. The previous observed quarter is taken with ``lag`` and kept
    only when it is the calendar neighbour.
    """
    totals = quarterly_totals(clean).withColumn(
        "_q", quarter_index(F.col("year"), F.col("quarter"))
    )
    window = Window.partitionBy("country_code").orderBy("_q")
    neighbour = F.lag("_q", 1).over(window) == F.col("_q") - 1
    prev = F.when(neighbour, F.lag("total_value", 1).over(window))
    return (
        totals.withColumn("prev_value", prev)
        .withColumn("difference", (F.col("total_value") - F.col("prev_value")).cast(_SUM))
        .withColumn("trend", trend_label(F.col("difference")))
        .select("country_code", "year", "quarter", "total_value", "prev_value", "difference", "trend")
    )


def year_over_year_change(clean: DataFrame) -> DataFrame:
    """Per partner and account (as stored), each year's total against the previous year.

    ``pct_change`` is ``100 * difference / prev_value`` rounded half-up to 2
    decimals, null when the previous year is missing or zero.
    """
    totals = (
        clean.where(F.col("time_ref").isNotNull())
        .groupBy("country_code", "account", F.year("time_ref").alias("year"))
        .agg(money_sum(F.col("value")).alias("total_value"))
    )
    window = Window.partitionBy("country_code", "account").orderBy("year")
    neighbour = F.lag("year", 1).over(window) == F.col("year") - 1
    prev = F.when(neighbour, F.lag("total_value", 1).over(window))
    diff = (F.col("total_value") - F.col("prev_value")).cast(_SUM)
    return (
        totals.withColumn("prev_value", prev)
        .withColumn("difference", diff)
        .withColumn("pct_change", percent_half_up(F.col("difference"), F.col("prev_value")).cast("double"))
        .withColumn("trend", trend_label(F.col("difference")))
        .select(
            "country_code", "account", "year", "total_value", "prev_value",
            "difference", "pct_change", "trend",
        )
    )


def pair_sums(clean: DataFrame, a: str = "CN", b: str = "AU") -> DataFrame:
    """Per (year, month) of the dated rows: each partner's row count and value sum.

    ``n_a``/``n_b`` count rows (null values included), ``v_a``/``v_b`` count the non-null
    values and ``s_a``/``s_b`` sum them. Sums of disjoint inputs merge by adding them up.
    """
    pair = for_partners(clean, (a, b)).where(F.col("time_ref").isNotNull())
    is_a = F.col("country_code") == a
    is_b = F.col("country_code") == b
    return pair.groupBy(
        F.year("time_ref").alias("year"), F.month("time_ref").alias("month")
    ).agg(
        F.count_if(is_a).alias("n_a"),
        F.count_if(is_b).alias("n_b"),
        F.count(F.when(is_a, F.col("value"))).alias("v_a"),
        F.count(F.when(is_b, F.col("value"))).alias("v_b"),
        F.sum(F.when(is_a, F.col("value"))).cast(_SUM).alias("s_a"),
        F.sum(F.when(is_b, F.col("value"))).cast(_SUM).alias("s_b"),
    )


def merge_pair_sums(*parts: DataFrame) -> DataFrame:
    """Pair sums of several inputs combined into the sums of their union."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("year", "month").agg(
        F.sum("n_a").alias("n_a"),
        F.sum("n_b").alias("n_b"),
        F.sum("v_a").alias("v_a"),
        F.sum("v_b").alias("v_b"),
        F.sum("s_a").cast(_SUM).alias("s_a"),
        F.sum("s_b").cast(_SUM).alias("s_b"),
    )


def pair_totals_from_sums(sums: DataFrame) -> DataFrame:
    """Fan-out totals from pair sums: ``total_a = s_a * n_b``, ``total_b = s_b * n_a``; null for a side without a value."""
    return sums.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "year",
        "month",
        F.when(F.col("v_a") > 0, F.col("s_a") * F.col("n_b")).cast(_SUM).alias("total_a"),
        F.when(F.col("v_b") > 0, F.col("s_b") * F.col("n_a")).cast(_SUM).alias("total_b"),
    )


def pair_totals_fanout(clean: DataFrame, a: str = "CN", b: str = "AU") -> DataFrame:
    """Per (year, month), the two partners' totals as a row-level pairing yields them.

    Joining every ``a`` row of a period with every ``b`` row and summing gives
    ``total_a = s_a * n_b`` and ``total_b = s_b * n_a``, where ``n`` counts a
    partner's rows (null values included) and ``s`` sums its values. This
    closed form gives the same numbers from one conditional aggregate, without
    materialising the pairs, whose number grows with the square of the data.
    Periods where only one partner trades give no row.
    """
    return pair_totals_from_sums(pair_sums(clean, a, b))


def trend_from_totals(totals: DataFrame) -> DataFrame:
    """Fan-out totals compared with the preceding period in (year, month) order."""
    changed = period_change(
        totals,
        ["total_a", "total_b"],
        ["year", "month"],
        prev_names=["prev_a", "prev_b"],
        diff_names=["diff_a", "diff_b"],
        trend_names=["trend_a", "trend_b"],
    )
    return changed.select(
        "year", "month", "total_a", "total_b", "prev_a", "prev_b",
        "diff_a", "diff_b", "trend_a", "trend_b",
    )


def pair_trend_fanout(clean: DataFrame, a: str = "CN", b: str = "AU") -> DataFrame:
    """Task 1 with fan-out totals: per period, the trend of two fixed partners.

    The totals are the fan-out totals of :func:`pair_totals_fanout`; periods
    are compared with the preceding period in (year, month) order.
    """
    return trend_from_totals(pair_totals_fanout(clean, a, b))


MEASURES = ("total_a", "total_b", "prev_a", "prev_b", "diff_a", "diff_b")


def format_measures(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """A display copy with the money columns as whole-dollar text with separators."""
    return df.withColumns({c: whole_dollars_text(F.col(c)) for c in columns})


def partner_quarter_gaps(clean: DataFrame) -> DataFrame:
    """Quarters without any row inside each partner's first-to-last quarter span.

    The span of every partner is expanded into its quarters (at most the period
    span per partner) and the observed quarters are removed with an anti-join.
    """
    observed = (
        clean.where(F.col("time_ref").isNotNull())
        .select(
            "country_code",
            quarter_index(F.year("time_ref"), F.quarter("time_ref")).alias("_q"),
        )
        .distinct()
    )
    following = F.lead("_q").over(Window.partitionBy("country_code").orderBy("_q"))
    missing = (
        observed.withColumn("_next", following)
        .where(F.col("_next") > F.col("_q") + 1)
        .select("country_code", F.explode(F.sequence(F.col("_q") + 1, F.col("_next") - 1)).alias("_q"))
    )
    return missing.select(
        "country_code",
        F.floor((F.col("_q") - 1) / 4).cast("int").alias("year"),
        (((F.col("_q") - 1) % 4) + 1).cast("int").alias("quarter"),
    )


def partner_trend_slope(clean: DataFrame) -> DataFrame:
    """Per partner, the least-squares slope of quarterly totals per quarter.

    Uses the non-null calendar-quarter totals against the quarter index
    ``year * 4 + quarter``; the slope is null with fewer than two quarters.
    """
    totals = quarterly_totals(clean).where(F.col("total_value").isNotNull())
    x = quarter_index(F.col("year"), F.col("quarter")).cast("double")
    y = F.col("total_value").cast("double")
    return totals.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.avg(y).alias("mean_value"),
        F.regr_slope(y, x).alias("slope"),
    )
