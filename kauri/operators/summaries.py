"""Summaries across the whole trade table: subtotal levels, delivered subtotals, category mixes and revisions.

Each one aggregates the records once, with one row per group and task crossing the
network, and does the rest on those groups.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kauri.functions import TOTAL_LABELS, is_partner, money_sum, quarter_end_utc, quarter_index, trend_label
from kauri.session import broadcast_if_small

_LEVELS = ("account", "product_type", "country_code")


def trade_summary(clean: DataFrame) -> DataFrame:
    """Yearly trade with every level of subtotal over flow, product type and partner.

    A column that a level combines is null and its flag (``all_accounts``,
    ``all_product_types``, ``all_partners``) is true. The levels are built from the finest
    groups, so the records are read and combined once, not once for each level.
    """
    finest = (
        clean.where(F.col("time_ref").isNotNull())
        .groupBy(F.year("time_ref").alias("year"), *_LEVELS)
        .agg(money_sum(F.col("value")).alias("_value"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_partner", F.col("country_code"))
    )
    levels = [[F.col("year"), *map(F.col, kept)] for n in range(len(_LEVELS) + 1) for kept in combinations(_LEVELS, n)]
    flags = dict(zip(_LEVELS, ("all_accounts", "all_product_types", "all_partners")))
    return (
        finest.groupingSets(levels, "year", *_LEVELS)
        .agg(
            *[(F.grouping(column) == 1).alias(flag) for column, flag in flags.items()],
            money_sum(F.col("_value")).alias("total_value"),
            F.sum("_n").alias("n_rows"),
            F.count_distinct("_partner").alias("n_partners"),
        )
        .select("year", *_LEVELS, *flags.values(), "total_value", "n_rows", "n_partners")
    )


def reconcile_subtotals(raw: DataFrame) -> DataFrame:
    """Each delivered subtotal against the sum of the partners' own rows.

    One row per period, flow, product type, code and subtotal label with a value. All labels
    and the partners' sum come from one aggregate, so no rows are joined.
    """
    value, partner = F.col("value"), F.col("country_code")
    subtotals = [money_sum(F.when(partner == label, value)) for label in TOTAL_LABELS]
    sums = raw.where(partner.isNotNull()).groupBy("time_ref", "account", "product_type", "code").agg(
        F.coalesce(money_sum(F.when(is_partner(partner, TOTAL_LABELS), value)), F.lit(0).cast("decimal(38,2)")).alias("partner_value"),
        F.array(*[F.struct(F.lit(label).alias("label"), total.alias("total")) for label, total in zip(TOTAL_LABELS, subtotals)]).alias("_subtotals"),
    )
    return (
        sums.withColumn("_s", F.explode("_subtotals"))
        .where(F.col("_s.total").isNotNull())
        .select(
            "time_ref", "account", "product_type", "code", F.col("_s.label").alias("subtotal_label"),
            F.col("_s.total").alias("subtotal_value"), "partner_value",
            (F.col("_s.total") - F.col("partner_value")).cast("decimal(38,2)").alias("difference"),
        )
    )


def chapter_number(code: Column) -> Column:
    """The chapter of a goods code of one to six digits, edge spaces aside; null for other texts.

    Headings (three or four digits) lose their last two digits, lines (five or six) their last four.
    """
    text = F.trim(code)
    dropped = F.when(F.length(text) > 4, 4).when(F.length(text) > 2, 2).otherwise(0)
    return F.when(text.rlike(r"^[0-9]{1,6}\z"), F.substring(text, F.lit(1), F.length(text) - dropped).cast("int"))


def chapter_categories(goods: DataFrame) -> DataFrame:
    """The category text of each chapter (``_chapter``, ``goods_category``); a chapter with several texts takes the smallest."""
    return goods.groupBy(F.col("Level_1").alias("_chapter")).agg(F.min("Level_1_desc").alias("goods_category")).where("goods_category IS NOT NULL")


def partner_category_mix(exports: DataFrame, goods: DataFrame) -> DataFrame:
    """Per partner and year, each goods category's total value and share in what the partner buys.

    A chapter with several category texts takes the smallest. Rows without a year, a value or a
    category are left out. Shares are null when the partner's total of the year is zero.
    """
    totals = (
        exports.where(F.col("year").isNotNull() & F.col("value").isNotNull())
        .withColumn("_chapter", chapter_number(F.col("code")))
        .join(broadcast_if_small(chapter_categories(goods)), "_chapter")
        .groupBy("country_code", "year", "goods_category")
        .agg(money_sum(F.col("value")).alias("total_value"))
    )
    everything = F.sum("total_value").over(Window.partitionBy("country_code", "year"))
    share = F.when(everything != 0, F.col("total_value").cast("double") / everything.cast("double"))
    return totals.withColumn("share", share)


def trend_revisions(clean: DataFrame, report_days: int = 90) -> DataFrame:
    """Whether later deliveries overturned the trend first reported for a partner's quarter.

    A quarter is first reported ``report_days`` days after its end, from what had arrived by then, for
    the quarter itself and for the one before it. Each quarter is therefore summed three times in one
    pass: as known today, at its own first report, and at the next quarter's.
    """
    year, quarter, value = F.year("time_ref"), F.quarter("time_ref"), F.col("value")
    arrived = lambda end: F.col("received_at") <= end + F.make_interval(hours=F.lit(24 * report_days))
    totals = (
        clean.where(F.col("time_ref").isNotNull())
        .groupBy("country_code", year.alias("year"), quarter.alias("quarter"))
        .agg(
            money_sum(value).alias("_latest"),
            money_sum(F.when(arrived(quarter_end_utc(year, quarter)), value)).alias("_first"),
            money_sum(F.when(arrived(quarter_end_utc(year, quarter + 1)), value)).alias("_at_next"),
        )
        .withColumn("_q", quarter_index(F.col("year"), F.col("quarter")))
    )
    window = Window.partitionBy("country_code").orderBy("_q")
    before = lambda column: F.when(F.lag("_q").over(window) == F.col("_q") - 1, F.lag(column).over(window))
    return (
        totals.withColumns({
            "first_difference": (F.col("_first") - before("_at_next")).cast("decimal(38,2)"),
            "latest_difference": (F.col("_latest") - before("_latest")).cast("decimal(38,2)"),
        })
        .withColumns({"first_trend": trend_label(F.col("first_difference")), "latest_trend": trend_label(F.col("latest_difference"))})
        .withColumn("trend_changed", F.col("first_trend") != F.col("latest_trend"))
        .select("country_code", "year", "quarter", "first_difference", "first_trend", "latest_difference", "latest_trend", "trend_changed")
    )
