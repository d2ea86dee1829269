"""Partners as markets: how long they keep buying, the season in their trade, and yearly fact sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.functions import is_partner, money_sum, period_to_date, quarter_index
from kauri.operators.cleaning import for_flow
from kauri.operators.summaries import chapter_categories, chapter_number
from kauri.operators.trends import quarterly_totals
from kauri.session import broadcast_if_small


def export_spells(repaired: DataFrame) -> DataFrame:
    """Unbroken runs of years in which a partner buys a goods heading.

    ``repaired`` holds records with standard keys, not rolled up. A partner buys a heading in a year that has a goods export of
    positive value under it or one of its lines. One row per run: ``country_code``, ``heading``, ``first_year``,
    ``last_year``, ``n_years`` and ``is_current``, true when the run lasts up to the latest year of all.
    The records shrink to partner, heading and year before they are shuffled.
    """
    bought = for_flow(repaired).where(is_partner(F.col("country_code")) & F.col("code").rlike(r"^([0-9]{4}|[0-9]{6})\z") & (F.col("value") > 0))
    years = (
        bought.select("country_code", F.substring("code", 1, 4).alias("heading"), F.year(period_to_date(F.col("time_ref"))).alias("_year"))
        .where(F.col("_year").isNotNull())
        .distinct()
        .checkpoint()  # read twice, for the runs and for the latest year
    )
    # In a run the year and its place rise together, so their difference names the run.
    place = F.row_number().over(Window.partitionBy("country_code", "heading").orderBy("_year"))
    runs = years.withColumn("_run", F.col("_year") - place).groupBy("country_code", "heading", "_run").agg(
        F.min("_year").alias("first_year"), F.max("_year").alias("last_year"), F.count(F.lit(1)).cast("int").alias("n_years")
    )
    latest = F.lit(years.agg(F.max("_year")).first()[0])
    return runs.select("country_code", "heading", "first_year", "last_year", "n_years", (F.col("last_year") == latest).alias("is_current"))


def seasonally_adjusted_trend(clean: DataFrame) -> DataFrame:
    """Quarterly totals with each partner's usual seasonal pattern removed, and their trend.

    A quarter's level is the centred average over one year, with half of each quarter at its ends. The mean ratio of total to level over all
    years, scaled to average 1 over the four quarters, is the season's factor. Partners without a positive
    factor for every quarter are left out. All windows run over one row per partner and
    quarter and share one shuffle.
    """
    totals = quarterly_totals(clean).where(F.col("total_value").isNotNull()).withColumn("_q", quarter_index(F.col("year"), F.col("quarter")))
    partner = Window.partitionBy("country_code")
    by_time = partner.orderBy("_q")
    year_around, middle = by_time.rangeBetween(-2, 2), by_time.rangeBetween(-1, 1)
    twice = (F.sum("total_value").over(year_around) + F.sum("total_value").over(middle)).cast("double")
    level = F.when(F.count(F.lit(1)).over(year_around) == 5, twice / 8)
    ratios = totals.withColumn("_level", level).withColumn("_ratio", F.when(F.col("_level") > 0, F.col("total_value").cast("double") / F.col("_level")))
    seasons = [f"_season_{n}" for n in range(1, 5)]
    means = ratios.withColumns({s: F.avg(F.when(F.col("quarter") == n, F.col("_ratio"))).over(partner) for n, s in enumerate(seasons, 1)})
    average = sum((F.col(s) for s in seasons), F.lit(0.0)) / 4
    complete = means.where(" AND ".join(f"{s} > 0" for s in seasons))
    adjusted = complete.withColumn("seasonal_factor", F.element_at(F.array(*seasons), F.col("quarter")) / average).withColumn(
        "adjusted_value", F.col("total_value").cast("double") / F.col("seasonal_factor")
    )
    before = F.when(F.lag("_q").over(by_time) == F.col("_q") - 1, F.lag("adjusted_value").over(by_time))
    rises = F.when(F.col("adjusted_value") > F.col("prev_adjusted"), "Increase").when(F.col("prev_adjusted").isNotNull(), "Decrease")
    return adjusted.withColumn("prev_adjusted", before).select(
        "country_code", "year", "quarter", "total_value", "seasonal_factor", "adjusted_value", "prev_adjusted", rises.alias("trend")
    )


def partner_fact_sheets(clean: DataFrame, goods: DataFrame, countries: DataFrame, top: int = 5) -> DataFrame:
    """Exports, imports, balance, rank and leading goods categories of every partner and year.

    The records are read and combined once, to one total per partner, year, flow and chapter; everything
    else comes from these. Category lists are cut to ``top`` entries before they are gathered.
    Equal totals order categories by their text; partners with equal trade share a rank.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    chapter = F.when(F.col("product_type") == "Goods", chapter_number(F.col("code")))
    by_chapter = (
        clean.where(F.col("time_ref").isNotNull() & F.col("account").isin("Exports", "Imports"))
        .groupBy("country_code", F.year("time_ref").alias("year"), "account", chapter.alias("_chapter"))
        .agg(money_sum(F.col("value")).alias("_value"))
    )
    by_category = (
        by_chapter.join(broadcast_if_small(chapter_categories(goods)), "_chapter", "left")
        .groupBy("country_code", "year", "account", "goods_category")
        .agg(money_sum(F.col("_value")).alias("_value"))
    )
    listed = F.col("goods_category").isNotNull() & F.col("_value").isNotNull()
    order = Window.partitionBy("country_code", "year", "account").orderBy(listed.desc(), F.col("_value").desc(), "goods_category")
    flow = lambda account: F.coalesce(F.sum(F.when(F.col("account") == account, F.col("_value"))), zero).cast("decimal(38,2)")
    leaders = lambda account: F.sort_array(F.collect_list(F.when((F.col("account") == account) & listed & (F.col("_place") <= top), F.struct("_place", "goods_category"))))["goods_category"]
    sheets = (
        by_category.withColumn("_place", F.row_number().over(order))
        .groupBy("country_code", "year")
        .agg(flow("Exports").alias("exports"), flow("Imports").alias("imports"), leaders("Exports").alias("top_exports"), leaders("Imports").alias("top_imports"))
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy((F.col("exports") + F.col("imports")).desc())).cast("long")
    labels = countries.groupBy("country_code").agg(F.min("country_label").alias("country_label"))
    return (
        sheets.withColumns({"balance": (F.col("exports") - F.col("imports")).cast("decimal(38,2)"), "trade_rank": rank})
        .join(broadcast_if_small(labels), "country_code", "left")
        .select("country_code", "year", "country_label", "exports", "imports", "balance", "trade_rank", "top_exports", "top_imports")
    )
