"""Joins of the trade records with the three classifications.

The classifications are fixed lookup tables of a few hundred to a few
thousand rows. They are broadcast after a size check, so the trade records are
joined where they lie and never shuffled for a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.functions import money_sum, whole_number
from kauri.session import broadcast_if_small


def chapter_categories(goods: DataFrame) -> DataFrame:
    """One category per chapter: the smallest ``Level_1_desc`` in code-point order."""
    return goods.groupBy(F.col("Level_1").cast("decimal(38,0)").alias("_chapter")).agg(
        F.min("Level_1_desc").alias("goods_category")
    )


def labeled_trade(
    clean: DataFrame, goods: DataFrame, countries: DataFrame, services: DataFrame
) -> DataFrame:
    """The cleaned records with partner label, goods category and service label.

    Every input row appears exactly once: each lookup table holds at most one
    row per key, and all three joins are left joins.
    """
    country = broadcast_if_small(countries.dropDuplicates(["country_code"]))
    chapter = broadcast_if_small(chapter_categories(goods))
    service = broadcast_if_small(
        services.dropDuplicates(["code"]).withColumnRenamed("code", "_service_code")
    )
    goods_row = F.col("product_type") == "Goods"
    services_row = F.col("product_type") == "Services"
    keyed = clean.withColumns(
        {
            "_chapter": F.when(goods_row, whole_number(F.col("code"))),
            "_service": F.when(services_row, F.col("code")),
        }
    )
    joined = (
        keyed.join(country, "country_code", "left")
        .join(chapter, "_chapter", "left")
        .join(service, keyed["_service"] == service["_service_code"], "left")
    )
    return joined.select(*clean.columns, "country_label", "goods_category", "service_label")


def unclassified_trade(
    clean: DataFrame, goods: DataFrame, countries: DataFrame, services: DataFrame
) -> DataFrame:
    """Partner and product codes that the classifications lack, with rows and value.

    Reasons: ``unknown_country`` (partner not in the country table),
    ``unknown_goods`` (goods code that is not a whole number, or a non-zero one
    matching no chapter; zero codes are totals) and ``unknown_service``
    (services code not in the services table). A row can count under two
    reasons. Each row is tagged in one pass with three broadcast lookups, then
    aggregated per (reason, item).
    """
    known_country = broadcast_if_small(
        countries.select(F.col("country_code").alias("_known_country"), F.lit(True).alias("_cc")).distinct()
    )
    known_chapter = broadcast_if_small(
        goods.select(F.col("Level_1").cast("decimal(38,0)").alias("_known_chapter"), F.lit(True).alias("_ch")).distinct()
    )
    known_service = broadcast_if_small(
        services.select(F.col("code").alias("_known_service"), F.lit(True).alias("_sv")).distinct()
    )
    number = whole_number(F.col("code"))
    tagged = (
        clean.withColumn("_number", number)
        .join(known_country, F.col("country_code") == F.col("_known_country"), "left")
        .join(known_chapter, F.col("_number") == F.col("_known_chapter"), "left")
        .join(known_service, F.col("code") == F.col("_known_service"), "left")
    )
    goods_row = F.col("product_type") == "Goods"
    services_row = F.col("product_type") == "Services"
    unknown_goods = goods_row & (
        F.col("_number").isNull() | ((F.col("_number") != 0) & F.col("_ch").isNull())
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_cc").isNull(), F.struct(F.lit("unknown_country").alias("reason"), F.col("country_code").alias("item"))),
            F.when(unknown_goods, F.struct(F.lit("unknown_goods").alias("reason"), F.col("code").alias("item"))),
            F.when(services_row & F.col("_sv").isNull(), F.struct(F.lit("unknown_service").alias("reason"), F.col("code").alias("item"))),
        )
    )
    exploded = tagged.select(F.explode(reasons).alias("_r"), "value").select("_r.reason", "_r.item", "value")
    return exploded.groupBy("reason", "item").agg(
        F.count(F.lit(1)).alias("n_rows"), money_sum(F.col("value")).alias("total_value")
    )


def service_hierarchy(services: DataFrame) -> DataFrame:
    """Each service code with its label, level and parent.

    The parent is the longest proper prefix that is itself a code, and the
    level is 1 plus the number of such prefixes. Every code is expanded into its
    proper prefixes and those are equi-joined with the codes, so the work grows
    with the total code length rather than with pairs of codes.
    """
    codes = services.dropDuplicates(["code"])
    prefixes = codes.select(
        "code",
        F.explode(F.sequence(F.lit(1), F.length("code") - 1)).alias("_len"),
    ).where((F.col("_len") >= 1) & (F.col("_len") < F.length("code")))
    prefixes = prefixes.withColumn("_prefix", F.substring("code", 1, F.col("_len").cast("int")))
    known = codes.select(F.col("code").alias("_prefix"))
    ancestors = prefixes.join(known, "_prefix", "inner")
    summary = ancestors.groupBy("code").agg(
        F.count(F.lit(1)).alias("_n_ancestors"),
        F.max_by("_prefix", "_len").alias("parent_code"),
    )
    return codes.join(summary, "code", "left").select(
        "code",
        "service_label",
        (F.coalesce(F.col("_n_ancestors"), F.lit(0)) + 1).cast("int").alias("level"),
        "parent_code",
    )


def services_by_class(clean: DataFrame, services: DataFrame) -> DataFrame:
    """Services trade per classified code, year and account, with label, level and parent.

    Records are aggregated first; only the per-(code, year, account) totals
    meet the hierarchy. Values are not added up the hierarchy, since the
    records mix levels.
    """
    rows = clean.where(
        (F.col("product_type") == "Services")
        & F.col("time_ref").isNotNull()
        & F.col("value").isNotNull()
    )
    totals = rows.groupBy("code", F.year("time_ref").alias("year"), "account").agg(
        money_sum(F.col("value")).alias("total_value"), F.count(F.lit(1)).alias("n_rows")
    )
    hierarchy = broadcast_if_small(service_hierarchy(services))
    return totals.join(hierarchy, "code", "inner").select(
        "code", "year", "account", "service_label", "level", "parent_code", "total_value", "n_rows"
    )


def goods_category_exports(exports: DataFrame, goods: DataFrame) -> DataFrame:
    """Yearly goods-export totals per category, counting every chapter of a category.

    A row belongs to each distinct category of its chapter; rows whose chapter
    matches nothing, or with a null year or value, are left out.
    """
    chapters = broadcast_if_small(
        goods.select(
            F.col("Level_1").cast("decimal(38,0)").alias("_chapter"),
            F.col("Level_1_desc").alias("goods_category"),
        ).distinct()
    )
    rows = exports.where(F.col("year").isNotNull() & F.col("value").isNotNull()).withColumn(
        "_chapter", whole_number(F.col("code"))
    )
    return (
        rows.join(chapters, "_chapter", "inner")
        .groupBy("year", "goods_category")
        .agg(money_sum(F.col("value")).alias("total_value"), F.count(F.lit(1)).alias("n_rows"))
    )


def goods_heading_exports(exports: DataFrame, goods: DataFrame) -> DataFrame:
    """Yearly goods-export totals per four-digit heading, from six-digit line codes.

    The roll-up of the cleaned records keeps six-digit codes whole, so the
    heading of a line is its first four characters. Only codes of exactly six
    ASCII digits count, and rows with a null year or value are left out. The
    heading's description is the smallest ``Level_2_desc`` of that heading in
    the goods classification, or null when the heading is not classified.
    """
    headings = broadcast_if_small(
        goods.where(F.col("Level_2").isNotNull())
        .groupBy(F.col("Level_2").alias("heading"))
        .agg(F.min("Level_2_desc").alias("heading_desc"))
    )
    lines = exports.where(
        F.col("code").rlike(r"^[0-9]{6}\z") & F.col("year").isNotNull() & F.col("value").isNotNull()
    )
    totals = lines.groupBy("year", F.substring("code", 1, 4).alias("heading")).agg(
        money_sum(F.col("value")).alias("total_value"), F.count(F.lit(1)).alias("n_rows")
    )
    return totals.join(headings, "heading", "left").select(
        "year", "heading", "heading_desc", "total_value", "n_rows"
    )


def services_trend_by_level(clean: DataFrame, services: DataFrame) -> DataFrame:
    """Quarterly services totals per level of the services hierarchy.

    Each dated services record with a value counts once, at the level of its
    own code; codes missing from the services classification are left out.
    The records are aggregated per (code, quarter) before they meet the
    hierarchy, so only those totals are joined. Columns: level, year,
    quarter, n_codes, total_value and n_rows.
    """
    rows = clean.where(
        (F.col("product_type") == "Services")
        & F.col("time_ref").isNotNull()
        & F.col("value").isNotNull()
    )
    per_code = rows.groupBy(
        "code", F.year("time_ref").alias("year"), F.quarter("time_ref").alias("quarter")
    ).agg(money_sum(F.col("value")).alias("_total"), F.count(F.lit(1)).alias("_n"))
    levels = broadcast_if_small(service_hierarchy(services).select("code", "level"))
    return (
        per_code.join(levels, "code", "inner")
        .groupBy("level", "year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("n_codes"),
            money_sum(F.col("_total")).alias("total_value"),
            F.sum("_n").alias("n_rows"),
        )
    )
