"""Goods bought together: categories that lead the purchases of the same partners in the same years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.operators.summaries import partner_category_mix


def leading_categories(exports: DataFrame, goods: DataFrame, top: int = 10) -> DataFrame:
    """Per partner and year, ``items``: the ``top`` goods categories by value, ties in order of their text."""
    order = Window.partitionBy("country_code", "year").orderBy(F.desc("total_value"), "goods_category")
    ranked = partner_category_mix(exports, goods).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= top)
    return ranked.groupBy("country_code", "year").agg(F.sort_array(F.collect_list("goods_category")).alias("items"))


def goods_bought_together(exports: DataFrame, goods: DataFrame, top: int = 10, min_support: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """Rules "who buys these categories also buys that one", found with Spark ML's frequent-pattern tree.

    A basket holds the leading categories of one partner and year. Returns ``antecedent`` (sorted), ``consequent``, ``support`` (share of all
    baskets with the whole rule), ``confidence`` (share of the antecedent's baskets that hold the consequent too) and
    ``lift`` (that share against the consequent's share of all baskets; above 1, the goods go together).
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = leading_categories(exports, goods, top).checkpoint()  # one row per partner and year; the tree reads it twice
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    return rules.select(F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), "support", "confidence", "lift")
