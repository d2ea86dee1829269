"""Cleaning of the trade records and the goods classification.

Each step is a narrow transformation (a filter or a projection), so cleaning
never shuffles: Spark fuses it into the Parquet scan, and the partner filter is
pushed into the scan itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.functions import TOTAL_LABELS, is_partner, is_product_code, period_to_date, roll_up_goods_code


def parse_period(df: DataFrame, column: str = "time_ref") -> DataFrame:
    """Replace the ``yyyyMM`` period with a date on day 30 of its month.

    Rows whose period cannot be read keep a null date; no row is removed.
    """
    return df.withColumn(column, period_to_date(F.col(column)))


def drop_totals(df: DataFrame, labels=TOTAL_LABELS) -> DataFrame:
    """Remove subtotal rows and rows with no partner.

    A row goes when ``country_code`` is null or exactly one of ``labels``; the
    match is exact, so ``'TOT (other)'``, ``'tot'`` and ``'TO'`` stay.
    """
    return df.where(is_partner(F.col("country_code"), labels))


def roll_up_codes(df: DataFrame) -> DataFrame:
    """Shorten goods codes by length (4 characters keep 2, 3 keep 1)."""
    return df.withColumn("code", roll_up_goods_code(F.col("code"), F.col("product_type")))


def clean_trade(raw: DataFrame) -> DataFrame:
    """The cleaned trade records: partners only, periods as dates, goods codes rolled up.

    Every other column passes through unchanged and repeated rows are kept.
    """
    return roll_up_codes(parse_period(drop_totals(raw)))


def clean_goods(raw: DataFrame) -> DataFrame:
    """The goods classification with its chapter columns named for joining."""
    return raw.withColumnsRenamed({"Level_1": "code", "Level_1_desc": "goods_category"})


def for_partners(df: DataFrame, codes) -> DataFrame:
    """The rows of the given partners (exact codes)."""
    return df.where(F.col("country_code").isin(*codes))


def for_flow(df: DataFrame, account: str = "Exports", product_type: str = "Goods") -> DataFrame:
    """The rows of one flow and product type, both matched exactly."""
    return df.where((F.col("account") == account) & (F.col("product_type") == product_type))


def drop_zero_code(df: DataFrame) -> DataFrame:
    """Rows whose code is a whole number other than zero; zero, null and text codes go."""
    return df.where(is_product_code(F.col("code")))


def goods_exports(clean: DataFrame) -> DataFrame:
    """Goods-export rows of the cleaned records, with the calendar year of the period.

    ``account`` must be exactly ``'Exports'`` and ``product_type`` exactly
    ``'Goods'``; the year is null when the date is.
    """
    return for_flow(clean, "Exports", "Goods").withColumn("year", F.year("time_ref"))


def dedupe_records(df: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null and text compares exactly.

    Spark first combines repeats inside each input partition, so only distinct
    rows cross the shuffle.
    """
    return df.distinct()


def repeated_records(df: DataFrame) -> DataFrame:
    """Rows that occur at least twice, with ``n_copies``, the number of occurrences."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
