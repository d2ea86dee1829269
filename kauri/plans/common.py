"""Inputs shared by the named jobs: the cleaned records and the goods exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators.cleaning import clean_trade, goods_exports
from kauri.sources.tables import read_table


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trade records of a table folder."""
    return clean_trade(read_table(spark, folder, "trade_records"))


def exports(spark: SparkSession, folder: str) -> DataFrame:
    """The goods-export rows of the cleaned trade records, with their year."""
    return goods_exports(cleaned(spark, folder))


def goods(spark: SparkSession, folder: str) -> DataFrame:
    """The goods classification as stored."""
    return read_table(spark, folder, "goods_classes")


# SQL text over the raw tables, written for DuckDB, that states the same
# results independently of the DataFrame code. Each query builds on these.

TOTAL_LABELS_SQL = "('TOT', 'TOT (BoP basis)', 'TOT (OMT FOB)', 'TOT (OMT CIF)', 'TOT (OMT VFD)')"

PERIOD_DATE_SQL = """CASE WHEN time_ref BETWEEN 100000 AND 999999
           AND time_ref % 100 BETWEEN 1 AND 12 AND time_ref % 100 <> 2
         THEN make_date(CAST(time_ref // 100 AS BIGINT), CAST(time_ref % 100 AS BIGINT), 30) END"""

CLEANED_TRADE_SQL = f"""
SELECT {PERIOD_DATE_SQL} AS time_ref,
       account,
       CASE WHEN product_type = 'Goods' AND length(code) = 4 THEN substring(code, 1, 2)
            WHEN product_type = 'Goods' AND length(code) = 3 THEN substring(code, 1, 1)
            ELSE code END AS code,
       country_code, product_type, value, received_at
FROM trade_records
WHERE country_code IS NOT NULL AND country_code NOT IN {TOTAL_LABELS_SQL}
"""

GOODS_EXPORTS_SQL = f"""
SELECT *, CAST(year(time_ref) AS INTEGER) AS year
FROM ({CLEANED_TRADE_SQL}) AS c
WHERE account = 'Exports' AND product_type = 'Goods'
"""


def whole_number_sql(column: str) -> str:
    """SQL for a code read as a whole number (trimmed, optional sign, ASCII digits), else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({column}) AS DECIMAL(38,0)) END"
    )


def half_up_sql(numerator: str, denominator: str) -> str:
    """SQL for numerator / denominator, whole numbers, rounded half away from zero."""
    n = f"abs(CAST({numerator} AS HUGEINT))"
    d = f"abs(CAST({denominator} AS HUGEINT))"
    magnitude = f"(({n} * 2 + {d}) // ({d} * 2))"
    return (
        f"CASE WHEN {denominator} <> 0 THEN "
        f"CASE WHEN ({numerator} < 0) <> ({denominator} < 0) THEN -{magnitude} ELSE {magnitude} END END"
    )
