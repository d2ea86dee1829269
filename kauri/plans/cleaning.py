"""Named cleaning jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import cleaning, quality
from kauri.plans.common import (
    CLEANED_TRADE_SQL,
    GOODS_EXPORTS_SQL,
    PERIOD_DATE_SQL,
    TOTAL_LABELS_SQL,
    cleaned,
    exports,
    goods,
)
from kauri.session import new_run_dir
from kauri.sources import published
from kauri.sources.tables import read_table


def parse_period(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record with its period turned into a date on day 30 of the month."""
    return cleaning.parse_period(read_table(spark, folder, "trade_records"))


PARSE_PERIOD_SQL = f"""
SELECT {PERIOD_DATE_SQL} AS time_ref, account, code, country_code, product_type, value, received_at
FROM trade_records
"""


def drop_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records without subtotal rows and rows with no partner."""
    return cleaning.drop_totals(read_table(spark, folder, "trade_records"))


DROP_TOTALS_SQL = f"""
SELECT * FROM trade_records
WHERE country_code IS NOT NULL AND country_code NOT IN {TOTAL_LABELS_SQL}
"""


def roll_up_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records with goods codes shortened by length."""
    return cleaning.roll_up_codes(read_table(spark, folder, "trade_records"))


ROLL_UP_CODES_SQL = """
SELECT time_ref, account,
       CASE WHEN product_type = 'Goods' AND length(code) = 4 THEN substring(code, 1, 2)
            WHEN product_type = 'Goods' AND length(code) = 3 THEN substring(code, 1, 1)
            ELSE code END AS code,
       country_code, product_type, value, received_at
FROM trade_records
"""


def clean_goods(spark: SparkSession, folder: str) -> DataFrame:
    """The goods classification with chapter columns named ``code`` and ``goods_category``."""
    return cleaning.clean_goods(goods(spark, folder))


CLEAN_GOODS_SQL = """
SELECT Level_1 AS code, Level_1_desc AS goods_category, Level_2, Level_2_desc FROM goods_classes
"""


def cleaned_trade(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trade records, without the archive and staging side effects."""
    return cleaned(spark, folder)


CLEANED_TRADE_RESULT_SQL = CLEANED_TRADE_SQL


def goods_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The goods-export rows of the cleaned records, with their year."""
    return exports(spark, folder)


GOODS_EXPORTS_RESULT_SQL = GOODS_EXPORTS_SQL


def dedupe_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw record once."""
    return cleaning.dedupe_records(read_table(spark, folder, "trade_records"))


DEDUPE_TRADE_RECORDS_SQL = "SELECT DISTINCT * FROM trade_records"


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that arrive more than once, with their number of copies."""
    return cleaning.repeated_records(read_table(spark, folder, "trade_records"))


REPEATED_ROWS_REPORT_SQL = """
SELECT time_ref, account, code, country_code, product_type, value, received_at,
       count(*) AS n_copies
FROM trade_records
GROUP BY ALL
HAVING count(*) >= 2
"""


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type, row count and null count of each raw trade column."""
    return quality.profile_table(read_table(spark, folder, "trade_records"))


PROFILE_TABLE_SQL = """
WITH n AS (
  SELECT count(*) AS n_rows,
         count(*) - count(time_ref) AS c1, count(*) - count(account) AS c2,
         count(*) - count(code) AS c3, count(*) - count(country_code) AS c4,
         count(*) - count(product_type) AS c5, count(*) - count(value) AS c6,
         count(*) - count(received_at) AS c7
  FROM trade_records)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, n_rows, CAST(n_nulls AS BIGINT) AS n_nulls
FROM n, (VALUES (1, 'time_ref', 'int'), (2, 'account', 'string'), (3, 'code', 'string'),
                (4, 'country_code', 'string'), (5, 'product_type', 'string'),
                (6, 'value', 'decimal(18,2)'), (7, 'received_at', 'timestamp')) AS t(position, column_name, data_type),
     LATERAL (SELECT CASE position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4
                                   WHEN 5 THEN c5 WHEN 6 THEN c6 ELSE c7 END AS n_nulls)
"""


def validate_and_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw records that cleaning drops or cannot fully read, each with its reasons.

    Every raw record is published either in ``valid_records`` or in
    ``quarantined_records`` (with its reasons) under ``root``, by default a new
    folder in the shared folder; the quarantined table is returned.
    """
    root = root or new_run_dir(spark, "quarantine")
    valid, rejected = quality.split_valid(read_table(spark, folder, "trade_records"))
    published.publish(spark, root, {"valid_records": valid, "quarantined_records": rejected})
    return published.read_published(spark, root, "quarantined_records")


VALIDATE_AND_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN country_code IS NULL THEN 'no_partner' END,
      CASE WHEN country_code IN {TOTAL_LABELS_SQL} THEN 'subtotal' END,
      CASE WHEN ({PERIOD_DATE_SQL}) IS NULL THEN 'bad_period' END,
      CASE WHEN value IS NULL THEN 'no_value' END,
      CASE WHEN account IS NULL OR account NOT IN ('Exports', 'Imports') THEN 'bad_flow' END,
      CASE WHEN product_type IS NULL OR product_type NOT IN ('Goods', 'Services') THEN 'bad_product' END,
      CASE WHEN code IS NULL THEN 'no_code' END], lambda x: x IS NOT NULL) AS reasons
  FROM trade_records) AS t
WHERE len(reasons) > 0
"""


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per period, the rows and value that arrived more than 90 days after the month ended."""
    return quality.late_deliveries(cleaned(spark, folder), 90)


LATE_DELIVERIES_SQL = f"""WITH clean AS ({CLEANED_TRADE_SQL}),
d AS (SELECT *, received_at > timezone('UTC', CAST(date_trunc('month', time_ref) + INTERVAL 1 MONTH AS TIMESTAMP)
                                              + INTERVAL 90 DAY) AS late
      FROM clean WHERE time_ref IS NOT NULL)
SELECT CAST(year(time_ref) AS INTEGER) AS year, CAST(month(time_ref) AS INTEGER) AS month,
       count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       CAST(coalesce(sum(value) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_value,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY 1, 2
"""
