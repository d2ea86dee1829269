"""Named reports that join the trade records with the classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import classes
from kauri.plans.common import CLEANED_TRADE_SQL, cleaned, goods
from kauri.plans.common import whole_number_sql
from kauri.sources.tables import read_table

_CLEAN = f"WITH clean AS ({CLEANED_TRADE_SQL})"


def labeled_trade(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records with partner label, goods category and service label."""
    return classes.labeled_trade(
        cleaned(spark, folder),
        goods(spark, folder),
        read_table(spark, folder, "country_classes"),
        read_table(spark, folder, "service_classes"),
    )


LABELED_TRADE_SQL = f"""{_CLEAN},
ch AS (SELECT CAST(Level_1 AS DECIMAL(38,0)) AS chapter, min(Level_1_desc) AS goods_category
       FROM goods_classes GROUP BY Level_1)
SELECT clean.*, cc.country_label, ch.goods_category, sc.service_label
FROM clean
LEFT JOIN country_classes AS cc ON clean.country_code = cc.country_code
LEFT JOIN ch ON clean.product_type = 'Goods' AND ({whole_number_sql('clean.code')}) = ch.chapter
LEFT JOIN service_classes AS sc ON clean.product_type = 'Services' AND clean.code = sc.code
"""


def unclassified_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Partner and product codes that the classifications lack, with their rows and value."""
    return classes.unclassified_trade(
        cleaned(spark, folder),
        goods(spark, folder),
        read_table(spark, folder, "country_classes"),
        read_table(spark, folder, "service_classes"),
    )


UNCLASSIFIED_TRADE_SQL = f"""{_CLEAN},
t AS (SELECT *, {whole_number_sql('code')} AS num FROM clean),
r AS (
  SELECT 'unknown_country' AS reason, country_code AS item, value FROM t
  WHERE country_code NOT IN (SELECT country_code FROM country_classes)
  UNION ALL
  SELECT 'unknown_goods', code, value FROM t
  WHERE product_type = 'Goods'
    AND (num IS NULL OR (num <> 0 AND num NOT IN (SELECT CAST(Level_1 AS DECIMAL(38,0)) FROM goods_classes)))
  UNION ALL
  SELECT 'unknown_service', code, value FROM t
  WHERE product_type = 'Services'
    AND NOT EXISTS (SELECT 1 FROM service_classes AS s WHERE s.code = t.code))
SELECT reason, item, count(*) AS n_rows, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
FROM r GROUP BY reason, item
"""


def services_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Services trade per classified code, year and flow, with label, level and parent."""
    return classes.services_by_class(
        cleaned(spark, folder), read_table(spark, folder, "service_classes")
    )


_SERVICE_LEVELS = """
h AS (
  SELECT s.code, s.service_label,
         CAST(1 + (SELECT count(*) FROM service_classes AS p
                   WHERE length(p.code) < length(s.code) AND starts_with(s.code, p.code)) AS INTEGER) AS level,
         (SELECT p.code FROM service_classes AS p
          WHERE length(p.code) < length(s.code) AND starts_with(s.code, p.code)
          ORDER BY length(p.code) DESC LIMIT 1) AS parent_code
  FROM service_classes AS s)"""

SERVICES_BY_CLASS_SQL = f"""{_CLEAN},{_SERVICE_LEVELS}
SELECT t.code, t.year, t.account, h.service_label, h.level, h.parent_code, t.total_value, t.n_rows
FROM (SELECT code, CAST(year(time_ref) AS INTEGER) AS year, account,
             CAST(sum(value) AS DECIMAL(38,2)) AS total_value, count(*) AS n_rows
      FROM clean
      WHERE product_type = 'Services' AND time_ref IS NOT NULL AND value IS NOT NULL
      GROUP BY 1, 2, 3) AS t
JOIN h ON t.code = h.code
"""


def services_trend_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly services totals per level of the services hierarchy."""
    return classes.services_trend_by_level(
        cleaned(spark, folder), read_table(spark, folder, "service_classes")
    )


SERVICES_TREND_BY_LEVEL_SQL = f"""{_CLEAN},{_SERVICE_LEVELS}
SELECT h.level, CAST(year(time_ref) AS INTEGER) AS year, CAST(quarter(time_ref) AS INTEGER) AS quarter,
       count(DISTINCT clean.code) AS n_codes, CAST(sum(value) AS DECIMAL(38,2)) AS total_value,
       count(*) AS n_rows
FROM clean JOIN h ON clean.code = h.code
WHERE product_type = 'Services' AND time_ref IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3
"""
