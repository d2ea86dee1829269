"""Named goods-export reports over a table folder: Task 2 and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import classes, exports as ex
from kauri.plans.common import GOODS_EXPORTS_SQL, exports, goods, half_up_sql, whole_number_sql

_EXPORTS = f"WITH ge AS ({GOODS_EXPORTS_SQL})"


def export_row_max(spark: SparkSession, folder: str) -> DataFrame:
    """The largest single goods-export value per partner and year."""
    return ex.export_row_max(exports(spark, folder))


EXPORT_ROW_MAX_SQL = f"""{_EXPORTS}
SELECT country_code, year, max(value) AS value FROM ge GROUP BY country_code, year
"""


def largest_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and year, the goods-export rows holding the largest single value."""
    return ex.largest_export_rows(exports(spark, folder))


_PRODUCT_CODE = (
    "coalesce(regexp_full_match(trim(code), '[+-]?[0-9]+') AND NOT regexp_full_match(trim(code), '[+-]?0+'), false)"
)

# The SQL statement joins the rows back to their group maxima, which checks
# the ranking form independently.
_WINNERS = f"""{_EXPORTS},
mx AS (SELECT country_code, year, max(value) AS value FROM ge GROUP BY country_code, year),
winners AS (
  SELECT DISTINCT ge.country_code, ge.value, ge.year, ge.time_ref, ge.account, ge.code,
                  ge.product_type, ge.received_at
  FROM ge JOIN mx ON ge.country_code IS NOT DISTINCT FROM mx.country_code
                 AND ge.year = mx.year AND ge.value = mx.value),
kept AS (SELECT * FROM winners WHERE {_PRODUCT_CODE})"""

LARGEST_EXPORT_ROWS_SQL = f"""{_WINNERS}
SELECT * FROM kept
"""


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One chapter code per goods category: the largest chapter carrying the text."""
    return ex.category_codes(goods(spark, folder))


CATEGORY_CODES_SQL = """
SELECT Level_1_desc AS goods_category, max(Level_1) AS code FROM goods_classes GROUP BY Level_1_desc
"""

_MEAN_CENTS = half_up_sql("sum(CAST(value * 100 AS HUGEINT))", "count(value)")

_BASELINE = f"""
means AS (SELECT code, CAST(CAST({_MEAN_CENTS} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS mean_value
          FROM ge WHERE code IS NOT NULL GROUP BY code),
cats AS ({CATEGORY_CODES_SQL}),
baseline AS (SELECT means.code, means.mean_value, cats.goods_category
             FROM means JOIN cats ON ({whole_number_sql('means.code')}) = cats.code)"""


def category_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Mean goods-export row value per code, to the cent, with its chapter's category."""
    return ex.category_baseline(exports(spark, folder), goods(spark, folder))


CATEGORY_BASELINE_SQL = f"""{_EXPORTS}, {_BASELINE}
SELECT code, CAST(mean_value AS DOUBLE) AS mean_value, goods_category FROM baseline
"""


def deviation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Task 2 by largest single row, without publishing: winners with mean and deviation."""
    return ex.deviation_task(exports(spark, folder), goods(spark, folder))


DEVIATION_TASK_SQL = f"""{_WINNERS}, {_BASELINE}
SELECT kept.code, country_code, value, year, time_ref, account, product_type, received_at,
       CAST(baseline.mean_value AS DOUBLE) AS mean_value, goods_category,
       CAST(value - baseline.mean_value AS DOUBLE) AS deviation
FROM kept JOIN baseline ON kept.code = baseline.code
"""


def export_deviation_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Task 2 with the deviation also as a percentage of the code's mean."""
    return ex.export_deviation_pct(deviation_rows(spark, folder))


_DEV_PCT = half_up_sql(
    "CAST(CAST(deviation AS DECIMAL(38,2)) * 100 AS HUGEINT) * 10000",
    "CAST(CAST(mean_value AS DECIMAL(38,2)) * 100 AS HUGEINT)",
)

EXPORT_DEVIATION_PCT_SQL = f"""WITH t AS ({DEVIATION_TASK_SQL})
SELECT *, CAST(CAST({_DEV_PCT} AS DECIMAL(38,0)) / 100 AS DOUBLE) AS deviation_pct FROM t
"""


def export_deviation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Task 2 report in year, partner, code order."""
    return ex.export_deviation_report(deviation_rows(spark, folder))


EXPORT_DEVIATION_REPORT_SQL = f"""WITH t AS ({DEVIATION_TASK_SQL})
SELECT year, country_code, code, value, mean_value, goods_category, deviation FROM t
ORDER BY year, country_code, code
"""

_CODE_TOTALS = f"""{_EXPORTS},
totals AS (SELECT country_code, year, code, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
           FROM ge WHERE time_ref IS NOT NULL AND value IS NOT NULL AND {_PRODUCT_CODE}
           GROUP BY country_code, year, code),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY country_code, year ORDER BY total_value DESC) AS INTEGER) AS rank
           FROM totals)"""


def best_selling_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and year, the goods code with the largest summed export value."""
    return ex.best_selling_goods(exports(spark, folder))


BEST_SELLING_GOODS_SQL = f"""{_CODE_TOTALS}
SELECT year, country_code, code, total_value FROM ranked WHERE rank = 1
"""


def top_k_goods_per_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and year, the three goods codes with the largest summed exports, with ties."""
    return ex.top_k_goods(exports(spark, folder), 3)


TOP_K_GOODS_PER_PARTNER_SQL = f"""{_CODE_TOTALS}
SELECT year, country_code, code, rank, total_value FROM ranked WHERE rank <= 3
"""


def export_row_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Every goods-export row against its code's all-time mean value."""
    return ex.export_row_deviation(exports(spark, folder))


EXPORT_ROW_DEVIATION_SQL = f"""{_EXPORTS},
means AS (SELECT code, CAST(CAST({_MEAN_CENTS} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS mean_value
          FROM ge WHERE code IS NOT NULL GROUP BY code)
SELECT time_ref, account, ge.code, country_code, product_type, value, received_at, year,
       CAST(means.mean_value AS DOUBLE) AS mean_value, CAST(value - means.mean_value AS DOUBLE) AS deviation
FROM ge LEFT JOIN means ON ge.code = means.code
"""


def export_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Goods-export rows more than three standard deviations from their code's mean."""
    return ex.export_value_outliers(exports(spark, folder), 3.0)


EXPORT_VALUE_OUTLIERS_SQL = f"""{_EXPORTS},
rows AS (SELECT * FROM ge WHERE code IS NOT NULL AND value IS NOT NULL),
stats AS (SELECT code, count(*) AS n, avg(value) AS mean_value, stddev_samp(CAST(value AS DOUBLE)) AS stddev_value
          FROM rows GROUP BY code)
SELECT time_ref, account, rows.code, country_code, product_type, value, received_at, year,
       CAST(mean_value AS DOUBLE) AS mean_value, stddev_value,
       (CAST(value AS DOUBLE) - CAST(mean_value AS DOUBLE)) / stddev_value AS z_score
FROM rows JOIN stats ON rows.code = stats.code
WHERE n >= 2 AND stddev_value > 0
  AND abs(CAST(value AS DOUBLE) - CAST(mean_value AS DOUBLE)) > 3 * stddev_value
"""


def goods_category_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly goods-export totals per category, counting every chapter of a category."""
    return classes.goods_category_exports(exports(spark, folder), goods(spark, folder))


GOODS_CATEGORY_EXPORTS_SQL = f"""{_EXPORTS},
ch AS (SELECT DISTINCT CAST(Level_1 AS DECIMAL(38,0)) AS chapter, Level_1_desc AS goods_category FROM goods_classes)
SELECT year, goods_category, CAST(sum(value) AS DECIMAL(38,2)) AS total_value, count(*) AS n_rows
FROM ge JOIN ch ON ({whole_number_sql('ge.code')}) = ch.chapter
WHERE year IS NOT NULL AND value IS NOT NULL
GROUP BY year, goods_category
"""


def goods_heading_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly goods-export totals per four-digit heading, from six-digit line codes."""
    return classes.goods_heading_exports(exports(spark, folder), goods(spark, folder))


GOODS_HEADING_EXPORTS_SQL = f"""{_EXPORTS},
h AS (SELECT Level_2 AS heading, min(Level_2_desc) AS heading_desc
      FROM goods_classes WHERE Level_2 IS NOT NULL GROUP BY Level_2),
t AS (SELECT year, substring(code, 1, 4) AS heading, CAST(sum(value) AS DECIMAL(38,2)) AS total_value,
             count(*) AS n_rows
      FROM ge WHERE regexp_full_match(code, '[0-9]{{6}}') AND year IS NOT NULL AND value IS NOT NULL
      GROUP BY 1, 2)
SELECT t.year, t.heading, h.heading_desc, t.total_value, t.n_rows FROM t LEFT JOIN h ON t.heading = h.heading
"""
