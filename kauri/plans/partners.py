"""Named partner reports over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import partners
from kauri.plans.common import CLEANED_TRADE_SQL, GOODS_EXPORTS_SQL, cleaned, exports

_CLEAN = f"WITH clean AS ({CLEANED_TRADE_SQL})"


def partner_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total value per partner over all accounts, product types and periods."""
    return partners.partner_totals(cleaned(spark, folder))


PARTNER_TOTALS_SQL = f"""{_CLEAN}
SELECT country_code, CAST(sum(value) AS DECIMAL(38,2)) AS total_value FROM clean GROUP BY country_code
"""


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The two partners with the largest total value."""
    return partners.top_partners(cleaned(spark, folder), 2)


TOP_PARTNERS_SQL = f"""{_CLEAN}
SELECT CAST(rank AS INTEGER) AS rank, country_code, total_value FROM (
  SELECT country_code, total_value,
         row_number() OVER (ORDER BY total_value DESC NULLS LAST, country_code) AS rank
  FROM (SELECT country_code, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
        FROM clean GROUP BY country_code)) AS r
WHERE rank <= 2
"""


def top_partners_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The two partners with the most records."""
    return partners.top_partners_by_count(cleaned(spark, folder), 2)


TOP_PARTNERS_BY_COUNT_SQL = f"""{_CLEAN}
SELECT CAST(rank AS INTEGER) AS rank, country_code, n_rows FROM (
  SELECT country_code, n_rows, row_number() OVER (ORDER BY n_rows DESC, country_code) AS rank
  FROM (SELECT country_code, count(*) AS n_rows FROM clean GROUP BY country_code)) AS r
WHERE rank <= 2
"""


def top_partners_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The two largest partners by total value in each year."""
    return partners.top_partners_per_year(cleaned(spark, folder), 2)


TOP_PARTNERS_PER_YEAR_SQL = f"""{_CLEAN}
SELECT year, CAST(rank AS INTEGER) AS rank, country_code, total_value FROM (
  SELECT year, country_code, total_value,
         row_number() OVER (PARTITION BY year ORDER BY total_value DESC, country_code) AS rank
  FROM (SELECT CAST(year(time_ref) AS INTEGER) AS year, country_code,
               CAST(sum(value) AS DECIMAL(38,2)) AS total_value
        FROM clean WHERE time_ref IS NOT NULL GROUP BY 1, 2) AS t
  WHERE total_value IS NOT NULL) AS r
WHERE rank <= 2
"""


def partner_share_of_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's share of the year's total value."""
    return partners.partner_share_of_trade(cleaned(spark, folder))


PARTNER_SHARE_OF_TRADE_SQL = f"""{_CLEAN}
SELECT year, country_code, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY year) <> 0
            THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER (PARTITION BY year) AS DOUBLE)
       END AS share
FROM (SELECT CAST(year(time_ref) AS INTEGER) AS year, country_code,
             CAST(sum(value) AS DECIMAL(38,2)) AS total_value
      FROM clean WHERE time_ref IS NOT NULL GROUP BY 1, 2) AS t
WHERE total_value IS NOT NULL
"""


def trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and quarter: exports, imports and the balance between them."""
    return partners.trade_balance(cleaned(spark, folder))


TRADE_BALANCE_SQL = f"""{_CLEAN}
SELECT country_code, year, quarter, exports, imports, CAST(exports - imports AS DECIMAL(38,2)) AS balance
FROM (
  SELECT country_code, CAST(year(time_ref) AS INTEGER) AS year, CAST(quarter(time_ref) AS INTEGER) AS quarter,
         CAST(coalesce(sum(value) FILTER (WHERE account = 'Exports'), 0) AS DECIMAL(38,2)) AS exports,
         CAST(coalesce(sum(value) FILTER (WHERE account = 'Imports'), 0) AS DECIMAL(38,2)) AS imports
  FROM clean
  WHERE time_ref IS NOT NULL AND account IN ('Exports', 'Imports')
  GROUP BY 1, 2, 3) AS t
"""


def partner_balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner, the quarter-over-quarter change of the trade balance."""
    return partners.partner_balance_trend(cleaned(spark, folder))


PARTNER_BALANCE_TREND_SQL = f"""WITH b AS ({TRADE_BALANCE_SQL})
SELECT country_code, year, quarter, balance, prev_balance,
       CAST(balance - prev_balance AS DECIMAL(38,2)) AS difference,
       CASE WHEN balance - prev_balance > 0 THEN 'Increase' ELSE 'Decrease' END AS trend
FROM (SELECT *, lag(balance) OVER (PARTITION BY country_code ORDER BY year, quarter) AS prev_balance FROM b) AS l
WHERE prev_balance IS NOT NULL
"""


def export_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the Herfindahl-Hirschman index of partner shares of goods exports."""
    return partners.export_concentration(exports(spark, folder))


EXPORT_CONCENTRATION_SQL = f"""WITH ge AS ({GOODS_EXPORTS_SQL}),
t AS (SELECT year, country_code, CAST(sum(value) AS DECIMAL(38,2)) AS v
      FROM ge WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, sum(v) OVER (PARTITION BY year) AS total,
             CASE WHEN sum(v) OVER (PARTITION BY year) <> 0
                  THEN CAST(v AS DOUBLE) / CAST(sum(v) OVER (PARTITION BY year) AS DOUBLE) END AS share
      FROM t)
SELECT year, count(*) AS n_partners, CAST(any_value(total) AS DECIMAL(38,2)) AS total_value,
       sum(share * share) AS hhi,
       arg_min(country_code, (-share, country_code)) AS top_partner,
       max(share) AS top_share
FROM s GROUP BY year
"""
