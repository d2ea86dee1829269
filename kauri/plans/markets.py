"""Named jobs over a table folder on repaired keys and on partners as markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import markets, repair
from kauri.plans.common import CLEANED_TRADE_SQL, PERIOD_DATE_SQL, TOTAL_LABELS_SQL, cleaned, goods
from kauri.plans.summaries import PARTNER_CATEGORY_MIX_SQL
from kauri.plans.trends import CALENDAR_QUARTER_TREND_SQL
from kauri.sources.tables import read_table


def repair_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record with flow, product type, partner and goods code in standard spelling."""
    return repair.repair_records(read_table(spark, folder, "trade_records"), read_table(spark, folder, "country_classes"))


def _key_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


REPAIR_TRADE_RECORDS_SQL = f"""
WITH r AS (
  SELECT *,
         CASE {_key_sql("account")} WHEN 'exports' THEN 'Exports' WHEN 'imports' THEN 'Imports' ELSE account END AS a,
         CASE {_key_sql("product_type")} WHEN 'goods' THEN 'Goods' WHEN 'services' THEN 'Services' ELSE product_type END AS p,
         CASE WHEN country_code IN (SELECT country_code FROM country_classes) THEN country_code
              ELSE coalesce((SELECT min(c.country_code) FROM country_classes AS c
                             WHERE {_key_sql("c.country_code")} = {_key_sql("trade_records.country_code")}), country_code) END AS cc
  FROM trade_records),
s AS (
  SELECT *, CASE WHEN p = 'Goods' AND regexp_full_match(trim(code, ' '), '[0-9]+')
                 THEN repeat('0', length(trim(code, ' ')) % 2) || trim(code, ' ') ELSE code END AS c
  FROM r)
SELECT time_ref, a AS account, c AS code, cc AS country_code, p AS product_type, value, received_at,
       list_filter([CASE WHEN a IS DISTINCT FROM account THEN 'account' END, CASE WHEN c IS DISTINCT FROM code THEN 'code' END,
                    CASE WHEN cc IS DISTINCT FROM country_code THEN 'country_code' END,
                    CASE WHEN p IS DISTINCT FROM product_type THEN 'product_type' END], lambda x: x IS NOT NULL) AS repairs
FROM s
"""


def export_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of years in which each partner buys a goods heading."""
    return markets.export_spells(repair_trade_records(spark, folder))


# A run starts where the year before is missing and ends at the first year without a successor.
EXPORT_SPELLS_SQL = f"""
WITH y AS (
  SELECT DISTINCT country_code, substring(code, 1, 4) AS heading, CAST(year({PERIOD_DATE_SQL}) AS INTEGER) AS y
  FROM ({REPAIR_TRADE_RECORDS_SQL}) AS r
  WHERE account = 'Exports' AND product_type = 'Goods' AND regexp_full_match(code, '[0-9]{{4}}([0-9]{{2}})?') AND value > 0
    AND country_code NOT IN {TOTAL_LABELS_SQL} AND ({PERIOD_DATE_SQL}) IS NOT NULL),
s AS (SELECT * FROM y WHERE NOT EXISTS (SELECT 1 FROM y AS b WHERE b.country_code = y.country_code AND b.heading = y.heading AND b.y = y.y - 1)),
e AS (SELECT * FROM y WHERE NOT EXISTS (SELECT 1 FROM y AS b WHERE b.country_code = y.country_code AND b.heading = y.heading AND b.y = y.y + 1)),
t AS (SELECT s.country_code, s.heading, s.y AS first_year, min(e.y) AS last_year
      FROM s JOIN e ON e.country_code = s.country_code AND e.heading = s.heading AND e.y >= s.y GROUP BY ALL)
SELECT *, CAST(last_year - first_year + 1 AS INTEGER) AS n_years, last_year = (SELECT max(y) FROM y) AS is_current FROM t
"""


def seasonally_adjusted_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's quarterly trend with the usual seasonal pattern removed."""
    return markets.seasonally_adjusted_trend(cleaned(spark, folder))


SEASONALLY_ADJUSTED_TREND_SQL = f"""
WITH y AS (SELECT country_code, year, quarter, year * 4 + quarter AS t, total_value, CAST(total_value AS DOUBLE) AS v
           FROM ({CALENDAR_QUARTER_TREND_SQL}) AS q WHERE total_value IS NOT NULL),
l AS (SELECT y.country_code, y.quarter, y.v, (a.v / 2 + b.v + y.v + c.v + d.v / 2) / 4 AS level
      FROM y JOIN y AS a ON a.country_code = y.country_code AND a.t = y.t - 2 JOIN y AS b ON b.country_code = y.country_code AND b.t = y.t - 1
             JOIN y AS c ON c.country_code = y.country_code AND c.t = y.t + 1 JOIN y AS d ON d.country_code = y.country_code AND d.t = y.t + 2),
m AS (SELECT country_code, quarter, avg(v / level) AS m FROM l WHERE level > 0 GROUP BY ALL),
f AS (SELECT country_code, avg(m) AS average FROM m GROUP BY country_code HAVING count(*) = 4 AND min(m) > 0),
x AS (SELECT y.*, m.m / f.average AS seasonal_factor, y.v / (m.m / f.average) AS adjusted_value
      FROM y JOIN m USING (country_code, quarter) JOIN f USING (country_code))
SELECT x.country_code, x.year, x.quarter, x.total_value, x.seasonal_factor, x.adjusted_value, p.adjusted_value AS prev_adjusted,
       CASE WHEN x.adjusted_value > p.adjusted_value THEN 'Increase' WHEN p.adjusted_value IS NOT NULL THEN 'Decrease' END AS trend
FROM x LEFT JOIN x AS p ON p.country_code = x.country_code AND p.t = x.t - 1
"""


def partner_fact_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One fact sheet per partner and year: flows, balance, rank and leading goods categories."""
    return markets.partner_fact_sheets(cleaned(spark, folder), goods(spark, folder), read_table(spark, folder, "country_classes"))


def _leaders_sql(mix: str) -> str:
    return f"""SELECT country_code, year, list(goods_category ORDER BY total_value DESC, goods_category)[1:5] AS top FROM ({mix}) AS m GROUP BY ALL"""


PARTNER_FACT_SHEETS_SQL = f"""
WITH clean AS ({CLEANED_TRADE_SQL}),
b AS (SELECT country_code, CAST(year(time_ref) AS INTEGER) AS year,
             CAST(coalesce(sum(value) FILTER (WHERE account = 'Exports'), 0) AS DECIMAL(38,2)) AS exports,
             CAST(coalesce(sum(value) FILTER (WHERE account = 'Imports'), 0) AS DECIMAL(38,2)) AS imports
      FROM clean WHERE time_ref IS NOT NULL AND account IN ('Exports', 'Imports') GROUP BY ALL),
e AS ({_leaders_sql(PARTNER_CATEGORY_MIX_SQL)}),
i AS ({_leaders_sql(PARTNER_CATEGORY_MIX_SQL.replace("account = 'Exports'", "account = 'Imports'"))})
SELECT b.country_code, b.year, c.country_label, exports, imports, CAST(exports - imports AS DECIMAL(38,2)) AS balance,
       rank() OVER (PARTITION BY b.year ORDER BY exports + imports DESC) AS trade_rank,
       coalesce(e.top, []) AS top_exports, coalesce(i.top, []) AS top_imports
FROM b LEFT JOIN country_classes AS c ON c.country_code = b.country_code
       LEFT JOIN e ON e.country_code = b.country_code AND e.year = b.year LEFT JOIN i ON i.country_code = b.country_code AND i.year = b.year
"""
