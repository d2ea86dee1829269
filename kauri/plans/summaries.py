"""Named summaries over a table folder: subtotal levels, delivered subtotals, category mixes and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import summaries
from kauri.plans.common import CLEANED_TRADE_SQL, GOODS_EXPORTS_SQL, TOTAL_LABELS_SQL, cleaned, exports, goods
from kauri.sources.tables import read_table

_CLEAN = f"WITH clean AS ({CLEANED_TRADE_SQL})"


def trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly trade by flow, product type and partner, with every level of subtotal."""
    return summaries.trade_summary(cleaned(spark, folder))


TRADE_SUMMARY_SQL = f"""{_CLEAN}, dated AS (SELECT *, CAST(year(time_ref) AS INTEGER) AS year FROM clean WHERE time_ref IS NOT NULL)
SELECT year, account, product_type, country_code,
       grouping(account) = 1 AS all_accounts, grouping(product_type) = 1 AS all_product_types,
       grouping(country_code) = 1 AS all_partners,
       CAST(sum(value) AS DECIMAL(38,2)) AS total_value, count(*) AS n_rows, count(DISTINCT country_code) AS n_partners
FROM dated GROUP BY year, CUBE (account, product_type, country_code)
"""


def reconcile_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered subtotals, which cleaning drops, against the sum of the partners' rows."""
    return summaries.reconcile_subtotals(read_table(spark, folder, "trade_records"))


RECONCILE_SUBTOTALS_SQL = f"""
WITH s AS (SELECT time_ref, account, product_type, code, country_code AS subtotal_label, CAST(sum(value) AS DECIMAL(38,2)) AS subtotal_value
           FROM trade_records WHERE country_code IN {TOTAL_LABELS_SQL} AND value IS NOT NULL GROUP BY ALL),
p AS (SELECT time_ref, account, product_type, code, CAST(sum(value) AS DECIMAL(38,2)) AS v
      FROM trade_records WHERE country_code NOT IN {TOTAL_LABELS_SQL} GROUP BY ALL)
SELECT s.*, CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS partner_value,
       CAST(s.subtotal_value - coalesce(p.v, 0) AS DECIMAL(38,2)) AS difference
FROM s LEFT JOIN p ON s.time_ref IS NOT DISTINCT FROM p.time_ref AND s.account IS NOT DISTINCT FROM p.account
                  AND s.product_type IS NOT DISTINCT FROM p.product_type AND s.code IS NOT DISTINCT FROM p.code
"""


def partner_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and year, the share of each goods category in what the partner buys."""
    return summaries.partner_category_mix(exports(spark, folder), goods(spark, folder))


PARTNER_CATEGORY_MIX_SQL = f"""WITH ge AS ({GOODS_EXPORTS_SQL}),
c AS (SELECT Level_1, min(Level_1_desc) AS goods_category FROM goods_classes GROUP BY Level_1),
r AS (SELECT *, trim(code) AS t FROM ge WHERE year IS NOT NULL AND value IS NOT NULL),
k AS (SELECT *, CAST(CASE WHEN length(t) > 4 THEN left(t, length(t) - 4) WHEN length(t) > 2 THEN left(t, length(t) - 2) ELSE t END AS INTEGER) AS chapter
      FROM r WHERE regexp_full_match(t, '[0-9]{{1,6}}')),
g AS (SELECT country_code, year, goods_category, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
      FROM k JOIN c ON k.chapter = c.Level_1 WHERE goods_category IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(total_value) OVER w <> 0 THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER w AS DOUBLE) END AS share
FROM g WINDOW w AS (PARTITION BY country_code, year)
"""


def trend_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether later deliveries overturned the trend first reported for a partner's quarter."""
    return summaries.trend_revisions(cleaned(spark, folder))


# Both totals of a first report are summed afresh up to its deadline, with a join for each.
TREND_REVISIONS_SQL = f"""{_CLEAN},
d AS (SELECT country_code, value, received_at, CAST(date_trunc('quarter', time_ref) AS TIMESTAMP) AS q FROM clean WHERE time_ref IS NOT NULL),
t AS (SELECT country_code, q, sum(value) AS total FROM d GROUP BY ALL),
own AS (SELECT country_code, q, sum(value) AS total FROM d
        WHERE received_at <= timezone('UTC', q + INTERVAL 3 MONTH + INTERVAL 90 DAY) GROUP BY ALL),
early AS (SELECT country_code, q + INTERVAL 3 MONTH AS q, sum(value) AS total FROM d
          WHERE received_at <= timezone('UTC', q + INTERVAL 6 MONTH + INTERVAL 90 DAY) GROUP BY ALL),
x AS (SELECT t.country_code, t.q, CAST(own.total - early.total AS DECIMAL(38,2)) AS first_difference,
             CAST(t.total - p.total AS DECIMAL(38,2)) AS latest_difference
      FROM t LEFT JOIN own USING (country_code, q) LEFT JOIN early USING (country_code, q)
      LEFT JOIN t AS p ON p.country_code = t.country_code AND p.q + INTERVAL 3 MONTH = t.q),
y AS (SELECT *, CASE WHEN first_difference > 0 THEN 'Increase' WHEN first_difference <= 0 THEN 'Decrease' END AS first_trend,
             CASE WHEN latest_difference > 0 THEN 'Increase' WHEN latest_difference <= 0 THEN 'Decrease' END AS latest_trend FROM x)
SELECT country_code, CAST(year(q) AS INTEGER) AS year, CAST(quarter(q) AS INTEGER) AS quarter, first_difference, first_trend,
       latest_difference, latest_trend, first_trend <> latest_trend AS trend_changed
FROM y
"""
