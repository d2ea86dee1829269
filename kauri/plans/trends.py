"""Named trend reports over a table folder: Task 1 and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import trends
from kauri.plans.common import CLEANED_TRADE_SQL, cleaned, half_up_sql

_CLEAN = f"WITH clean AS ({CLEANED_TRADE_SQL})"


def period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Total trade per month against the previous month, over all partners."""
    return trends.overall_period_change(cleaned(spark, folder))


PERIOD_CHANGE_SQL = f"""{_CLEAN}
SELECT year, month, total_value, prev_value, CAST(total_value - prev_value AS DECIMAL(38,2)) AS difference,
       CASE WHEN total_value - prev_value > 0 THEN 'Increase' ELSE 'Decrease' END AS trend
FROM (SELECT *, lag(total_value) OVER (ORDER BY year, month) AS prev_value
      FROM (SELECT CAST(year(time_ref) AS INTEGER) AS year, CAST(month(time_ref) AS INTEGER) AS month,
                   CAST(sum(value) AS DECIMAL(38,2)) AS total_value
            FROM clean WHERE time_ref IS NOT NULL GROUP BY 1, 2) AS p) AS l
WHERE total_value IS NOT NULL AND prev_value IS NOT NULL
"""

_QUARTERS = """SELECT country_code, CAST(year(time_ref) AS INTEGER) AS year,
                      CAST(quarter(time_ref) AS INTEGER) AS quarter,
                      CAST(sum(value) AS DECIMAL(38,2)) AS total_value
               FROM clean WHERE time_ref IS NOT NULL GROUP BY 1, 2, 3"""

_QUARTER_CHANGE = """
SELECT country_code, year, quarter, total_value, prev_value,
       CAST(total_value - prev_value AS DECIMAL(38,2)) AS difference,
       CASE WHEN total_value - prev_value > 0 THEN 'Increase' ELSE 'Decrease' END AS trend
FROM (SELECT *, lag(total_value) OVER (PARTITION BY country_code ORDER BY year, quarter) AS prev_value
      FROM q) AS l
WHERE total_value IS NOT NULL AND prev_value IS NOT NULL
"""


def partner_trend_all(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-over-quarter totals and trend for every partner."""
    return trends.partner_trend_all(cleaned(spark, folder))


PARTNER_TREND_ALL_SQL = f"""{_CLEAN}, q AS ({_QUARTERS})
{_QUARTER_CHANGE}
"""


def top_partner_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Task 1 as described: quarterly trend of the two largest partners."""
    return trends.top_partner_trend(cleaned(spark, folder), 2)


TOP_PARTNER_TREND_SQL = f"""{_CLEAN},
top AS (SELECT country_code FROM (
          SELECT country_code, row_number() OVER (ORDER BY total_value DESC NULLS LAST, country_code) AS rank
          FROM (SELECT country_code, sum(value) AS total_value FROM clean GROUP BY country_code)) AS r
        WHERE rank <= 2),
q AS (SELECT * FROM ({_QUARTERS}) AS a WHERE country_code IN (SELECT country_code FROM top))
{_QUARTER_CHANGE}
"""


def calendar_quarter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's quarter against the immediately preceding calendar quarter."""
    return trends.calendar_quarter_trend(cleaned(spark, folder))


CALENDAR_QUARTER_TREND_SQL = f"""{_CLEAN}, q AS ({_QUARTERS})
SELECT q.country_code, q.year, q.quarter, q.total_value, p.total_value AS prev_value,
       CAST(q.total_value - p.total_value AS DECIMAL(38,2)) AS difference,
       CASE WHEN q.total_value - p.total_value > 0 THEN 'Increase'
            WHEN q.total_value - p.total_value <= 0 THEN 'Decrease' END AS trend
FROM q LEFT JOIN q AS p
  ON p.country_code = q.country_code AND p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
"""


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and account, each year's total against the previous year."""
    return trends.year_over_year_change(cleaned(spark, folder))


_PCT = half_up_sql(
    "CAST((y.total_value - p.total_value) * 100 AS HUGEINT) * 10000",
    "CAST(p.total_value * 100 AS HUGEINT)",
)

YEAR_OVER_YEAR_CHANGE_SQL = f"""{_CLEAN},
y AS (SELECT country_code, account, CAST(year(time_ref) AS INTEGER) AS year,
             CAST(sum(value) AS DECIMAL(38,2)) AS total_value
      FROM clean WHERE time_ref IS NOT NULL GROUP BY 1, 2, 3)
SELECT y.country_code, y.account, y.year, y.total_value, p.total_value AS prev_value,
       CAST(y.total_value - p.total_value AS DECIMAL(38,2)) AS difference,
       CAST(CAST({_PCT} AS DECIMAL(38,0)) / 100 AS DOUBLE) AS pct_change,
       CASE WHEN y.total_value - p.total_value > 0 THEN 'Increase'
            WHEN y.total_value - p.total_value <= 0 THEN 'Decrease' END AS trend
FROM y LEFT JOIN y AS p
  ON p.country_code = y.country_code AND p.account IS NOT DISTINCT FROM y.account AND p.year = y.year - 1
"""


def pair_totals_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, CN's and AU's totals as the row-level pairing of their rows yields them."""
    return trends.pair_totals_fanout(cleaned(spark, folder), "CN", "AU")


# The SQL statement pairs the rows for real, so it checks the closed form independently.
_PAIRS = f"""{_CLEAN},
d AS (SELECT CAST(year(time_ref) AS INTEGER) AS year, CAST(month(time_ref) AS INTEGER) AS month,
             country_code, value FROM clean WHERE time_ref IS NOT NULL),
pairs AS (
  SELECT a.year, a.month, CAST(sum(a.value) AS DECIMAL(38,2)) AS total_a,
         CAST(sum(b.value) AS DECIMAL(38,2)) AS total_b
  FROM d AS a JOIN d AS b ON a.year = b.year AND a.month = b.month
  WHERE a.country_code = 'CN' AND b.country_code = 'AU'
  GROUP BY a.year, a.month)"""

PAIR_TOTALS_FANOUT_SQL = f"""{_PAIRS}
SELECT year, month, total_a, total_b FROM pairs
"""


def trend_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Task 1 with fan-out totals, without publishing: the CN and AU trend per month."""
    return trends.pair_trend_fanout(cleaned(spark, folder), "CN", "AU")


TREND_TASK_SQL = f"""{_PAIRS}
SELECT year, month, total_a, total_b, prev_a, prev_b,
       CAST(total_a - prev_a AS DECIMAL(38,2)) AS diff_a, CAST(total_b - prev_b AS DECIMAL(38,2)) AS diff_b,
       CASE WHEN total_a - prev_a > 0 THEN 'Increase' ELSE 'Decrease' END AS trend_a,
       CASE WHEN total_b - prev_b > 0 THEN 'Increase' ELSE 'Decrease' END AS trend_b
FROM (SELECT *, lag(total_a) OVER (ORDER BY year, month) AS prev_a,
                lag(total_b) OVER (ORDER BY year, month) AS prev_b FROM pairs) AS l
WHERE total_a IS NOT NULL AND total_b IS NOT NULL AND prev_a IS NOT NULL AND prev_b IS NOT NULL
"""


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    """A display copy of Task 1 with the six money measures as whole-dollar text."""
    return trends.format_measures(trend_rows(spark, folder))


def _dollars(column: str) -> str:
    return f"format('{{:,}}', CAST(round_even({column}, 0) AS HUGEINT))"


FORMAT_MEASURES_SQL = f"""WITH t AS ({TREND_TASK_SQL})
SELECT year, month, {_dollars('total_a')} AS total_a, {_dollars('total_b')} AS total_b,
       {_dollars('prev_a')} AS prev_a, {_dollars('prev_b')} AS prev_b,
       {_dollars('diff_a')} AS diff_a, {_dollars('diff_b')} AS diff_b, trend_a, trend_b
FROM t
"""


def partner_quarter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters missing inside each partner's trading span."""
    return trends.partner_quarter_gaps(cleaned(spark, folder))


PARTNER_QUARTER_GAPS_SQL = f"""{_CLEAN},
o AS (SELECT DISTINCT country_code, year(time_ref) * 4 + quarter(time_ref) AS q
      FROM clean WHERE time_ref IS NOT NULL),
s AS (SELECT country_code, min(q) AS lo, max(q) AS hi FROM o GROUP BY country_code),
e AS (SELECT country_code, unnest(range(lo, hi + 1)) AS q FROM s)
SELECT country_code, CAST((q - 1) // 4 AS INTEGER) AS year, CAST((q - 1) % 4 + 1 AS INTEGER) AS quarter
FROM e WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.country_code = e.country_code AND o.q = e.q)
"""


def partner_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner, the least-squares slope of quarterly totals in dollars per quarter."""
    return trends.partner_trend_slope(cleaned(spark, folder))


PARTNER_TREND_SLOPE_SQL = f"""{_CLEAN}, q AS ({_QUARTERS})
SELECT country_code, count(*) AS n_quarters, avg(CAST(total_value AS DOUBLE)) AS mean_value,
       CASE WHEN count(*) >= 2
            THEN regr_slope(CAST(total_value AS DOUBLE), CAST(year * 4 + quarter AS DOUBLE)) END AS slope
FROM q WHERE total_value IS NOT NULL GROUP BY country_code
"""
