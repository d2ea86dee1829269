"""Named approximate summaries, forecasts, market groupings and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.operators import arrivals, baskets, breaks, models, sketches
from kauri.plans.common import CLEANED_TRADE_SQL, cleaned, exports, goods


def approx_distinct_goods_per_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct goods codes each partner trades."""
    return sketches.approx_distinct_goods_per_partner(cleaned(spark, folder))


def approx_value_quantiles_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of goods-export values per code."""
    return sketches.approx_value_quantiles_per_code(exports(spark, folder))


def forecast_partner_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's next-quarter total, forecast from its quarterly history."""
    return models.forecast_next_quarter(cleaned(spark, folder))


def partner_export_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Partners grouped by the mix of goods chapters they buy from the reporting country."""
    return models.partner_export_clusters(exports(spark, folder), goods(spark, folder))


def trade_still_to_arrive(spark: SparkSession, folder: str) -> DataFrame:
    """Expected final exports and imports of every quarter, and what has not arrived yet."""
    return arrivals.trade_still_to_arrive(cleaned(spark, folder))


# Every pair of neighbouring steps is joined, and factors are multiplied through their logarithms.
TRADE_STILL_TO_ARRIVE_SQL = f"""
WITH r AS (SELECT account, CAST(year(time_ref) AS INTEGER) AS year, CAST(quarter(time_ref) AS INTEGER) AS quarter, value, received_at,
                  timezone('UTC', CAST(date_trunc('quarter', time_ref) + INTERVAL 3 MONTH AS TIMESTAMP)) AS q_end
           FROM ({CLEANED_TRADE_SQL}) AS c WHERE time_ref IS NOT NULL AND account IN ('Exports', 'Imports')),
t AS (SELECT *, least(11, greatest(0, floor((epoch_us(received_at) - epoch_us(q_end)) / 7776000000000.0))) AS step,
             least(12, greatest(0, floor(((SELECT max(epoch_us(received_at)) FROM r) - epoch_us(q_end)) / 7776000000000.0))) AS age FROM r),
q AS (SELECT account, year, quarter, CAST(age AS INTEGER) AS age_steps, CAST(sum(value) AS DECIMAL(38,2)) AS reported_value FROM t GROUP BY ALL),
c AS (SELECT q.account, q.year, q.quarter, q.age_steps, s.step, coalesce((SELECT sum(value) FROM t WHERE t.account = q.account AND t.year = q.year
             AND t.quarter = q.quarter AND t.step <= s.step), 0)::DOUBLE AS total
      FROM q JOIN range(12) AS s(step) ON s.step < q.age_steps),
f AS (SELECT a.account, a.step, CASE WHEN sum(a.total) > 0 AND sum(b.total) > 0 THEN sum(b.total) / sum(a.total) ELSE 1 END AS factor
      FROM c AS a JOIN c AS b ON b.account = a.account AND b.year = a.year AND b.quarter = a.quarter AND b.step = a.step + 1 GROUP BY ALL),
g AS (SELECT c.*, exp(coalesce((SELECT sum(ln(factor)) FROM f WHERE f.account = c.account AND f.step >= c.step), 0)) AS growth_to_final
      FROM c WHERE step = age_steps - 1)
SELECT q.*, growth_to_final, total * growth_to_final AS expected_final, total * growth_to_final - coalesce(reported_value, 0)::DOUBLE AS still_to_arrive
FROM q LEFT JOIN g USING (account, year, quarter)
"""


def partner_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The quarters at which each partner's trade left one straight line for another."""
    return breaks.partner_trend_breaks(cleaned(spark, folder))


def goods_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Goods categories that lead the purchases of the same partners in the same years."""
    return baskets.goods_bought_together(exports(spark, folder), goods(spark, folder))
