"""Trade that is still to arrive: how quarters filled up in the past says what the latest ones lack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.functions import money_sum, quarter_end_utc

_DAY = 86_400_000_000


def trade_still_to_arrive(clean: DataFrame, as_of: dt.datetime | None = None, step_days: int = 90, most_steps: int = 12) -> DataFrame:
    """Expected final exports and imports of every quarter, by the chain ladder.

    A quarter's age is the number of whole steps of ``step_days`` days since its end, at the time ``as_of`` (by default the latest
    arrival). From one step to the next, totals grow by a factor measured on all quarters old enough to show it; the factors still ahead of
    a quarter extend its total. After ``most_steps`` steps a quarter counts as complete.

    Returns ``account``, ``year``, ``quarter``, ``age_steps``, ``reported_value`` (all that has arrived), ``growth_to_final``, ``expected_final``
    and ``still_to_arrive``, which is below 0 where more has come than usual. Quarters younger than one step have no
    estimate. The records are read once and combined to one row per flow, quarter and step.
    """
    rows = clean.where(F.col("time_ref").isNotNull() & F.col("account").isin("Exports", "Imports"))
    as_of = F.lit(as_of or rows.agg(F.max("received_at")).first()[0]).cast("timestamp")
    end = quarter_end_utc(F.col("year"), F.col("quarter"))
    steps_after = lambda time: F.floor((F.unix_micros(time) - F.unix_micros(end)) / (step_days * _DAY)).cast("int")
    quarter = ["account", "year", "quarter"]
    arrived = (
        rows.where(F.col("received_at") <= as_of)
        .withColumns({"year": F.year("time_ref"), "quarter": F.quarter("time_ref")})
        .groupBy(*quarter, F.greatest(F.lit(0), F.least(F.lit(most_steps - 1), steps_after(F.col("received_at")))).alias("_step"))
        .agg(money_sum(F.col("value")).alias("_value"))
        .checkpoint()  # small, and read three times
    )
    quarters = arrived.groupBy(*quarter).agg(money_sum(F.col("_value")).alias("reported_value")).withColumn(
        "age_steps", F.greatest(F.lit(0), F.least(F.lit(most_steps), steps_after(as_of)))
    )
    whole_steps = quarters.where("age_steps > 0").select(*quarter, "age_steps", F.explode(F.sequence(F.lit(0), F.col("age_steps") - 1)).alias("_step"))
    by_step = Window.partitionBy(*quarter).orderBy("_step")
    triangle = (
        whole_steps.join(arrived, [*quarter, "_step"], "left")
        .withColumn("_total", F.sum(F.coalesce("_value", F.lit(0))).over(by_step).cast("double"))
        .withColumn("_next", F.lead("_total").over(by_step))
    )
    seen, grown = F.sum(F.when(F.col("_next").isNotNull(), F.col("_total"))), F.sum("_next")
    ahead = Window.partitionBy("account").orderBy(F.desc("_step"))
    growth = triangle.groupBy("account", "_step").agg(F.when((seen > 0) & (grown > 0), grown / seen).otherwise(1.0).alias("_factor")).select(
        "account", "_step", F.product("_factor").over(ahead).alias("growth_to_final")
    )
    latest = triangle.where(F.col("_step") == F.col("age_steps") - 1).join(growth, ["account", "_step"]).select(
        *quarter, "growth_to_final", (F.col("_total") * F.col("growth_to_final")).alias("expected_final")
    )
    return quarters.join(latest, quarter, "left").select(
        *quarter, "age_steps", "reported_value", "growth_to_final", "expected_final",
        (F.col("expected_final") - F.coalesce(F.col("reported_value"), F.lit(0)).cast("double")).alias("still_to_arrive"),
    )
