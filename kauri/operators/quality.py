"""Checks on the raw trade records: profile, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.functions import TOTAL_LABELS, period_to_date


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, n_rows and n_nulls.

    All counts come from a single aggregate over the table.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_nulls_{i}") for i, f in enumerate(df.schema.fields)],
    )
    described = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nulls_{i}").alias("n_nulls"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.explode(described).alias("_c"), "_n_rows").select(
        "_c.position", "_c.column_name", "_c.data_type",
        F.col("_n_rows").alias("n_rows"), "_c.n_nulls",
    )


# Reasons a raw record is set aside, in the order they are reported.
REASONS = ("no_partner", "subtotal", "bad_period", "no_value", "bad_flow", "bad_product", "no_code")


def quarantine_reasons(labels=TOTAL_LABELS):
    """The array of reasons a raw record fails, in :data:`REASONS` order; empty if none."""
    checks = {
        "no_partner": F.col("country_code").isNull(),
        "subtotal": F.coalesce(F.col("country_code").isin(*labels), F.lit(False)),
        "bad_period": period_to_date(F.col("time_ref")).isNull(),
        "no_value": F.col("value").isNull(),
        "bad_flow": ~F.coalesce(F.col("account").isin("Exports", "Imports"), F.lit(False)),
        "bad_product": ~F.coalesce(F.col("product_type").isin("Goods", "Services"), F.lit(False)),
        "no_code": F.col("code").isNull(),
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]))


def with_reasons(raw: DataFrame) -> DataFrame:
    """The raw records with ``reasons``, the list of checks each fails."""
    return raw.withColumn("reasons", quarantine_reasons())


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw records failing at least one check, each with its reasons."""
    return with_reasons(raw).where(F.size("reasons") > 0)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records that pass every check, and those set aside with their reasons.

    Every record lands in exactly one of the two.
    """
    tagged = with_reasons(raw)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.where(F.size("reasons") > 0)
    return valid, rejected



def late_deliveries(clean: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Per period (year, month), how much arrived late and how late the last rows were.

    A row is late when its ``received_at`` is more than ``late_after_days``
    days after its period's month ended (midnight UTC starting the next
    month). Dated rows only. Columns: year, month, n_rows, n_late,
    late_value (sum of the late rows' non-null values, 0 when none),
    first_received and last_received.
    """
    dated = clean.where(F.col("time_ref").isNotNull())
    month_end = F.make_timestamp(
        F.year(F.add_months("time_ref", 1)),
        F.month(F.add_months("time_ref", 1)),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )
    late = F.col("received_at") > month_end + F.make_interval(hours=F.lit(24 * late_after_days))
    return dated.groupBy(
        F.year("time_ref").alias("year"), F.month("time_ref").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("value"))), F.lit(0)).cast("decimal(38,2)").alias("late_value"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
