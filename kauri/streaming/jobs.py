"""Structured Streaming jobs over trade deliveries.

Deliveries land as Parquet files in a landing folder, in arrival order. Each
job reads them with Spark's file stream source, keeps its progress in a
checkpoint folder, and can stop at any point: a restart resumes from the
recorded offsets, and replayed micro-batches give the same output, so no row
is lost or counted twice.

* :func:`start_clean_archive` appends cleaned rows to a Parquet archive
  through the file sink, whose commit log makes each batch land exactly once.
* :func:`start_partner_totals`, :func:`start_top_partners` and
  :func:`start_quarter_totals` keep running aggregates in Spark's state store
  and publish the whole current table after every batch as a new version
  (see :mod:`kauri.sources.published`). Their state holds one row per
  partner, or per partner and quarter, however many rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kauri.functions import money_sum, quarter_end_utc
from kauri.operators.cleaning import clean_trade
from kauri.operators.partners import rank_rows
from kauri.schemas import RAW_TRADE
from kauri.sources import published


def delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw trade records of every delivery file that lands in ``landing``.

    Deliveries may land as files or as folders of files; every file below
    ``landing`` is read once, oldest first.
    """
    reader = spark.readStream.schema(RAW_TRADE).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def apply_trigger(writer, trigger: dict | None):
    """Set the writer's trigger; by default process everything available, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_version(batch_id: int) -> str:
    """Version name of a micro-batch's output; later batches sort later."""
    return published.new_version(prefix=f"{batch_id:012d}-")


def start_clean_archive(
    raw: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Clean each delivery and append the kept rows to the Parquet archive ``archive``."""
    writer = (
        clean_trade(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .outputMode("append")
    )
    return apply_trigger(writer, trigger).start(archive)


def partner_running_totals(raw: DataFrame) -> DataFrame:
    """Running total value and record count per partner over the cleaned stream."""
    return clean_trade(raw).groupBy("country_code").agg(
        money_sum(F.col("value")).alias("total_value"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _publisher(root: str, table: str, shape=None):
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch) if shape is not None else batch
        published.publish(batch.sparkSession, root, {table: rows}, version=batch_version(batch_id))

    return publish_batch


def start_partner_totals(
    raw: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``partner_totals`` (country_code, total_value, n_rows) current under ``root``."""
    writer = (
        partner_running_totals(raw)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(root, "partner_totals"))
    )
    return apply_trigger(writer, trigger).start()


def start_top_partners(
    raw: DataFrame, root: str, checkpoint: str, k: int = 2, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``top_partners`` (rank, country_code, total_value) current under ``root``.

    The running totals are ranked after every batch; the ranking runs over one
    row per partner.
    """
    def rank(batch: DataFrame) -> DataFrame:
        return rank_rows(batch, "total_value", k).select("rank", "country_code", "total_value")

    writer = (
        partner_running_totals(raw)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(root, "top_partners", rank))
    )
    return apply_trigger(writer, trigger).start()


def with_lateness(raw: DataFrame, lateness_days: int) -> DataFrame:
    """Cleaned, dated rows with their quarter and whether they arrived on time.

    A row is on time when it arrives at most ``lateness_days`` after the end of
    its calendar quarter (midnight UTC that starts the next quarter). The test
    is a property of the row alone, so the batch split never changes it.
    """
    dated = clean_trade(raw).where(F.col("time_ref").isNotNull())
    year = F.year("time_ref")
    quarter = F.quarter("time_ref")
    deadline = quarter_end_utc(year, quarter) + F.make_interval(hours=F.lit(24 * lateness_days))
    return dated.withColumns(
        {"year": year, "quarter": quarter, "on_time": F.col("received_at") <= deadline}
    )


def start_quarter_totals(
    raw: DataFrame,
    root: str,
    late_archive: str,
    checkpoint: str,
    lateness_days: int = 180,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep on-time ``quarter_totals`` current and set late rows aside.

    Two queries share the source: one appends late rows to ``late_archive``;
    the other keeps per (country_code, year, quarter) the total and count of
    on-time rows and publishes them after every batch.
    """
    rows = with_lateness(raw, lateness_days)
    late = (
        rows.where(~F.col("on_time"))
        .drop("on_time")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .outputMode("append")
    )
    totals = (
        rows.where(F.col("on_time"))
        .groupBy("country_code", "year", "quarter")
        .agg(money_sum(F.col("value")).alias("total_value"), F.count(F.lit(1)).alias("n_rows"))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(_publisher(root, "quarter_totals"))
    )
    return apply_trigger(late, trigger).start(late_archive), apply_trigger(totals, trigger).start()
