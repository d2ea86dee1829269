"""Incremental refresh: keep every published table current as deliveries arrive.

Only new deliveries are processed. A ``foreachBatch`` query publishes everything that follows from a
batch as one version: the batch's cleaned rows, which add to ``cleaned_data``, the state of both
tasks (see :mod:`kauri.operators.task_state`) and the tasks themselves. Readers therefore see all
tables as of the same batch.

The state holds at most one row per period, code or tied winner, so a batch costs the batch plus the
state, never the history. Versions are named after their batch and built from the newest state of an
earlier one, so a batch that is run again after a restart gives the same tables and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kauri import schemas
from kauri.operators import cleaning
from kauri.operators.task_state import STATE_TABLES, add_state, state_of, tasks_of
from kauri.sources import published
from kauri.sources.parquet import read_archive
from kauri.streaming.jobs import apply_trigger, batch_version

DIMENSIONS = ("cleaned_goods", "cleaned_countries", "cleaned_services")


def publish_dimensions(
    spark: SparkSession, root: str, goods: DataFrame, countries: DataFrame, services: DataFrame
) -> None:
    """Publish the three cleaned classifications once, each as a single file.

    This also starts the version log that every batch reads its state from.
    """
    published.publish(
        spark,
        root,
        {
            "cleaned_goods": cleaning.clean_goods(goods),
            "cleaned_countries": countries,
            "cleaned_services": services,
        },
        single_file=DIMENSIONS,
    )


def fold_batch(batch: DataFrame, batch_id: int, root: str, goods: DataFrame) -> None:
    """Add one batch of raw records to the published tables."""
    spark = batch.sparkSession
    version = batch_version(batch_id)
    written = published.write_versions(spark, root, {"cleaned_data": cleaning.clean_trade(batch)}, version)
    # The state reads the few columns it needs from the written records, so no batch has to fit in memory.
    state = state_of(read_archive(spark, published.version_path(root, "cleaned_data", version), schemas.CLEAN_TRADE))
    # Only earlier batches count, so a batch that is run again starts from the same state as before.
    paths = published.current_paths(spark, root, before=f"{batch_id:012d}")
    if paths.keys() >= set(STATE_TABLES):
        state = add_state({name: spark.read.schema(state[name].schema).parquet(paths[name]) for name in STATE_TABLES}, state)
    state = {name: table.persist() for name, table in state.items()}
    written += published.write_versions(spark, root, {**state, **tasks_of(state, goods)}, version)
    published.log_versions(spark, root, written)
    for table in state.values():
        table.unpersist()


def start_incremental_refresh(
    raw: DataFrame, root: str, checkpoint: str, goods: DataFrame, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the tables under ``root`` current over the delivery stream ``raw``."""
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: fold_batch(batch, batch_id, root, goods)
    )
    return apply_trigger(writer, trigger).start()


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned records of all batches published so far."""
    paths = published.batch_paths(spark, root, "cleaned_data")
    if not paths:
        return spark.createDataFrame([], schemas.CLEAN_TRADE)
    return spark.read.schema(schemas.CLEAN_TRADE).parquet(*paths)


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per published table (cleaned tables and both tasks) with its row count."""
    counts = [("cleaned_data", read_cleaned(spark, root).count())]
    for name in (*DIMENSIONS, "task1", "task2"):
        counts.append((name, published.read_published(spark, root, name).count()))
    return spark.createDataFrame(counts, "table_name STRING, n_rows BIGINT")
