"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.schemas import DIMENSION_ROW_LIMIT


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Every executor and the driver can read and write it, so jobs keep their
    staged tables, stream progress and published outputs there. Raises when the
    session names no such folder.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/kauri/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark a classification table for broadcast after checking its size.

    The check counts the rows once. Within the limit the table is broadcast, so
    the large side of the join is never shuffled; beyond it the table is
    returned unmarked and Spark joins by shuffling both sides.
    """
    n = df.limit(max_rows + 1).agg(F.count(F.lit(1))).first()[0]
    return F.broadcast(df) if n <= max_rows else df


# Tables derived from the records (one row per code, per partner and year, ...)
# are broadcast only when they hold at most this many rows.
DERIVED_ROW_LIMIT = 1_000_000


def broadcast_checked(df: DataFrame, max_rows: int = DERIVED_ROW_LIMIT) -> DataFrame:
    """Materialise a table derived from the records and broadcast it if it is small.

    The table is checkpointed into the shared folder first, so the records are
    aggregated once and the size check reads the stored result. Within the
    limit the stored table is broadcast and the large side of the join is
    never shuffled; beyond it Spark joins by shuffling both sides.
    """
    stored = df.checkpoint(eager=True)
    return broadcast_if_small(stored, max_rows)
