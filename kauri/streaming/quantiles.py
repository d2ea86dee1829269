"""Export value quantiles per goods code, kept current as deliveries arrive.

Each batch becomes one small KLL sketch per code. Sketches add up: merged with the stored ones, they
answer for everything received, though no record is read a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kauri.operators.cleaning import clean_trade, goods_exports
from kauri.sources import published
from kauri.streaming.jobs import apply_trigger, batch_version

#: Size of a sketch. The place of a reported quantile among all values is off by less than 1 % with near certainty, whatever the batches.
SKETCH_SIZE = 400


def value_sketches(clean: DataFrame) -> DataFrame:
    """One sketch of goods-export values per code, from cleaned records; rows without a code or value do not count."""
    rows = goods_exports(clean).where(F.col("code").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy("code").agg(F.kll_sketch_agg_double(F.col("value").cast("double"), SKETCH_SIZE).alias("sketch"))


def merge_sketches(*parts: DataFrame) -> DataFrame:
    """The sketches of several sets of records combined into those of all."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("code").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def quantiles_of(sketches: DataFrame) -> DataFrame:
    """Number of values, median and 90th percentile per code, read off the sketches."""
    at = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return sketches.select("code", F.kll_sketch_get_n_double("sketch").alias("n_values"), at(0.5).alias("p50"), at(0.9).alias("p90"))


def fold_sketches(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch of raw records into the stored sketches and republish the quantiles."""
    spark = batch.sparkSession
    sketches = value_sketches(clean_trade(batch))
    # Only earlier batches count, so a batch that is run again counts once.
    earlier = published.current_paths(spark, root, before=f"{batch_id:012d}") if batch_id else {}
    if "value_sketches" in earlier:
        sketches = merge_sketches(spark.read.parquet(earlier["value_sketches"]), sketches)
    sketches = sketches.persist()
    published.publish(spark, root, {"value_sketches": sketches, "value_quantiles": quantiles_of(sketches)}, version=batch_version(batch_id))
    sketches.unpersist()


def start_value_quantiles(raw: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``value_quantiles`` (code, n_values, p50, p90) current under ``root``, which this query has for itself."""
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: fold_sketches(batch, batch_id, root))
    return apply_trigger(writer, trigger).start()
