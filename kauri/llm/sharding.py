"""Records dealt over weighted shards by rendezvous hashing.

Every shard draws a number for every record, from the record's key and the shard's number alone, and the
record goes to the shard with the highest draw. A new shard wins records from the others but moves none
between them, and a shard that leaves gives up its own records alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kauri.llm.storage import stored

#: Rows of a shard that are numbered in one task, about.
STRETCH = 100_000


def draw(key: Column, shard: int, weight: float) -> Column:
    """A shard's number for a record: the highest of all draws is this shard's in proportion to its weight."""
    evenly = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(-float(weight)) / F.ln(evenly)


def winner(key: Column, weights: tuple[float, ...]) -> Column:
    """The shard with the highest draw among those with a weight above 0; ties go to the higher number."""
    draws = [F.struct(draw(key, shard, weight).alias("draw"), F.lit(shard).alias("shard")) for shard, weight in enumerate(weights) if weight > 0]
    if not draws:
        raise ValueError("no shard has a weight above 0")
    return F.array_max(F.array(*draws))["shard"]


def place_documents(docs: DataFrame, weights: tuple[float, ...] = (1.0,) * 24, new_weight: float = 1.0) -> DataFrame:
    """The shard of every document, and its place there.

    ``docs`` needs ``doc_id``, the key, and ``text``; other columns are ignored. ``weights`` has one entry for each
    shard; a shard of weight 0 takes nothing. Returns one row per input row: ``doc_id``, ``size`` (bytes of the text,
    plus 8 for its length), ``text_crc32``, ``shard``, ``slot`` (from 0, without gaps in each shard) and ``grown_shard``, the
    document's shard if one more of weight ``new_weight`` were added.

    Null texts count as empty ones. Rows with equal ids, null ids among them, share a shard and get slots of their own.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        winner(F.col("doc_id"), weights).alias("shard"), winner(F.col("doc_id"), (*weights, new_weight)).alias("grown_shard"),
    )
    placed = stored(placed, "shard-places")
    stretches = max(1, -(-placed.count() // (len(weights) * STRETCH)))
    # Rows are numbered within stretches of a shard. Equal ids differ by their texts, so no id makes a stretch long.
    placed = placed.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "text_crc32", "size", F.lit(-1)), F.lit(stretches)))
    inside = Window.partitionBy("shard", "stretch")
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
    starts = stored(counts.select("shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard-starts")
    numbered = placed.withColumn("place", F.row_number().over(inside.orderBy("doc_id", "text_crc32", "size")) - 1)
    return numbered.join(starts, ["shard", "stretch"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", weights: tuple[float, ...] = (1.0,) * 24, rows_per_file: int = 1_000_000) -> None:
    """Write all columns of ``docs`` to the new folder ``path``, one subfolder ``shard=<number>`` for each shard.

    Every shard is written by several tasks, so its size does not matter. ``docs`` must not have a column ``shard``. An existing
    folder is an error.
    """
    if "shard" in docs.columns:
        raise ValueError("the column shard is taken")
    placed = docs.withColumn("shard", winner(F.col(key), weights))
    placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
