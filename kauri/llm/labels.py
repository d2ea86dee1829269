"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_SPACE = 1 << 20


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from every fit: the CRC32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


@F.pandas_udf(T.LongType())
def copy_key(texts: pd.Series) -> pd.Series:
    """The smallest hash of any three words in a row: nearly always the same for a text and its edited copies."""

    def key(text: str) -> int:
        words = text.split()
        return min((zlib.crc32(" ".join(x).encode("utf-8", "replace")) for x in zip(words, words[1:], words[2:])), default=-1 - zlib.crc32(text.encode("utf-8", "replace")))

    return texts.map(key).astype("int64")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int) -> DataFrame:
    """About ``max_labelled`` labelled training documents: ``text``, ``label`` (0 or 1), ``fold`` (0 or 1).

    Only rows that ``held_out`` leaves for training are used. The sample is drawn by a hash of the
    document id, so it stays the same from run to run. Null labels are skipped; a document
    labelled more than once counts as 1 if any of its labels is 1. Of copies with the same label one
    is kept, since a text copied a thousand times says no more about its words than one. The sampled labels are few by
    construction and are sent to every task; only the sampled documents are shuffled.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).filter("label is not null and labelled_id is not null")
    known = known.filter(~held_out(F.col("labelled_id"))).groupBy("labelled_id").agg(F.max("label").alias("label"))
    share = min(1.0, max_labelled / max(1, known.count()))
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(HASH_SPACE))
    few = known.filter(place < int(share * HASH_SPACE)).withColumn("fold", (F.pmod(F.xxhash64("labelled_id", F.lit(1)), F.lit(2))).cast("int"))
    found = docs.select("doc_id", "text").join(F.broadcast(few), F.col("doc_id") == F.col("labelled_id"))
    texts = found.select(F.coalesce("text", F.lit("")).alias("text"), "label", "fold")
    return texts.withColumn("copy", copy_key("text")).dropDuplicates(["copy", "label"]).drop("copy")
