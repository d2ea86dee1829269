"""Turn a folder of raw documents into packed training sequences.

Toxic and poor documents go, one document of each group of near-duplicates stays, the sources are mixed
to their target weights, and the result is packed. Every stage's result is written to the cluster's
shared folder before the next one reads it, so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kauri.llm import jobs, mixing, packing, quality, simhash, toxicity
from kauri.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that the toxicity model rejects."""
    return docs.filter(toxicity.toxicity_score(jobs.toxicity_model(docs, sf_dir))("text") < jobs.TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that the quality model rejects."""
    return docs.filter(quality.quality_score(jobs.quality_model(docs, sf_dir))("text") >= jobs.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` repeated or left out so that the sources meet their target weights."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of ``docs`` with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the folder's documents."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
