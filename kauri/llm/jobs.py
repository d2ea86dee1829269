"""The corpus operators applied to whole tables of a table folder.

Each job takes a Spark session and a folder with one Parquet dataset per table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.llm import compression, dialogues, labels, mixing, neighbours, packing, pages, quality, sharding, simhash, tokens, toxicity, whitening

#: Labelled documents that a classifier learns from at most, about; more labels no longer change the results much.
TOXICITY_LABELS, QUALITY_LABELS = 20_000, 4_000

#: From this probability on a document counts as toxic, and as good.
TOXIC, GOOD = 0.5, 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled ones among ``docs``."""
    return toxicity.fit_toxicity(labels.labelled_sample(docs, read(docs.sparkSession, folder, "labels"), "toxic", TOXICITY_LABELS))


def quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Learn quality from the labelled ones among ``docs``."""
    return quality.fit_quality(labels.labelled_sample(docs, read(docs.sparkSession, folder, "labels"), "quality", QUALITY_LABELS))


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read(spark, folder, "documents")
    return _scored(docs, toxicity.toxicity_score(toxicity_model(docs, folder))("text"), TOXIC)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read(spark, folder, "embeddings"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its speakers would learn it."""
    return dialogues.rotate_perspectives(read(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and group of near-duplicates."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return tokens.count_tokens(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text."""
    return pages.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality."""
    docs = read(spark, folder, "documents")
    return _scored(docs, quality.quality_score(quality_model(docs, folder))("text"), GOOD)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its error and that of all vectors with the same label."""
    coded, books = compression.compress_vectors(read(spark, folder, "embeddings"))
    code, digest = F.lower(F.hex("code")).alias("code"), F.lit(books.digest() if books else "").alias("codebooks_sha256")
    return compression.with_label_error(coded).select("vec_id", code, "error", "label_error", digest)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt over 24 equal shards by their ids, and where one more shard would take them."""
    placed = sharding.place_documents(read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every vector."""
    return whitening.whiten(read(spark, folder, "embeddings"))
