"""Ready-to-run corpus jobs: each takes a session and a data folder with
``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import centroids, decontamination, jaccard, language_model, lines, mixing, quality_model, quality_rules, repeats, secrets, sharding, toxicity
from ratebook.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mixture(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like trusted ones, with the counts behind it."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in 16 shards of near-equal bytes."""
    placed = sharding.shard_index(_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model fitted on labelled ones."""
    return toxicity.toxicity_grades(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, by a model fitted on trusted ones."""
    return quality_model.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other credentials."""
    return secrets.secret_spans(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies of each other but for small edits."""
    return jaccard.near_copies(_table(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeats.without_repeats(_table(spark, folder, "documents")).drop("kept")


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that repeat earlier ones but for a word."""
    return lines.without_repeated_lines(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector, in exact whole numbers."""
    return centroids.centroid_clusters(_table(spark, folder, "embeddings"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document; a fifth is held out."""
    return language_model.language_scores(_table(spark, folder, "documents"))
