"""The operators of this package applied to whole tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (
    alignment,
    chat,
    decontaminate,
    embedding_dedup,
    line_dedup,
    neighbours,
    passage_dedup,
    secrets,
    segmentation,
    simhash,
    url_filter,
    whitening,
)

# verdict and host rule; everything else is left to the topic patterns
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page address."""
    return (url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the later copies of repeated line runs."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, summed up by digests of what is read back from them."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chat.format_conversations(conversations).select(
        "conv_id", "formatted", chat.read_turns().alias("turns"), chat.read_loss_text().alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding vector."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions' ids."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur in another document."""
    found = passage_dedup.repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", F.array_distinct("passages.other").alias("other_doc_ids"), "passages")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document: counts, a digest of the strong spans, and all spans."""
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.secret_spans(_table(spark, folder, "documents")).select(
        "doc_id", *(count(k) for k in ("assign", "access", "hex")),
        F.sha2(secrets.listed("strong"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segmentation.sample_segmentations(_table(spark, folder, "documents"), segmentation.model_path())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    return alignment.aligned_documents(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector along the leading 32 principal components, each with variance one."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding vector."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
