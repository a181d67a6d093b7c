"""Table readers. Every source gets an explicit schema, so no job pays for inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_panel")


def card_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_feed")


def status_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_lists")


def status_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_index")


def model_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_responses")


def label_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_log")


def pair_judgments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_judgments")


def text_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_vectors")


def prompt_chain(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prompt_chain")
