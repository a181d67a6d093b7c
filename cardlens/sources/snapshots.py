"""Snapshot sinks: partitioned Parquet tables where a rerun of one pull replaces only that pull."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of a pull idempotent: its partition is swapped and
    every other partition stays as it was."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_snapshot(df: DataFrame, path: str, time_col: str = "time_pulled") -> None:
    """Add a snapshot to the table at ``path``, partitioned by pull date, pull time and run.

    A later run of a pull takes the place of its earlier rows when the table is read; no file is
    removed, so readers of the earlier rows are not disturbed.

    Rows are rebalanced by pull before writing: adaptive execution packs each pull into files of
    the advisory size and splits a pull that is larger, so a pull neither scatters into one small
    file per task nor lands in a single oversized task."""
    keyed = df.withColumn("pull_date", F.to_date(F.col(time_col))).withColumn(
        "pull_id", F.coalesce(F.date_format(F.col(time_col), "yyyyMMdd'T'HHmmss"), F.lit("none")))
    run = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    (keyed.hint("rebalance", "pull_date", "pull_id").withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("pull_date", "pull_id", "run").parquet(path))


def read_snapshot(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a snapshot table back: of every pull the rows of its latest run."""
    rows = spark.read.parquet(path)
    latest = rows.groupBy("pull_id").agg(F.max("run").alias("run"))
    return rows.join(latest, ["pull_id", "run"], "left_semi").select(*columns)
