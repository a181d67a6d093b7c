"""Snapshot-history jobs over the landed daily price files: newest file, incremental append,
audit and CSV export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import file_date
from cardlens.session import fresh_folder
from cardlens.sources import files, schemas, tables

# The history in the append job already holds every file dated up to this day.
HISTORY_MARK = dt.date(2025, 10, 31)


def latest_landed_file(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the most recently landed price file; an empty panel is an error."""
    return files.latest_landed(tables.price_panel(spark, root))


def audit(panel: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct dates and cards, pull-time range, landing time, null and
    zero counts, and the date written in its name."""
    g = panel.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date_pulled").alias("distinct_dates"),
        F.count_distinct("id").alias("distinct_cards"),
        F.min("time_pulled").alias("first_pulled"), F.max("time_pulled").alias("last_pulled"),
        F.min("landed_at").alias("landed_at"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("tcgplayer_price").isNull()).alias("null_prices"),
        F.count_if(F.col("tcgplayer_price") == 0).alias("zero_prices"))
    return g.withColumn("file_date", file_date(F.col("source_file")))


def recent_pull_dates(panel: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest distinct pull dates with their row counts, newest first."""
    per_day = panel.groupBy("date_pulled").agg(F.count(F.lit(1)).alias("rows"))
    return per_day.orderBy(F.desc("date_pulled")).limit(n)


def file_overlaps(panel: DataFrame) -> DataFrame:
    """Pull times held by more than one landed file: each such (pull, file) with its row count and
    the number of files sharing the pull. A re-landed copy of a day's file shows up here, since
    appending both would count that pull twice."""
    per_file = panel.groupBy("time_pulled", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    sharing = per_file.groupBy("time_pulled").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") > 1)
    return per_file.join(sharing, on="time_pulled", how="inner").select(
        "time_pulled", "source_file", F.col("rows").cast("long").alias("rows"), F.col("files").cast("long").alias("files"))


def pull_file_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pull times that more than one landed price file holds, per file."""
    return file_overlaps(tables.price_panel(spark, root))


def snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row, date, card, null and zero counts per landed price file."""
    return audit(tables.price_panel(spark, root))


def price_panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the panel as header CSV into a fresh folder and read it back with its schema."""
    out = fresh_folder(spark, "price_panel_csv")
    files.export_csv(tables.price_panel(spark, root), out, mode="overwrite")
    return files.read_csv(spark, out, schemas.PRICE_PANEL)


def snapshot_history_append(spark: SparkSession, root: str, mark: dt.date = HISTORY_MARK,
                            target: str | None = None) -> DataFrame:
    """Append newly landed files to the price history in ``target`` and list undated files beside it.

    The history begins after ``mark`` and holds each file once, late ones included, so a second run adds
    nothing. Without a target, a new history is started. Returns the appended rows."""
    folder = target or fresh_folder(spark, "price_history")
    rows, undated = files.append_new_snapshots(spark, tables.price_panel(spark, root), f"{folder}/history", mark)
    listed = files.read_history(spark, f"{folder}/undated_files", "source_file STRING")
    undated.subtract(listed).write.mode("append").parquet(f"{folder}/undated_files")
    return rows


def price_files_of(spark: SparkSession, folder: str) -> DataFrame:
    """The panel rows of all price CSV files of a folder; files without a header are written to a report."""
    rows, unread = files.read_price_files(spark, folder)
    unread.write.parquet(fresh_folder(spark, "price_files_without_header"))
    return rows
