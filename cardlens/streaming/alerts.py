"""Refresh the watch alerts each time daily price files land.

The recent window is the four latest pulls of the whole table, which per-key streaming state
cannot express, so each micro-batch first stores its files (one partition per source file,
replaced on a replay) and then recomputes the alerts over the stored pulls. Beside the store a
small calendar records which pull times each file holds; the window is found there, and only the
files holding those pulls are read back (partition pruning), so a batch costs the recent window,
not the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import literal_as
from cardlens.plans.prices import alerts_from_watch, watch_table
from cardlens.sources.schemas import PRICE_PANEL_COLUMNS
from cardlens.sources.snapshots import write_partitioned
from cardlens.streaming.ingest import landed_stream



WINDOW = 4
OPEN_FILES = 32   # a task that meets more source files than this sorts the rest of its rows by file


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*PRICE_PANEL_COLUMNS)


def recent_store(spark: SparkSession, store: str, calendar: str, window: int = WINDOW) -> DataFrame:
    """Stored rows of the files that hold the ``window`` latest pulls."""
    cal = spark.read.parquet(calendar)
    times = [r[0] for r in cal.select("time_pulled").distinct().orderBy(F.desc("time_pulled")).limit(window).collect()]
    if not times:
        return read_store(spark, store).where(F.lit(False))
    typed = [literal_as(t, cal.schema["time_pulled"].dataType) for t in times]
    names = [r[0] for r in cal.where(F.col("time_pulled").isin(typed)).select("_file").distinct().collect()]
    rows = spark.read.parquet(store).where(F.col("_file").isin(names))
    return rows.select(*PRICE_PANEL_COLUMNS)


ALERT_SCHEMA = ("alert STRING, rank INT, id BIGINT, name STRING, watch_score DOUBLE, volatility DOUBLE, "
                "momentum DOUBLE, direction STRING, list_count BIGINT")


def alerts_batch(store: str, calendar: str, alerts: str):
    """foreachBatch writer: store the batch's files, refresh the alert lists, then log the batch.

    The batch is logged last and on its own, so an empty alert list is still the newest answer
    and a batch that failed half-way is redone on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession   # the stream's own session: its settings reach no other query
        # a landed file holds a few source files, so their partitions are written side by side, unsorted
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
        tagged = batch.withColumn("_file", F.col("source_file"))
        write_partitioned(tagged, store, ["_file"])
        write_partitioned(tagged.select("_file", "time_pulled").distinct(), calendar, ["_file"])
        current = alerts_from_watch(watch_table(recent_store(spark, store, calendar)))
        write_partitioned(current.withColumn("batch_id", F.lit(batch_id)), f"{alerts}/lists", ["batch_id"])
        done = spark.createDataFrame([(batch_id,)], "batch_id BIGINT")
        write_partitioned(done.withColumn("logged", F.lit(True)), f"{alerts}/batches", ["batch_id"])
    return write


def start_watch_alerts(spark: SparkSession, landing: str, store: str, alerts: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       file_format: str = "parquet"):
    """Start the alert query. The store and its calendar live under ``store``."""
    writer = (landed_stream(spark, landing, max_files_per_trigger, file_format).writeStream
              .foreachBatch(alerts_batch(f"{store}/rows", f"{store}/calendar", alerts))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alert lists of the newest logged micro-batch (empty when it raised no alert)."""
    newest = spark.read.parquet(f"{alerts}/batches").agg(F.max("batch_id")).first()[0]
    try:
        lists = spark.read.schema(ALERT_SCHEMA + ", batch_id BIGINT").parquet(f"{alerts}/lists")
    except Exception as err:  # no batch has raised an alert yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], ALERT_SCHEMA)
    return lists.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")

