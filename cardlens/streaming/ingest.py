"""Stream landed daily price files into the history.

The file source records every file it has handed out in its checkpoint, so each file is read
once across stops and restarts. Each micro-batch is written into its own ``batch_id`` partition
with dynamic partition overwrite: a batch replayed after a failure rewrites the same partition
instead of adding rows. There is no watermark, so a file that lands after files of later dates
is ingested like any other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import file_date
from cardlens.session import checkpointed
from cardlens.sources import schemas
from cardlens.sources.snapshots import write_partitioned


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                  file_format: str = "parquet", null_token: str = "NA") -> DataFrame:
    """A stream of landed price files with the panel's explicit schema.

    ``file_format="csv"`` reads header CSV files as the daily price job writes them: ``null_token``
    is null, quoted text may span lines, and a file without a ``source_file`` value gets its own
    file name."""
    reader = spark.readStream.schema(schemas.PRICE_PANEL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        from cardlens.sources.files import CSV_OPTIONS
        stream = reader.options(**{**CSV_OPTIONS, "nullValue": null_token}).csv(landing)
        return stream.withColumn("source_file", F.coalesce(F.col("source_file"), F.col("_metadata.file_name")))
    return reader.parquet(landing)


def ingest_batch(sink: str, report: str):
    """foreachBatch writer: dated rows to the sink, undated file names to the report.

    Dates are read from the batch's few file names, not from the name in each of its rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        names = checkpointed(batch.select("source_file").distinct().withColumn("file_date", file_date("source_file")))
        dated = F.broadcast(names.where(F.col("file_date").isNotNull()))
        rows = batch.join(dated, "source_file").select(*schemas.PRICE_PANEL_COLUMNS, "file_date")
        write_partitioned(rows.withColumn("batch_id", F.lit(batch_id)), sink, ["batch_id"])
        undated = names.where(F.col("file_date").isNull()).select("source_file", F.lit(batch_id).alias("batch_id"))
        write_partitioned(undated, report, ["batch_id"])
    return write


def start_ingest(spark: SparkSession, landing: str, sink: str, report: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 interval: str = "1 minute", file_format: str = "parquet"):
    """Start the ingest query; with ``available_now`` it processes what has landed and stops,
    otherwise it polls the landing folder every ``interval``."""
    writer = (landed_stream(spark, landing, max_files_per_trigger, file_format).writeStream
              .foreachBatch(ingest_batch(sink, report)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The history written by the ingest query."""
    return spark.read.parquet(sink).select(*schemas.PRICE_PANEL_COLUMNS, "file_date")


def read_undated(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.parquet(report).select("source_file").distinct()
