"""Session helpers: a tuned local session for tests and a shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "cardlens", extra: dict | None = None) -> SparkSession:
    """Session with AQE, UTC session time and no web UI.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so that one
    post-shuffle partition stays around 128-256 MB at the target scale; AQE coalesces
    small partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_folder(master: str, warehouse: str) -> str:
    """Work folder of a session that names none: a new scratch folder on a single machine, else one in
    the warehouse. A warehouse on local disk raises, since executors elsewhere could not read it."""
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="cardlens-work-")
    if warehouse.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: "
                         f"the warehouse {warehouse} is on local disk")
    return warehouse.rstrip("/") + "/_cardlens_checkpoints"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and job outputs go here, so that every executor can read them after a task
    is retried elsewhere."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None)
                        or default_folder(sc.master, spark.conf.get("spark.sql.warehouse.dir")))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise a derived table that several branches of a job read, in the shared checkpoint
    folder. The branches then scan it instead of each recomputing it from the raw tables, and the
    lineage is cut, so a lost executor costs a re-read rather than a recomputation."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
