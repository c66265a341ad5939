"""Session helpers: time zone, checkpoint folder and a local session builder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All glider times are UTC; formats and day boundaries are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Most bytes that one task takes from files, where opening a file counts as some, and from shuffled rows.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}

# Least number of parts that rows are shuffled into. Adaptive execution joins small parts into tasks but never splits
# one, so with a handful of parts a task would grow with its table.
SHUFFLE_PARTS = 1000


def limit_task_size(spark: SparkSession) -> None:
    """Let large tables take more tasks instead of larger ones.

    Sorted observation rows take about 25 times the memory of their compressed, shuffled
    form, so tasks of Spark's usual size need gigabytes. Smaller sizes and more parts that the session has stay.
    """
    for name, most in TASK_BYTES.items():
        number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()).groups()
        if int(number) << 10 * " kmgtp".index(unit or " ") > most:
            spark.conf.set(name, str(most))
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")) < SHUFFLE_PARTS:
        spark.conf.set(parts, str(SHUFFLE_PARTS))


def spread_files(files: DataFrame) -> DataFrame:
    """Listed files (``path``) dealt to two tasks per core.

    Opening a file takes far longer than its row is large, so adaptive execution, which goes by size, would leave them all to a few tasks.
    """
    return files.repartition(2 * files.sparkSession.sparkContext.defaultParallelism, "path")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the cluster's shared folder).  Only a
    single-machine (``local``) session without the setting gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="glissade-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "glissade", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings the jobs expect."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
