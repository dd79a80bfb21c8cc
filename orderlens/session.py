"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Rows of numbers take some 30 times this in memory, in several sorts and hash tables at once.
SHUFFLE_BYTES_A_TASK = 16 << 20


def bound_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Have shuffles of ``spark`` dealt so finely that a task's memory does not grow with the input.

    Adaptive execution merges shuffle partitions up to its advisory size, which
    defaults to 64 MB of compressed rows.  The session keeps a smaller size and a larger number of partitions.
    """
    size = spark.conf.get(ADVISORY_SIZE)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size) > SHUFFLE_BYTES_A_TASK:
        spark.conf.set(ADVISORY_SIZE, str(SHUFFLE_BYTES_A_TASK))
    # A shuffle may hold the whole input, and compresses it less well than Parquet does.
    needed = 2 * input_bytes // SHUFFLE_BYTES_A_TASK
    if needed > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(needed))


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are zone-less, so the session zone is pinned to UTC to keep
    watermark casts stable.  AQE is on so that shuffle partition counts and
    skewed joins are re-planned at run time: on a cluster, set
    ``shuffle_partitions`` generously (a few per core) and let AQE coalesce
    partitions towards the advisory size, so that no shuffle partition of
    a large job outgrows executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_BYTES_A_TASK))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; it is never
    replaced by a machine-local folder.  It is an error to call this when the
    setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/orderlens-{label}-{uuid.uuid4().hex}"
