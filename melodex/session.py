"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "melodex", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session time zone is pinned to UTC because event
    and arrival times are UTC instants. Streaming state (running word
    counts, running chart statistics) is kept in RocksDB, so state larger
    than executor memory spills to local disk and is checkpointed.
    For large inputs pass ``shuffle_partitions`` of about the shuffled
    bytes divided by 200 MB; adaptive execution merges what turns out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, the context's checkpoint folder (set with
    ``SparkContext.setCheckpointDir``) is used instead.

    Streaming checkpoints, logs of micro-batches and materialised
    intermediate tables live below it, so they survive the loss of any
    executor. The setting must name storage every executor can reach.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{WORK_DIR_CONF} is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/melodex/{job}/{uuid.uuid4().hex}"


def stream_dir(spark: SparkSession, job: str, name: str | None = None) -> str:
    """The folder of a streaming job's checkpoint, store and logs.

    A named stream finds the same folder in every run, so it goes on where
    an earlier run ended or broke off. Without a name the run starts anew.
    """
    if name is None:
        return new_work_dir(spark, job)
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError("a stream's name may hold letters, digits, _ and - only")
    return f"{work_root(spark)}/melodex/{job}/named/{name}"
