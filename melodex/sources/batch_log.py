"""Per-micro-batch logs on shared storage.

Each attempt at a micro-batch writes its rows to a folder of its own,
``<root>/batch_id=<n>/attempt=<time>``, and Spark marks the folder with
``_SUCCESS`` once it is complete. Readers take one complete attempt of each
batch, so a batch that is run again after a failure or restart leaves its
rows once, which makes ``foreachBatch`` writers exactly-once. Files that
readers may still use are never overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Attempt(NamedTuple):
    """A complete folder of one batch and when it was completed, in milliseconds since 1970."""

    folder: str
    completed: int


class BatchLog:
    """Rows appended once per micro-batch, readable as one table with ``batch_id``.

    ``number`` is the name of the batch number in folder names.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_by: Sequence[str] = (), number: str = "batch_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.number = number
        self.written: set[str] = set()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows; they count instead of an earlier attempt's.

        With partition columns, rows are first rebalanced on them: each
        partition value lands in few tasks and so in few files, while
        adaptive execution still splits a value that holds much of the batch.
        """
        rows = rows.select(*self.schema.names)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        self.write_arranged(rows, batch_id)

    def write_arranged(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows in the partitions and the order that they have."""
        attempt = f"{time.time_ns() // 1_000_000:015d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/{self.number}={batch_id}/attempt={attempt}"
        writer = rows.select(*self.schema.names).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(folder)
        self.written.add(folder)

    def batches(self) -> dict[int, Attempt]:
        """The newest complete attempt at each batch, in the order of the batches."""
        fs, marks = _file_system(self.spark, f"{self.root}/{self.number}=*/attempt=*/_SUCCESS")
        found: dict[int, Attempt] = {}
        for mark in fs.globStatus(marks) or []:
            folder = mark.getPath().getParent()
            batch_id = int(folder.getParent().getName().split("=")[1])
            attempt = Attempt(folder.toString(), mark.getModificationTime())
            if batch_id not in found or found[batch_id].folder < attempt.folder:
                found[batch_id] = attempt
        return dict(sorted(found.items()))

    def has(self, batch_id: int) -> bool:
        return batch_id in self.batches()

    def read(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Logged rows with their ``batch_id``, of all batches or of those after ``after`` and up to ``upto``.

        Only the folders of these batches are opened, so reading the tail
        of a long log costs only the tail.
        """
        full = StructType(list(self.schema.fields) + [StructField(self.number, LongType(), False)])
        folders = [a.folder for n, a in self.batches().items()
                   if (after is None or n > after) and (upto is None or n <= upto)]
        if not folders:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", self.root).parquet(*folders)
                .select(*full.names))

    def remove(self, batch_ids: Iterable[int]) -> list[str]:
        """Delete what this object has written for the batches; return the folders of other runs that stay."""
        left = []
        for batch_id in batch_ids:
            fs, batch = _file_system(self.spark, f"{self.root}/{self.number}={batch_id}")
            own = {f for f in self.written if f.startswith(f"{self.root}/{self.number}={batch_id}/")}
            for folder in own:
                fs.delete(_file_system(self.spark, folder)[1], True)
            self.written -= own
            if fs.exists(batch):
                others = [status.getPath().toString() for status in fs.listStatus(batch)]
                left += others
                if own and not others:
                    fs.delete(batch, False)
        return left


class SnapshotLog:
    """A batch log whose current view is snapshotted every ``every`` batches.

    ``view(rows)`` turns logged rows (with ``batch_id``) into the current
    result. Every ``every`` batches the view is written once to
    ``<root>_snapshots/upto=N``; readers combine the newest complete
    snapshot with the batches after it, so reading costs the snapshot plus
    a short tail however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, view, every: int = 20,
                 partition_by: Sequence[str] = ()):
        self.log = BatchLog(spark, root, schema, partition_by)
        logged = StructType(list(schema.fields) + [StructField("batch_id", LongType(), False)])
        self.snapshots = BatchLog(spark, f"{self.log.root}_snapshots", logged, number="upto")
        self.view = view
        self.every = every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.log.write(rows, batch_id)
        if self.every and batch_id > 0 and batch_id % self.every == 0:
            self.snapshots.write(self.view(self._rows()).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def _rows(self) -> DataFrame:
        upto = max(self.snapshots.batches(), default=None)
        if upto is None:
            return self.log.read()
        return self.snapshots.read(after=upto - 1).drop("upto").unionByName(self.log.read(after=upto))

    def read(self) -> DataFrame:
        """The current result."""
        return self.view(self._rows())
