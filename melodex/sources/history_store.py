"""The keyed listening history on files, and its SQL table.

Parquet has no upsert, so the store appends every micro-batch's candidates
to a change log and folds the log into a new snapshot now and then. A
snapshot's folder names the last batch that it holds, and becomes visible
as a whole when Spark marks it complete; readers take the newest complete
snapshot and the batches after it. They see one row per key (name, date,
hour, time): the candidate with the highest seq, then song_id, and the
stored row only where no candidate exists.

The attributes of a song are the same in every listen of it, so an ingest
keeps its songs once, and its candidates only refer to them: ``songs`` is the
number of the kept catalog, ``song_no`` the song in it. Rows are merged in that
short form, and get their attributes when they are read.

Snapshot and log are partitioned by ``day``, the calendar day that a row's
``date`` names. ``date`` itself is text that clients write, so it stays
data: an empty or endless one must not become a folder name.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StructField, StructType

from melodex.operators.joins import broadcast_if_small
from melodex.operators.latest import latest_per_key
from melodex.schemas import HISTORY_COLUMNS, HISTORY_KEY, HISTORY_NAMES, HISTORY_SCHEMA, SONG_ATTRIBUTES
from melodex.sources.batch_log import BatchLog, path_exists

DEFAULT_GRACE_SECONDS = 3600.0

# What a history row takes from the catalog.
SONG_COLUMNS = ["song", *[name for _, name in SONG_ATTRIBUTES]]

# Where the store keeps the song of a row; null in rows that carry it themselves.
SONG_REFERENCE = ["songs", "song_no"]


def calendar_day(date: Column | str) -> Column:
    """The day of this century that ``yyyy-MM-dd`` text names; null for any other text, so days stay few."""
    date = F.col(date) if isinstance(date, str) else date
    return F.when(date.rlike("^20[0-9]{2}-[0-9]{2}-[0-9]{2}$"), date.try_cast("date"))


def newest_per_key(versions: DataFrame, *derived: str) -> DataFrame:
    """One row per key: the one with the highest seq, then song_id. Stored rows have neither, so any candidate wins.

    ``derived`` names columns that follow from the key, for rows that are already dealt by them.
    """
    return latest_per_key(versions, [*derived, *HISTORY_KEY], [F.col("seq").desc_nulls_last(), F.col("song_id").desc_nulls_last()])


def _stored_versions(stored: DataFrame, seq_type: DataType) -> DataFrame:
    return stored.select(*HISTORY_NAMES, F.lit(None).cast(seq_type).alias("seq"), F.lit(None).cast("bigint").alias("song_id"))


def _carrying_songs(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.lit(None).cast("long") for c in SONG_REFERENCE})


def merge_latest(stored: DataFrame, cands: DataFrame) -> DataFrame:
    """One row per key: the newest candidate, else the stored row."""
    versions = _stored_versions(stored, cands.schema["seq"].dataType).unionByName(cands.select(*HISTORY_NAMES, "seq", "song_id"))
    return newest_per_key(versions).select(*HISTORY_NAMES)


class HistoryStore:
    """The upserted history: a snapshot and the change log of the batches after it.

    ``base`` is a history to start from, read in place until the first
    ``compact``. ``seq_type`` is the type of the messages' ``seq``. Batch
    numbers go on rising as long as the ingest keeps its checkpoint, so a
    store and a checkpoint belong together.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None, seq_type: DataType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.seq_type = seq_type or LongType()
        schema = StructType(list(HISTORY_SCHEMA.fields) + [
            StructField("seq", self.seq_type, True), StructField("song_id", LongType(), True),
            *[StructField(c, LongType(), True) for c in SONG_REFERENCE], StructField("day", DateType(), True)])
        self.log = BatchLog(spark, f"{self.root}/changes", schema, partition_by=["day"])
        self.snapshots = BatchLog(spark, f"{self.root}/snapshots", schema, partition_by=["day"], number="upto")
        self.songs = BatchLog(spark, f"{self.root}/songs", StructType(
            [StructField("song_no", LongType(), True), *[f for f in HISTORY_SCHEMA.fields if f.name in SONG_COLUMNS]]), number="songs")

    def stored(self) -> DataFrame:
        """The history that the store started from."""
        if self.base is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.base.select(*[F.col(n).cast(t) for n, t in HISTORY_COLUMNS])

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rows with a ``date``, and their ``day``, brought together by day as the change log keeps them.

        Whoever adds columns to the rows without moving them can arrange
        them first, while they are short.
        """
        return rows.withColumn("day", calendar_day("date")).hint("rebalance", "day")

    def keep_songs(self, catalog: DataFrame) -> DataFrame:
        """Keep the songs of a catalog that has one for each name; return them with a reference instead of their attributes.

        Kept songs stay as long as the store, since any row may refer to them.
        """
        number = max(self.songs.batches(), default=-1) + 1
        types = dict(HISTORY_COLUMNS)
        songs = catalog.select(F.col("name").alias("song"), *[F.col(c).cast(types[n]).alias(n) for c, n in SONG_ATTRIBUTES])
        self.songs.write(songs.withColumn("song_no", F.monotonically_increasing_id()), number)
        kept = self.songs.read(after=number - 1, upto=number).select(F.col("song").alias("name"), *SONG_REFERENCE)
        return catalog.withColumns({c: F.lit(None).cast(catalog.schema[c].dataType) for c, _ in SONG_ATTRIBUTES}).join(kept, "name")

    def write_batch(self, cands: DataFrame, batch_id: int) -> None:
        """Log one batch's candidates; readers pick each key's winner.

        Those with a ``day`` count as arranged. Those that refer to a kept
        song don't repeat its title.
        Files are sorted by key, so that neighbours have much in common
        and take less room, here and whenever they are merged.
        """
        if "song_no" in cands.columns:
            cands = cands.withColumn("song", F.when(F.col("song_no").isNull(), F.col("song")))
        else:
            cands = _carrying_songs(cands)
        cands = cands if "day" in cands.columns else self.arrange(cands)
        self.log.write_arranged(cands.sortWithinPartitions("day", *HISTORY_KEY), batch_id)

    def _whole(self, rows: DataFrame) -> DataFrame:
        """The rows as history rows, with the attributes of the songs that they name."""
        if not self.songs.batches():
            return rows.select(*HISTORY_NAMES)
        kept = self.songs.read().select(*SONG_REFERENCE, F.struct(*SONG_COLUMNS).alias("_song"))
        found = rows.join(broadcast_if_small(kept), SONG_REFERENCE, "left")
        return found.select(*[F.coalesce(f"_song.{n}", n).alias(n) if n in SONG_COLUMNS else n for n in HISTORY_NAMES])

    def _versions(self, upto: int | None = None) -> DataFrame:
        """The rows of the newest snapshot and of the batches after it, up to ``upto``."""
        folded = max(self.snapshots.batches(), default=None)
        if folded is None:
            start = _carrying_songs(_stored_versions(self.stored(), self.seq_type)).withColumn("day", calendar_day("date"))
        else:
            start = self.snapshots.read(after=folded - 1, upto=folded).drop("upto")
        return start.unionByName(self.log.read(after=folded, upto=upto).drop("batch_id"))

    def read(self) -> DataFrame:
        """The history as it stands: one row per key.

        A snapshot has one row per key already, so it is only merged if
        the log holds batches after it. Rows are dealt by ranges of the
        key, which keeps neighbours together while they are moved.
        """
        folded = max(self.snapshots.batches(), default=None)
        if folded is not None and folded >= max(self.log.batches(), default=folded):
            return self._whole(self.snapshots.read(after=folded - 1, upto=folded))
        return self._whole(newest_per_key(self._versions().repartitionByRange(*HISTORY_KEY)))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """The current rows of the groups in ``keys`` (any subset of the key columns).

        Snapshot and change log are narrowed to those groups before the
        merge, so the cost follows the groups asked for, not the size of
        the history.
        """
        return self._whole(newest_per_key(self._versions().join(keys, keys.columns, "left_semi")))

    def read_hour(self, name: str, date: str, hour: int) -> DataFrame:
        """The current rows of one listener-hour, read from the folders of its day alone.

        Files are sorted by name, so within them only the row groups that
        can hold the listener are read.
        """
        day = self.spark.range(1).select(calendar_day(F.lit(date))).first()[0]
        versions = self._versions()
        of_day = versions.where(F.col("day").isNull() if day is None else F.col("day") == F.lit(day))
        found = of_day.where((F.col("name") == name) & (F.col("date") == date) & (F.col("hour") == hour))
        return self._whole(newest_per_key(found))

    def compact(self) -> int:
        """Fold the change log into a new snapshot; return the last batch that it holds.

        The snapshot keeps each row's seq, so an older message that comes
        later still loses. Batches that arrive meanwhile stay in the log.
        Rows are dealt by ranges of day and key, which both brings a key's
        versions together and gives each day a few well-sized files (a very
        large day is still split), sorted by name, hour and newest time, the
        order lookups read them in. Without new batches nothing is written.
        """
        upto = max(self.log.batches(), default=-1)
        folded = max(self.snapshots.batches(), default=None)
        if folded is not None and folded >= upto:
            return folded
        rows = newest_per_key(self._versions(upto).repartitionByRange("day", *HISTORY_KEY), "day")
        self.snapshots.write_arranged(rows.sortWithinPartitions("day", "name", "date", "hour", F.col("time").desc()), upto)
        return upto

    def expire(self, grace_seconds: float = DEFAULT_GRACE_SECONDS) -> list[str]:
        """Remove snapshots and batches that no reader needs any more; return those that only another run may remove.

        A snapshot is needed until ``grace_seconds`` after a newer one
        was completed, for readers that had begun by then, and so are the
        batches after it. Batches that no snapshot holds, and the progress
        of the stream, always stay. Only folders that this object wrote
        are deleted. Those that an earlier run left behind are returned,
        for whoever looks after the storage.
        """
        snapshots = self.snapshots.batches()
        if not snapshots:
            return []
        deadline = time.time() * 1000 - grace_seconds * 1000
        order = list(snapshots)
        superseded = [n for n, newer in zip(order, order[1:]) if snapshots[newer].completed <= deadline]
        kept = order[len(superseded):]
        if snapshots[kept[0]].completed > deadline:
            return []  # some reader may still merge what came before with the whole log
        return self.snapshots.remove(superseded) + self.log.remove([n for n in self.log.batches() if n <= kept[0]])


class ExternalUpsert:
    """Writes each batch's winners to a store that upserts by key itself.

    For a wide-column store keyed like the history (for example the
    Cassandra connector, ``fmt="org.apache.spark.sql.cassandra"`` with
    ``keyspace`` and ``table`` options), only each key's winner within the
    batch is sent, so the store's last-write-wins upsert keeps the right
    row; a replayed batch rewrites the same rows.
    """

    def __init__(self, fmt: str, options: dict[str, str]):
        self.fmt = fmt
        self.options = options

    def keep_songs(self, catalog: DataFrame) -> DataFrame:
        """The songs as they are, since every row is sent whole."""
        return catalog

    def write_batch(self, cands: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(cands, HISTORY_KEY, [F.col("seq").desc(), F.col("song_id").desc()])
        (winners.select(*HISTORY_NAMES).write.format(self.fmt).options(**self.options)
         .mode("append").save())


class RecordStore:
    """Rows upserted by a key: the row with the highest seq wins."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: list[str], seq_type: DataType | None = None):
        self.key = key
        full = StructType(list(schema.fields) + [StructField("seq", seq_type or LongType(), True)])
        self.columns = schema.names
        self.log = BatchLog(spark, f"{root.rstrip('/')}/changes", full)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        present = F.lit(True)
        for k in self.key:
            present = present & F.col(k).isNotNull()
        winners = latest_per_key(rows.where(present), self.key, [F.col("seq").desc()])
        self.log.write(winners, batch_id)

    def read(self) -> DataFrame:
        return latest_per_key(self.log.read(), self.key, [F.col("seq").desc()]).select(*self.columns)


def history_table_ddl(table: str, location: str | None = None) -> str:
    cols = ", ".join(f"{n} {t.simpleString().upper()}" for n, t in HISTORY_COLUMNS)
    loc = f" LOCATION '{location}'" if location else ""
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY (date){loc}"


def create_history_table(spark: SparkSession, table: str = "music.listening_history",
                         location: str | None = None) -> DataFrame:
    """Create the namespace and the history table if absent; return the table's rows.

    The table is partitioned by date. An existing table, and its rows, are
    left unchanged, so running this twice equals running it once.
    """
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    new = not spark.catalog.tableExists(table)
    spark.sql(history_table_ddl(table, location))
    if new and location and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).select(*HISTORY_NAMES)
