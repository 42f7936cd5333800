"""Recover the listens that an ingest skipped while it was down.

The ingest has noted the offsets that it read of each partition of the topic.
All other records are decoded now, and their listens go into the history,
but only where no later record, read or missed, has the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.operators.joins import broadcast_if_small
from melodex.operators.parallelism import spread
from melodex.plans import listens
from melodex.schemas import HISTORY_NAMES
from melodex.session import new_work_dir
from melodex.sources.history_store import HistoryStore, newest_per_key
from melodex.sources.messages import TOPIC_SEQ, topic_seq
from melodex.sources.tables import read_table


def read_ranges(commits: DataFrame) -> DataFrame:
    """The ranges of offsets that commits cover, merged where they meet: partition, from_offset, until_offset."""
    full = commits.where("partition is not null and from_offset < until_offset")
    before = Window.partitionBy("partition").orderBy("from_offset", "until_offset").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.col("from_offset") > F.max("until_offset").over(before), F.lit(False)).cast("int")
    so_far = Window.partitionBy("partition").orderBy("from_offset", "until_offset")
    return (full.withColumn("gap", gap).withColumn("range", F.sum("gap").over(so_far)).groupBy("partition", "range")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")).drop("range"))


def unread(records: DataFrame, commits: DataFrame) -> DataFrame:
    """The records (with ``partition`` and ``offset``) that no commit covers.

    Merged ranges are few: one more for each time that the ingest was down.
    """
    ranges = broadcast_if_small(read_ranges(commits).withColumnRenamed("partition", "_partition"))
    within = (F.col("partition") == F.col("_partition")) & (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    return records.join(ranges, within, "left_anti")


def missed_listens(records: DataFrame, commits: DataFrame, catalog: DataFrame) -> DataFrame:
    """The history rows of missed records that no later record of the same key replaces, with seq and song_id."""
    messages = records.select(topic_seq().alias("seq"), F.col("timestamp").alias("arrived_at"), "value")
    winners = newest_per_key(listens.leading_candidates(listens.decode(spread(messages)), listens.leading_songs(catalog)).drop("sharing"))
    return unread(winners.select("*", "seq.partition", "seq.offset"), commits)


def recovered_ranges(records: DataFrame, commits: DataFrame) -> DataFrame:
    """What to note as read after a recovery: for each partition, the range that holds all its missed records."""
    missed = unread(records.select("partition", "offset"), commits)
    return missed.groupBy("partition").agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def run_backfill_missed_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the missed listens to a history store and note their offsets as read; return the rows written."""
    work = new_work_dir(spark, "backfill_missed_listens")
    records = read_table(spark, tables_dir, "listen_topic").select("partition", "offset", "timestamp", "value")
    commits = read_table(spark, tables_dir, "ingest_commits").select("partition", "from_offset", "until_offset")
    store = HistoryStore(spark, f"{work}/history", seq_type=TOPIC_SEQ)
    store.write_batch(missed_listens(records, commits, read_table(spark, tables_dir, listens.CATALOG_TABLE)), 0)
    recovered_ranges(records, commits).write.parquet(f"{work}/commits")
    return store.log.read().select(*HISTORY_NAMES, "seq.partition", "seq.offset")


# -- reference SQL (DuckDB) over the tables registered as views ----------------

BACKFILL_MISSED_LISTENS_SQL = listens.CANDIDATES_SQL.replace(
    "SELECT seq, arrived_at, value, TRY(decode(value)) AS text FROM listen_messages",
    """SELECT {'t': "timestamp", 'p': "partition", 'o': "offset"} AS seq, "timestamp" AS arrived_at, value, TRY(decode(value)) AS text FROM listen_topic""") + f"""
SELECT {", ".join(HISTORY_NAMES)}, seq.p AS partition, seq.o AS "offset"
FROM (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY name, date, hour, time ORDER BY seq DESC, song_id DESC) = 1)
WHERE NOT EXISTS (SELECT 1 FROM ingest_commits c WHERE c."partition" = seq.p AND seq.o >= from_offset AND seq.o < until_offset)
"""
