"""Streaming reports kept current while files arrive.

Running aggregates (word counts, monthly chart statistics) keep their
state in Spark's state store, checkpointed with the query; each trigger
writes the groups it changed to a per-batch log, and readers take each
group's newest row. Counts by window and redelivery counts instead add up
per-batch partial aggregates, so no state grows with old windows or old
payloads and a late message still lands in its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from melodex.functions.text import tokens
from melodex.operators.latest import latest_per_key
from melodex.operators.parallelism import spread
from melodex.plans import charts, listens
from melodex.session import stream_dir
from melodex.sources.batch_log import SnapshotLog
from melodex.sources.messages import MESSAGE_SCHEMA
from melodex.sources.tables import stream_table
from melodex.streaming.common import run_to_end, start_batches


class LatestGroups:
    """A per-batch log of changed groups; the newest row of each group is current.

    Snapshots of the current rows are taken every ``snapshot_every``
    batches, so reads do not grow with the length of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], snapshot_every: int = 20):
        self.spark = spark
        self.root = root
        self.key = key
        self.snapshot_every = snapshot_every
        self.log: SnapshotLog | None = None

    def _view(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [F.col("batch_id").desc()]).drop("batch_id")

    def _open(self, schema: StructType) -> SnapshotLog:
        if self.log is None:
            self.log = SnapshotLog(self.spark, self.root, schema, self._view, self.snapshot_every)
        return self.log

    def writer(self):
        def process(batch: DataFrame, batch_id: int) -> None:
            self._open(batch.schema).write(batch, batch_id)
        return process

    def read(self, schema_of: DataFrame) -> DataFrame:
        return self._open(schema_of.schema).read()


class PartialSums:
    """A per-batch log of partial aggregates, merged when read, with periodic snapshots.

    ``merge`` folds partial rows into fewer partial rows of the same
    schema (it is also what a snapshot holds); ``finish`` turns merged
    partials into the result.
    """

    def __init__(self, spark: SparkSession, root: str, merge, finish=None, snapshot_every: int = 20):
        self.spark = spark
        self.root = root
        self.merge = merge
        self.finish = finish or (lambda df: df)
        self.snapshot_every = snapshot_every
        self.log: SnapshotLog | None = None

    def _open(self, schema: StructType) -> SnapshotLog:
        if self.log is None:
            self.log = SnapshotLog(self.spark, self.root, schema,
                                   lambda logged: self.merge(logged.drop("batch_id")), self.snapshot_every)
        return self.log

    def writer(self, partial):
        def process(batch: DataFrame, batch_id: int) -> None:
            rows = partial(batch)
            self._open(rows.schema).write(rows, batch_id)
        return process

    def read(self, empty_partials: DataFrame) -> DataFrame:
        """The result so far, also of earlier runs; ``empty_partials`` gives the schema of the logged rows."""
        return self.finish(self._open(empty_partials.schema).read())


# -- running word counts ---------------------------------------------------------

def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming word counts; the state store keeps each word's running count."""
    return (lines.select(F.explode(tokens("value")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def start_word_count_stream(lines: DataFrame, sink: LatestGroups, checkpoint: str,
                            trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    return start_batches(running_word_counts(lines), sink.writer(), checkpoint, trigger, available_now)


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def run_word_count_stream(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Stream the corpus lines through running word counts; return the final counts."""
    work = stream_dir(spark, "word_count_stream", name)
    lines = stream_table(spark, tables_dir, "corpus_lines").select("value")
    sink = LatestGroups(spark, f"{work}/counts", ["word"])
    run_to_end(start_word_count_stream(lines, sink, f"{work}/checkpoint", available_now=True))
    return sink.read(running_word_counts(spark.createDataFrame([], "value string")))


# -- running monthly chart statistics -----------------------------------------

def running_monthly_stats(raw: DataFrame) -> DataFrame:
    """Streaming monthly chart statistics over raw chart rows."""
    return charts.monthly_stats(charts.clean_rows(raw))


def stream_chart_csv(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw chart rows of the CSV files arriving in ``folder``, fields taken by position."""
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(charts.CHART_WIDTH)])
    reader = (spark.readStream.schema(schema).option("header", "false")
              .option("quote", '"').option("escape", '"'))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(folder)
    return raw.select(*[F.col(f"_c{pos}").alias(name) for pos, name in sorted(charts.CHART_FIELDS.items())])


def run_chart_monthly_stats_stream(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Stream the chart rows through running monthly statistics; return the final table."""
    work = stream_dir(spark, "chart_monthly_stats_stream", name)
    raw = stream_table(spark, tables_dir, charts.CHART_TABLE).select("name", "country", "snapshot_date",
                                                                     "danceability")
    sink = LatestGroups(spark, f"{work}/stats", charts.GROUP)
    stats = running_monthly_stats(raw)
    run_to_end(start_batches(stats, sink.writer(), f"{work}/checkpoint", available_now=True))
    empty = spark.createDataFrame([], "name string, country string, snapshot_date string, danceability string")
    return sink.read(running_monthly_stats(empty))


# -- plays per song in ten-minute windows ----------------------------------------

def window_plays_partial(messages: DataFrame, minutes: int = 10) -> DataFrame:
    """Plays per arrival window and song within one batch of messages."""
    d = listens.decode(spread(messages)).where(F.col("song").isNotNull())
    w = F.window("arrived_at", f"{minutes} minutes")
    return (d.groupBy(w.alias("w"), "song").agg(F.count(F.lit(1)).alias("plays"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "song", "plays"))


def combine_window_plays(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start", "window_end", "song")
            .agg(F.sum("plays").cast("bigint").alias("plays")))


def run_song_plays_by_window_stream(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Stream the messages into per-window song plays; return the combined counts."""
    work = stream_dir(spark, "song_plays_by_window_stream", name)
    messages = stream_table(spark, tables_dir, listens.MESSAGES_TABLE).select("seq", "arrived_at", "value")
    sink = PartialSums(spark, f"{work}/plays", combine_window_plays)
    run_to_end(start_batches(messages, sink.writer(window_plays_partial), f"{work}/checkpoint",
                             available_now=True))
    return sink.read(window_plays_partial(spark.createDataFrame([], MESSAGE_SCHEMA)))


# -- redelivered messages --------------------------------------------------------

def first_arrivals_partial(messages: DataFrame) -> DataFrame:
    """Per payload within one batch: its lowest-seq copy and the number of copies."""
    return (messages.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.min(F.struct("seq", "arrived_at")).alias("first"), F.count(F.lit(1)).alias("copies")))


def merge_first_arrivals(partials: DataFrame) -> DataFrame:
    """Fold partial first arrivals per payload, keeping the partial schema."""
    return partials.groupBy("value").agg(F.min("first").alias("first"),
                                         F.sum("copies").cast("bigint").alias("copies"))


def finish_first_arrivals(merged: DataFrame) -> DataFrame:
    return merged.select(F.col("first.seq").alias("seq"), F.col("first.arrived_at").alias("arrived_at"),
                         "value", "copies")


def combine_first_arrivals(partials: DataFrame) -> DataFrame:
    return finish_first_arrivals(merge_first_arrivals(partials))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Batch form: one row per distinct payload with its first arrival and copies."""
    return combine_first_arrivals(first_arrivals_partial(messages))


def run_distinct_messages_stream(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Stream the messages, dropping redeliveries; return the distinct payloads."""
    work = stream_dir(spark, "distinct_messages_stream", name)
    messages = stream_table(spark, tables_dir, listens.MESSAGES_TABLE).select("seq", "arrived_at", "value")
    sink = PartialSums(spark, f"{work}/firsts", merge_first_arrivals, finish_first_arrivals)
    run_to_end(start_batches(messages, sink.writer(first_arrivals_partial), f"{work}/checkpoint",
                             available_now=True))
    return sink.read(first_arrivals_partial(spark.createDataFrame([], MESSAGE_SCHEMA)))
