"""Listen messages: decoding, catalog enrichment, the keyed upsert and stream reports.

A message yields *candidates* for the history when its name, time, date and
hour are all present: one candidate per catalog song whose title equals the
message's song exactly. Candidates are merged into the history by key
(name, date, hour, time): the highest ``seq`` wins, ties by the higher
``song_id``, and any candidate beats the stored row.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from melodex.functions.events import (accept_repeated_names, date_of, encode_listen, event_instant, hour_of, int_field, is_object,
                                      minute_text, parse_payload, string_field, utc_date)
from melodex.operators.latest import latest_per_key
from melodex.operators.joins import broadcast_if_small
from melodex.operators.numbering import dense_ids
from melodex.operators.parallelism import spread
from melodex.operators.sessions import sessionize
from melodex.schemas import HISTORY_COLUMNS, HISTORY_KEY, HISTORY_NAMES, SONG_ATTRIBUTES
from melodex.session import new_work_dir
from melodex.sources.history_store import merge_latest
from melodex.sources.messages import publish
from melodex.sources.tables import read_table

log = logging.getLogger(__name__)

MESSAGES_TABLE = "listen_messages"
CATALOG_TABLE = "song_catalog"
HISTORY_TABLE = "listening_history"

DECODED_COLUMNS = ["seq", "arrived_at", "id", "name", "song", "time", "date", "hour"]
CATALOG_COLUMNS = ["song_id", "name"] + [src for src, _ in SONG_ATTRIBUTES]


def decode(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """(seq, arrived_at, id, name, song, time, date, hour) per message, repeats kept.

    The payload is parsed once per message. The decoded fields come out of
    a one-row generator so that later filters on them (a missing key, a
    join on the title) stay above the decode instead of being pushed below
    it, which would parse the payload again for every predicate.
    """
    accept_repeated_names(messages.sparkSession)
    payload = parse_payload("value")
    parsed = messages.select("seq", "arrived_at", "value", payload.alias("_p"))
    p = F.col("_p")
    fields = parsed.select(
        "seq", "arrived_at", "value",
        int_field(p, "id").alias("id"),
        string_field(p, "name").alias("name"),
        string_field(p, "song").alias("song"),
        string_field(p, "time").alias("time"),
        is_object(p, "value").alias("readable"))
    row = F.struct(
        F.col("id"), F.col("name"), F.col("song"), F.col("time"),
        date_of("time").alias("date"), hour_of("time").alias("hour"), F.col("readable"))
    out = fields.select("seq", "arrived_at", "value", F.inline(F.array(row)))
    extra = ["readable", "value"] if keep_payload else []
    return out.select(*DECODED_COLUMNS, *extra)


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog columns the enrichment needs, for a join on exact title."""
    return catalog.select(*CATALOG_COLUMNS).where(F.col("name").isNotNull())


def enrich(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per message and catalog song with exactly the message's title.

    Unknown titles vanish; titles shared by several songs fan out. The
    catalog is broadcast when its size is checked to be small; otherwise
    both sides are shuffled on the title.
    """
    return _with_songs(decoded, prepare_catalog(catalog))


def _with_songs(decoded: DataFrame, songs: DataFrame, *extra: str) -> DataFrame:
    """Decoded messages with the attributes, and ``extra`` columns, of the songs that have exactly their title."""
    cat = broadcast_if_small(songs.withColumnRenamed("name", "_title"))
    joined = decoded.join(cat, decoded["song"] == cat["_title"], "inner")
    return joined.select(
        "seq", "song_id", "id", "name", "song", "time", "date", "hour",
        *[F.col(src).alias(dst) for src, dst in SONG_ATTRIBUTES], *extra)


def spread_matches(messages: DataFrame, catalog: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """Messages dealt over so many tasks that each makes about ``rows_per_task`` enriched rows.

    Songs that share a title multiply their messages, so the size of the
    input alone doesn't tell how long a task runs. A message is taken to
    match as many songs as share a song's title on average.
    """
    sharing = prepare_catalog(catalog).groupBy("name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    matches = sharing.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    tasks = math.ceil(messages.count() * matches / rows_per_task)
    return spread(messages, max(tasks, messages.sparkSession.sparkContext.defaultParallelism))


def _complete(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("name").isNotNull() & F.col("time").isNotNull()
                         & F.col("date").isNotNull() & F.col("hour").isNotNull())


def candidates(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enriched rows with every key column present, in the history's types, plus seq and song_id."""
    return conform(enrich(_complete(decoded), catalog))


def leading_songs(catalog: DataFrame) -> DataFrame:
    """Of the songs that share a title, the one with the highest song_id, and ``sharing``, how many they are.

    All candidates of a message have its key and its seq, so the highest
    song_id decides among them, whatever else is merged.
    """
    songs = prepare_catalog(catalog)
    rest = [c for c in songs.columns if c not in ("song_id", "name")]
    return (songs.groupBy("name").agg(F.max(F.struct("song_id", *rest)).alias("_song"), F.count(F.lit(1)).alias("sharing"))
            .select("_song.song_id", "name", *[f"_song.{c}" for c in rest], "sharing"))


def leading_candidates(decoded: DataFrame, leading: DataFrame) -> DataFrame:
    """Each message's only candidate that can win its key, and ``sharing``, how many candidates it has.

    ``leading`` comes from :func:`leading_songs`. A merge of these rows
    equals one of all candidates, but has at most one row for a message
    however many songs share its title. Columns that were added to
    ``decoded`` or ``leading`` are kept.
    """
    extra = [c for c in leading.columns if c not in CATALOG_COLUMNS] + [c for c in decoded.columns if c not in DECODED_COLUMNS]
    return conform(_with_songs(_complete(decoded), leading, *extra), *extra)


def numbered_listens(decoded: DataFrame, leading: DataFrame) -> DataFrame:
    """The messages that have candidates, as short as they can be moved: with the ``song_no`` of their song, not its title.

    ``leading`` comes from :func:`leading_songs`, numbers its songs by
    ``song_no``, and is small enough to be shipped to every task.
    """
    titles = F.broadcast(leading.select(F.col("name").alias("_title"), "song_no"))
    return _complete(decoded).join(titles, F.col("song") == F.col("_title")).select("seq", "id", "name", "time", "date", "song_no")


def numbered_candidates(numbered: DataFrame, leading: DataFrame) -> DataFrame:
    """What :func:`leading_candidates` returns, from the messages of :func:`numbered_listens`.

    ``date`` and ``hour`` are taken from ``time`` again, so that they need
    not be moved with it.
    """
    extra = [c for c in [*leading.columns, *numbered.columns] if c not in {*CATALOG_COLUMNS, *DECODED_COLUMNS}]
    listens = numbered.withColumns({"date": date_of("time"), "hour": hour_of("time")})
    found = listens.join(F.broadcast(leading.withColumnRenamed("name", "song")), "song_no")
    return conform(found.withColumnsRenamed(dict(SONG_ATTRIBUTES)), *dict.fromkeys(extra))


def conform(enriched: DataFrame, *extra: str) -> DataFrame:
    """Cast enriched rows to the history's column types, keeping seq, song_id and ``extra`` columns."""
    return enriched.select(*[F.col(n).cast(t).alias(n) for n, t in HISTORY_COLUMNS],
                           "seq", "song_id", *extra)


def merge_history(stored: DataFrame, cands: DataFrame) -> DataFrame:
    """The history after the candidates are upserted into the stored rows.

    One row per key: the candidate with the highest seq (then song_id)
    wins, any candidate beats the stored row, and stored rows without
    candidates stay. The key includes the minute, so no key is hot.
    """
    return merge_latest(stored, cands)


QUARANTINE_REASONS = ["unreadable", "no_name", "no_time", "bad_time", "no_song", "unknown_song"]


def quarantine(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """(seq, reason, value text) for every message that cannot reach the history."""
    d = decode(messages, keep_payload=True)
    titles = broadcast_if_small(prepare_catalog(catalog).select(F.col("name").alias("_title")).distinct())
    flagged = d.join(titles, d["song"] == titles["_title"], "left")
    reason = (F.when(~F.col("readable"), "unreadable")
              .when(F.col("name").isNull(), "no_name")
              .when(F.col("time").isNull(), "no_time")
              .when(F.col("date").isNull() | F.col("hour").isNull(), "bad_time")
              .when(F.col("song").isNull(), "no_song")
              .when(F.col("_title").isNull(), "unknown_song"))
    return (flagged.select("seq", reason.alias("reason"), F.col("value").cast("string").alias("value"))
            .where(F.col("reason").isNotNull()))


def write_quarantine(messages: DataFrame, catalog: DataFrame, path: str) -> dict[str, int]:
    """Append this run's quarantined messages to the table at ``path``, partitioned by reason.

    Returns the number of messages set aside per reason, counted while
    writing so the messages are decoded once.
    """
    counts = Observation("quarantine")
    q = quarantine(messages, catalog)
    observed = q.observe(counts, *[F.sum((F.col("reason") == r).cast("long")).alias(r)
                                   for r in QUARANTINE_REASONS])
    observed.write.mode("append").partitionBy("reason").parquet(path)
    return {r: int(counts.get.get(r) or 0) for r in QUARANTINE_REASONS}


def _normalized_title(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unmatched(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listened titles matching no catalog title: volume and whether a near match exists."""
    cat = prepare_catalog(catalog)
    exact = broadcast_if_small(cat.select(F.col("name").alias("song")).distinct())
    near = broadcast_if_small(cat.select(_normalized_title("name").alias("_norm")).distinct())
    missing = decoded.where(F.col("song").isNotNull()).join(exact, "song", "left_anti")
    counts = missing.groupBy("song").agg(F.count(F.lit(1)).alias("listens"),
                                         F.countDistinct("name").alias("listeners"))
    flagged = counts.join(near, _normalized_title(counts["song"]) == near["_norm"], "left")
    return flagged.select("song", "listens", "listeners", F.col("_norm").isNotNull().alias("near_match"))


def overwritten(stored: DataFrame, cands: DataFrame) -> DataFrame:
    """Per listener-day: listens lost to another listen with the same key, and keys with a loss."""
    competitors = (cands.select(*HISTORY_KEY)
                   .unionByName(stored.select(*HISTORY_KEY).distinct()))
    per_key = competitors.groupBy(*HISTORY_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.where(F.col("n") > 1)
            .groupBy("name", "date")
            .agg(F.sum(F.col("n") - 1).cast("bigint").alias("overwritten"),
                 F.count(F.lit(1)).alias("keys")))


def late(decoded: DataFrame) -> DataFrame:
    """Per UTC arrival date: messages, undated messages and messages dated earlier."""
    arrival = utc_date("arrived_at")
    return (decoded.select(arrival.alias("arrival_date"), "date")
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
                 F.count(F.when(F.col("date") < F.date_format("arrival_date", "yyyy-MM-dd"), 1))
                 .alias("late")))


def named_listens(decoded: DataFrame) -> DataFrame:
    """(name, arrived_at, seq, song) of messages with a listener name."""
    return decoded.where(F.col("name").isNotNull()).select("name", "arrived_at", "seq", "song")


def sessions(decoded: DataFrame, gap_minutes: int = 30, materialize: bool = False) -> DataFrame:
    """Listening sessions per listener, split at gaps of more than ``gap_minutes``.

    The session split reads its input in several plan branches; with
    ``materialize`` the four narrow input columns are checkpointed to the
    shared checkpoint folder first, so payloads are decoded only once.
    """
    named = named_listens(decoded)
    if materialize:
        named = named.checkpoint(eager=True)
    s = sessionize(named, "name", "arrived_at", "seq", gap_minutes * 60)
    return s.groupBy("name", "session_start").agg(
        F.max("arrived_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song").alias("songs"))


def distinct_listeners_per_date_approx(decoded: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per event date: messages and a HyperLogLog++ estimate of distinct listeners."""
    return (decoded.where(F.col("name").isNotNull() & F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("name", relative_sd).cast("double").alias("estimated_listeners")))


def arrival_minutes(messages: DataFrame, clock: int = 24) -> DataFrame:
    """(seq, minute_text): arrival time on a UTC clock, to the minute."""
    return messages.select("seq", minute_text("arrived_at", clock).alias("minute_text"))


def event_times(messages: DataFrame) -> DataFrame:
    """(seq, name, song, event_time): when each listen happened, told from its text and its arrival."""
    return decode(messages).select("seq", "name", "song", event_instant("time", "arrived_at").alias("event_time"))


def skip_rates(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog title: listens that another followed, and how many of these came before the song can have ended.

    Returns (song, listens, skips, skip_rate). Redelivered payloads count
    once. Messages are ordered within each listener's day of arrival, and
    each day's last one is followed by the next day's first, so a busy
    listener is never sorted in one task. Of several songs that share a
    title, the shortest duration counts.
    """
    at = F.struct("arrived_at", "seq")
    first = latest_per_key(messages.where("value is not null").select("seq", "arrived_at", "value"), ["value"], [F.col("seq").asc()])
    listens = decode(first).where("name is not null").select("name", "song", "seq", "arrived_at", utc_date("arrived_at").alias("day"))
    in_day = Window.partitionBy("name", "day").orderBy("arrived_at", "seq")
    within = listens.select("song", "arrived_at", F.lead("arrived_at").over(in_day).alias("next"))
    days = listens.groupBy("name", "day").agg(F.min("arrived_at").alias("first"), F.max_by(F.struct("song", "arrived_at"), at).alias("last"))
    across = days.select("last.song", "last.arrived_at", F.lead("first").over(Window.partitionBy("name").orderBy("day")).alias("next"))
    durations = catalog.where("name is not null and duration_ms is not null").groupBy(F.col("name").alias("song")).agg(F.min("duration_ms").alias("duration"))
    judged = within.union(across).where("next is not null").join(broadcast_if_small(durations), "song")
    skipped = F.unix_micros("next") - F.unix_micros("arrived_at") < F.col("duration") * F.lit(1000).cast("long")
    return (judged.groupBy("song").agg(F.count(F.lit(1)).alias("listens"), F.count_if(skipped).alias("skips"))
            .withColumn("skip_rate", F.col("skips") / F.col("listens")))


def song_transitions(history: DataFrame) -> DataFrame:
    """How often song B directly follows song A in a listener's history: name, song, next_song, transitions.

    Rows are ordered within each day, and each day's last song is followed by
    the next day's first, so a busy listener is never sorted in one task.
    """
    rows = history.where("song IS NOT NULL").select("name", "date", "hour", "time", "song")
    in_day = Window.partitionBy("name", "date").orderBy("hour", "time")
    within = rows.select("name", "song", F.lead("song").over(in_day).alias("next_song"))
    at = F.struct("hour", "time")
    days = rows.groupBy("name", "date").agg(F.min_by("song", at).alias("first"), F.max_by("song", at).alias("song"))
    across = days.select("name", "song", F.lead("first").over(Window.partitionBy("name").orderBy("date")).alias("next_song"))
    return (within.union(across).where("next_song IS NOT NULL")
            .groupBy("name", "song", "next_song").agg(F.count("*").alias("transitions")))


def history_events(history: DataFrame) -> DataFrame:
    """One JSON listen message (id, name, song, time) per history row."""
    return history.select(encode_listen("id", "name", "song", "time").alias("value"))


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Catalog titles held by several songs, with their song ids in ascending order.

    The ids gathered per title are bounded by the catalog, a shared
    dimension, not by the listening data.
    """
    return (catalog.where(F.col("name").isNotNull())
            .groupBy(F.col("name").alias("title"))
            .agg(F.count(F.lit(1)).alias("songs"), F.array_sort(F.collect_list("song_id")).alias("song_ids"))
            .where(F.col("songs") >= 2))


def _numbered_titles(catalog: DataFrame) -> tuple[DataFrame, int]:
    """Catalog songs with a title, numbered 0..m-1 by a deterministic dense numbering, and m."""
    songs = catalog.where(F.col("name").isNotNull()).select("song_id", "name")
    m = songs.count()
    if m == 0:
        raise ValueError("the catalog has no titled song to draw from")
    ids = dense_ids(songs, "song_id", "_idx")
    numbered = songs.join(ids, "song_id").select("_idx", F.col("name").alias("song"))
    return numbered, m


def _draw_events(seqs: DataFrame, m: int, users: int, seed: int, start: str,
                 interval_seconds: int) -> DataFrame:
    def draw(field: str, size: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("seq")), F.lit(size))

    t0 = F.lit(start + ":00").cast("timestamp_ntz")
    return seqs.select(
        "seq",
        draw("id", 100000).cast("int").alias("id"),
        F.concat(F.lit("user "), draw("user", users).cast("string")).alias("name"),
        draw("song", m).alias("_idx"),
        F.date_format(F.timestamp_add("SECOND", F.col("seq") * interval_seconds, t0),
                      "yyyy-MM-dd HH:mm").alias("time"))


def synthesize(catalog: DataFrame, n: int = 1000, users: int = 50, seed: int = 0,
               start: str = "2026-03-01 00:00", interval_seconds: int = 1) -> DataFrame:
    """A reproducible synthetic table of listen events drawn from the catalog.

    Every draw is a hash of (seed, field, seq), so the same parameters give
    the same rows however the work is split.
    """
    numbered, m = _numbered_titles(catalog)
    seqs = catalog.sparkSession.range(n).select(F.col("id").alias("seq"))
    events = _draw_events(seqs, m, users, seed, start, interval_seconds)
    return events.join(broadcast_if_small(numbered), "_idx").select("seq", "id", "name", "song", "time")


def synthesize_stream(catalog: DataFrame, rows_per_batch: int = 1000, users: int = 50, seed: int = 0,
                      start: str = "2026-03-01 00:00", interval_seconds: int = 1) -> DataFrame:
    """The same synthetic events as an unbounded stream, ``rows_per_batch`` per micro-batch.

    Built on the ``rate-micro-batch`` source, whose row numbers become
    ``seq``, so the stream's rows equal ``synthesize`` for the same seq.
    """
    spark = catalog.sparkSession
    numbered, m = _numbered_titles(catalog)
    seqs = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
            .select(F.col("value").alias("seq")))
    events = _draw_events(seqs, m, users, seed, start, interval_seconds)
    return events.join(broadcast_if_small(numbered), "_idx").select("seq", "id", "name", "song", "time")


# -- runs over a folder of tables --------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, MESSAGES_TABLE).select("seq", "arrived_at", "value"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_TABLE)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY_TABLE).select(*HISTORY_NAMES)


def run_decode_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(_messages(spark, tables_dir))


def run_enrich_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, MESSAGES_TABLE).select("seq", "arrived_at", "value")
    catalog = _catalog(spark, tables_dir)
    return enrich(decode(spread_matches(messages, catalog)), catalog)


def run_listen_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that cannot reach the history to a table of their own, and return them as written."""
    path = new_work_dir(spark, "listen_quarantine")
    dropped = write_quarantine(_messages(spark, tables_dir), _catalog(spark, tables_dir), path)
    log.info("%d messages set aside: %s", sum(dropped.values()), dropped)
    return spark.read.schema("seq long, value string, reason string").parquet(path).select("seq", "reason", "value")


def run_unmatched_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched(decode(_messages(spark, tables_dir)), _catalog(spark, tables_dir))


def run_merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after every message is merged, computed as one batch job."""
    cands = leading_candidates(decode(_messages(spark, tables_dir)), leading_songs(_catalog(spark, tables_dir)))
    return merge_history(_stored(spark, tables_dir), cands)


def run_overwritten_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands = candidates(decode(_messages(spark, tables_dir)), _catalog(spark, tables_dir))
    return overwritten(_stored(spark, tables_dir), cands)


def run_listener_song_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_transitions(run_merged_history(spark, tables_dir))


def run_restore_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_times(_messages(spark, tables_dir))


def run_song_skip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skip_rates(_messages(spark, tables_dir), _catalog(spark, tables_dir).select("name", "duration_ms"))


def run_late_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late(decode(_messages(spark, tables_dir)))


def run_listen_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions(decode(_messages(spark, tables_dir)), materialize=True)


def run_distinct_listeners_per_date_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_listeners_per_date_approx(decode(_messages(spark, tables_dir)))


def run_format_arrival_time(spark: SparkSession, tables_dir: str, clock: int = 24) -> DataFrame:
    return arrival_minutes(read_table(spark, tables_dir, MESSAGES_TABLE).select("seq", "arrived_at"), clock)


def run_publish_history_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history as gzip-compressed JSON messages, and return the messages as a consumer reads them."""
    folder = new_work_dir(spark, "publish_history_events")
    publish(history_events(read_table(spark, tables_dir, HISTORY_TABLE).select("id", "name", "song", "time")), folder=folder)
    return spark.read.text(folder).select(F.col("value").cast("binary").alias("value"))


def run_catalog_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_titles(_catalog(spark, tables_dir).select("song_id", "name"))


def run_synthesize_listens(spark: SparkSession, tables_dir: str, n: int = 1000, users: int = 50,
                           seed: int = 0) -> DataFrame:
    return synthesize(_catalog(spark, tables_dir).select("song_id", "name"), n, users, seed)


# -- reference SQL (DuckDB) over the tables registered as views ----------------

CATALOG_DUPLICATE_TITLES_SQL = """
SELECT name AS title, count(*) AS songs, list_sort(list(song_id)) AS song_ids
FROM song_catalog WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""

FORMAT_ARRIVAL_TIME_SQL = """
SELECT seq, strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute_text FROM listen_messages
"""

DECODED_CTE = r"""
m AS (SELECT seq, arrived_at, value, TRY(decode(value)) AS text FROM listen_messages),
v AS (SELECT seq, arrived_at, value, text,
             CASE WHEN text IS NOT NULL AND json_valid(text) THEN text END AS valid
      FROM m),
o AS (SELECT seq, arrived_at, value, text, coalesce(json_type(valid) = 'OBJECT', false) AS readable,
             CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS j
      FROM v),
f AS (SELECT seq, arrived_at, value, text, readable,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
        CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
        CASE WHEN json_type(j, '$.song') = 'VARCHAR' THEN json_extract_string(j, '$.song') END AS song,
        CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time
      FROM o),
decoded AS (
  SELECT seq, arrived_at, id, name, song, time,
         CASE WHEN strpos(time, ' ') > 0 THEN substr(time, 1, strpos(time, ' ') - 1) END AS date,
         CASE WHEN strpos(time, ' ') > 0
               AND regexp_full_match(substr(time, strpos(time, ' ') + 1, 2), '[0-9]{2}')
              THEN CAST(substr(time, strpos(time, ' ') + 1, 2) AS INTEGER) END AS hour,
         readable, value, text
  FROM f)
"""

DECODE_LISTENS_SQL = "WITH " + DECODED_CTE + """
SELECT seq, arrived_at, id, name, song, time, date, hour FROM decoded
"""

_ENRICHED_COLUMNS = """
  d.seq, c.song_id, d.id, d.name, d.song, d.time, d.date, d.hour, c.artists, c.duration_ms, c.album_name,
  c.album_release_date, c.danceability, c.energy, c."key" AS musical_key, c.loudness, c.mode,
  c.speechiness, c.acousticness, c.instrumentalness, c.liveness, c.valence, c.tempo
"""

ENRICH_LISTENS_SQL = "WITH " + DECODED_CTE + f"""
SELECT {_ENRICHED_COLUMNS} FROM decoded d JOIN song_catalog c ON d.song = c.name
"""

_CANDIDATES_CTE = DECODED_CTE + f""",
enriched AS (SELECT {_ENRICHED_COLUMNS} FROM decoded d JOIN song_catalog c ON d.song = c.name
             WHERE d.name IS NOT NULL AND d.time IS NOT NULL AND d.date IS NOT NULL AND d.hour IS NOT NULL),
cand AS (
  SELECT name, date, hour, time, id, song, artists, duration_ms, album_name, album_release_date,
         CAST(danceability AS FLOAT) AS danceability, CAST(energy AS FLOAT) AS energy, musical_key,
         CAST(loudness AS FLOAT) AS loudness, CAST(mode AS FLOAT) AS mode,
         CAST(speechiness AS FLOAT) AS speechiness, CAST(acousticness AS FLOAT) AS acousticness,
         CAST(instrumentalness AS FLOAT) AS instrumentalness, CAST(liveness AS FLOAT) AS liveness,
         CAST(valence AS FLOAT) AS valence, CAST(tempo AS FLOAT) AS tempo, 1 AS src, seq, song_id
  FROM enriched)
"""

_HISTORY_COLUMNS_SQL = ("name, date, hour, time, id, song, artists, duration_ms, album_name, album_release_date, "
                        "danceability, energy, musical_key, loudness, mode, speechiness, acousticness, "
                        "instrumentalness, liveness, valence, tempo")

CANDIDATES_SQL = "WITH " + _CANDIDATES_CTE

RESTORE_EVENT_TIMES_SQL = "WITH " + DECODED_CTE + """,
t AS (SELECT seq, name, song, arrived_at, CAST(left(time, 10) AS DATE) AS day, CAST(substr(time, 12, 2) AS INTEGER) AS h, CAST(right(time, 2) AS INTEGER) AS m
      FROM decoded WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]') AND TRY_CAST(left(time, 10) AS DATE) IS NOT NULL),
e AS (SELECT *, (day + to_hours(h % 12 + 12) + to_minutes(m)) AT TIME ZONE 'UTC' AS late,
             (day + to_hours(CASE WHEN h BETWEEN 1 AND 12 THEN h % 12 ELSE h END) + to_minutes(m)) AT TIME ZONE 'UTC' AS early FROM t)
SELECT d.seq, d.name, d.song, CASE WHEN h BETWEEN 1 AND 12 AND late <= e.arrived_at + INTERVAL 1 MINUTE THEN late ELSE early END AS event_time
FROM decoded d LEFT JOIN e ON d.seq = e.seq
"""

SONG_SKIP_RATES_SQL = "WITH " + DECODED_CTE + """,
once AS (SELECT * FROM decoded WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY value ORDER BY seq) = 1),
n AS (SELECT song, arrived_at, lead(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at, seq) AS next FROM once),
c AS (SELECT name AS song, min(duration_ms) AS duration FROM song_catalog WHERE duration_ms IS NOT NULL GROUP BY name),
j AS (SELECT song, epoch_us(next) - epoch_us(arrived_at) < duration * 1000::BIGINT AS skipped FROM n JOIN c USING (song) WHERE next IS NOT NULL)
SELECT song, count(*) AS listens, count(*) FILTER (WHERE skipped) AS skips, count(*) FILTER (WHERE skipped) / count(*) AS skip_rate FROM j GROUP BY song
"""

MERGED_HISTORY_SQL = "WITH " + _CANDIDATES_CTE + f""",
stored AS (SELECT {_HISTORY_COLUMNS_SQL}, 0 AS src, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS song_id
           FROM listening_history),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name, date, hour, time
                               ORDER BY src DESC, seq DESC NULLS LAST, song_id DESC NULLS LAST) AS rn
  FROM (SELECT * FROM cand UNION ALL SELECT * FROM stored))
SELECT {_HISTORY_COLUMNS_SQL} FROM ranked WHERE rn = 1
"""

LISTENER_SONG_TRANSITIONS_SQL = f"""
SELECT name, song, next_song, count(*) AS transitions FROM (
  SELECT name, song, lead(song) OVER (PARTITION BY name ORDER BY date NULLS FIRST, hour NULLS FIRST, time NULLS FIRST)
           AS next_song
  FROM ({MERGED_HISTORY_SQL}) WHERE song IS NOT NULL)
WHERE next_song IS NOT NULL GROUP BY name, song, next_song
"""

OVERWRITTEN_LISTENS_SQL = "WITH " + _CANDIDATES_CTE + """,
competitors AS (
  SELECT name, date, hour, time FROM cand
  UNION ALL SELECT DISTINCT name, date, hour, time FROM listening_history),
lost AS (SELECT name, date, hour, time, count(*) - 1 AS n FROM competitors
         GROUP BY name, date, hour, time HAVING count(*) > 1)
SELECT name, date, CAST(sum(n) AS BIGINT) AS overwritten, count(*) AS keys FROM lost GROUP BY name, date
"""

LISTEN_QUARANTINE_SQL = "WITH " + DECODED_CTE + """,
titles AS (SELECT DISTINCT name AS title FROM song_catalog WHERE name IS NOT NULL)
SELECT seq, reason, text AS value FROM (
  SELECT d.seq, d.text, CASE
      WHEN NOT d.readable THEN 'unreadable'
      WHEN d.name IS NULL THEN 'no_name'
      WHEN d.time IS NULL THEN 'no_time'
      WHEN d.date IS NULL OR d.hour IS NULL THEN 'bad_time'
      WHEN d.song IS NULL THEN 'no_song'
      WHEN t.title IS NULL THEN 'unknown_song' END AS reason
  FROM decoded d LEFT JOIN titles t ON d.song = t.title)
WHERE reason IS NOT NULL
"""

UNMATCHED_LISTENS_SQL = "WITH " + DECODED_CTE + r""",
titles AS (SELECT DISTINCT name FROM song_catalog WHERE name IS NOT NULL),
near AS (SELECT DISTINCT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm FROM titles),
missing AS (SELECT song, name FROM decoded WHERE song IS NOT NULL AND song NOT IN (SELECT name FROM titles))
SELECT song, count(*) AS listens, count(DISTINCT name) AS listeners,
       lower(regexp_replace(song, '^\s+|\s+$', '', 'g')) IN (SELECT norm FROM near) AS near_match
FROM missing GROUP BY song
"""

LATE_LISTENS_SQL = "WITH " + DECODED_CTE + """
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE date IS NULL) AS undated,
       count(*) FILTER (WHERE date < strftime(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d')) AS late
FROM decoded GROUP BY 1
"""

LISTEN_SESSIONS_SQL = "WITH " + DECODED_CTE + """,
n AS (SELECT name, arrived_at, seq, song,
             lag(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at, seq) AS prev
      FROM decoded WHERE name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR arrived_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY name ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM n)
SELECT name, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS plays,
       count(DISTINCT song) AS songs
FROM s GROUP BY name, sid
"""

INGEST_RECORDS_SQL = "WITH " + DECODED_CTE + """
SELECT id, name, song FROM (
  SELECT id, name, song, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM decoded WHERE id IS NOT NULL)
WHERE rn = 1
"""

DISTINCT_MESSAGES_SQL = """
SELECT min(seq) AS seq, arg_min(arrived_at, seq) AS arrived_at, value, count(*) AS copies
FROM listen_messages WHERE value IS NOT NULL GROUP BY value
"""

SONG_PLAYS_BY_WINDOW_SQL = "WITH " + DECODED_CTE + """
SELECT to_timestamp(floor(epoch(arrived_at) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(arrived_at) / 600) * 600 + 600) AS window_end,
       song, count(*) AS plays
FROM decoded WHERE song IS NOT NULL GROUP BY ALL
"""

LIVE_HOURLY_TASTE_SQL = "WITH merged AS (" + MERGED_HISTORY_SQL + """)
SELECT name, date, hour, count(*) AS listens, avg(CAST(danceability AS DOUBLE)) AS avg_danceability,
       avg(CAST(tempo AS DOUBLE)) AS avg_tempo, avg(CAST(acousticness AS DOUBLE)) AS avg_acousticness
FROM merged GROUP BY name, date, hour
"""
