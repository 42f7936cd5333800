"""Which catalog title a listened title most likely means, when none equals it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.functions.text import trim_blank
from melodex.plans.listens import decode, unmatched
from melodex.sources.tables import read_table

# A match differs by this many characters at most, and by no more than one in CHARS_PER_EDIT of the sent title.
MOST_EDITS = 2
CHARS_PER_EDIT = 5

# Characters at the start of a title from which its keys are made.
KEY_CHARS = 20


def comparable(title: Column | str) -> Column:
    """A title without blanks around it, in lower case."""
    return F.lower(trim_blank(title))


def _keys(title: str) -> Column:
    """Hashes of a title's first characters, once for each two of them that can be left out.

    Titles that two edits turn into each other have such a key in common: of the
    characters that both share in order, the first ``KEY_CHARS - 2`` stand among the
    first ``KEY_CHARS`` of each. Short titles are filled up.
    """
    start = f"rpad({title}, {KEY_CHARS}, '\\0')"
    return F.expr(f"""array_distinct(flatten(transform(sequence(1, {KEY_CHARS - 1}), i -> transform(sequence(i + 1, {KEY_CHARS}), j ->
        xxhash64(substr({start}, 1, i - 1) || substr({start}, i + 1, j - i - 1) || substr({start}, j + 1))))))""")


def resolve_titles(sent: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog_title and distance, the closest catalog name, to each row of ``sent`` (song, listens).

    The distance counts single characters to insert, delete or replace. Ties go to
    the smaller name; both columns are null if no name is close enough. Only titles
    with a key in common are compared, so the work grows with similar titles, not
    with all pairs.
    """
    names = (catalog.select("name").where(F.col("name").isNotNull()).distinct()
             .withColumn("plain_name", comparable("name")).withColumn("key", F.explode(_keys("plain_name"))))
    songs = sent.select("song", "listens", comparable("song").alias("plain_song")).withColumn("key", F.explode(_keys("plain_song")))
    distance = F.levenshtein("plain_song", "plain_name", MOST_EDITS)
    fits = (distance >= 0) & (distance * CHARS_PER_EDIT <= F.char_length("plain_song"))
    best = F.min(F.when(fits, F.struct(distance.alias("distance"), "name"))).alias("best")
    return (songs.join(names, "key", "left").groupBy("song", "listens").agg(best)
            .select("song", "listens", F.col("best.name").alias("catalog_title"), F.col("best.distance").alias("distance")))


def run_resolve_listen_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely catalog title of every listened title that the catalog lacks."""
    catalog = read_table(spark, tables_dir, "song_catalog")
    return resolve_titles(unmatched(decode(read_table(spark, tables_dir, "listen_messages")), catalog), catalog)
