"""A word index of the corpus: where in each book's file every word stands.

A word is found, and its line read from the file, without scanning the books.
Words are those of ``melodex.functions.text.tokens`` without the empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.functions.text import BLANK_CHARS, trim_blank
from melodex.session import new_work_dir
from melodex.sources.tables import read_table

# Folders that the words of an index are spread over; a lookup reads one of them.
BUCKETS = 64

SPACE = " \t\n\x0b\f\r"
# A long line is cut into pieces of about this many characters, always at the end of a word.
PIECE = rf"(?s).{{1,1000}}[^{SPACE}]*"
SPACE_AND_WORD = f"[{SPACE}]*[^{SPACE}]+"


def _placed(parts: Column) -> Column:
    """Each of ``parts`` with the number of bytes (``at``) in those before it."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<part:string,at:bigint>>").alias("placed"))
    return F.aggregate(
        parts, start,
        lambda done, part: F.struct((done["at"] + F.octet_length(part)).alias("at"),
                                    F.array_append(done["placed"], F.struct(part.alias("part"), done["at"].alias("at"))).alias("placed")),
        lambda done: done["placed"])


def word_positions(lines: DataFrame) -> DataFrame:
    """(word, book, position) for every occurrence; the position is the word's first byte in the book's file."""
    lead = F.octet_length("value") - F.octet_length(F.ltrim(F.col("value"), F.lit(BLANK_CHARS)))
    pieces = lines.select("book", (F.col("byte_offset") + lead).alias("start"),
                          F.explode(_placed(F.regexp_extract_all(trim_blank("value"), F.lit(PIECE), F.lit(0)))).alias("piece"))
    found = pieces.select("book", (F.col("start") + F.col("piece.at")).alias("start"),
                          F.explode(_placed(F.regexp_extract_all("piece.part", F.lit(SPACE_AND_WORD), F.lit(0)))).alias("found"))
    word = F.ltrim(F.col("found.part"), F.lit(SPACE))
    return found.select(word.alias("word"), "book",
                        (F.col("start") + F.col("found.at") + F.octet_length("found.part") - F.octet_length(word)).alias("position"))


def search_index(lines: DataFrame) -> DataFrame:
    """(word, book, positions): one row per word and book that holds it, positions ascending."""
    return word_positions(lines).groupBy("word", "book").agg(F.sort_array(F.collect_list("position")).alias("positions"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(index: DataFrame, folder: str) -> None:
    """Write an index in folders by hash of the word, each file sorted by word.

    The rows are dealt by range, so a word that many books hold can fill several files.
    """
    order = ["bucket", "word", "book"]
    (index.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("bucket").parquet(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word string, book string, positions array<bigint>, bucket int").parquet(folder)


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """(word, book, positions) of one word: reads one folder, and there the row groups that can hold the word."""
    wanted = F.lit(word)
    return read_index(spark, folder).where((F.col("bucket") == _bucket(wanted)) & (F.col("word") == wanted)).drop("bucket")


def run_corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index of all books to a new work folder, and return what it holds."""
    folder = new_work_dir(spark, "corpus_search_index")
    write_index(search_index(read_table(spark, tables_dir, "corpus_lines").select("book", "byte_offset", "value")), folder)
    return read_index(spark, folder).drop("bucket")
