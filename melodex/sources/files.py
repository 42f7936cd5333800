"""Text and CSV files: line readers, positional CSV, inferred CSV, key/value reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)


_written: set[str] = set()


def output_mode(path: str) -> str:
    """How to write a folder: replace what this process wrote there before, but never anything else.

    Spark then refuses a folder that another run or another program filled.
    """
    if path in _written:
        return "overwrite"
    _written.add(path)
    return "errorifexists"


def read_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``; column ``value``.

    With ``with_file`` the row also carries ``book``, the name of the file
    the line came from.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("book", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1))
    return df


def read_positional_csv(spark: SparkSession, path: str, names: dict[int, str],
                        width: int) -> DataFrame:
    """Read quoted CSV as strings and keep fields by zero-based position.

    ``names`` maps a position to the column name to give it; ``width`` is
    the number of fields a full row has. Quotes are honoured, so commas
    inside quotes stay in the field, and a doubled quote inside a quoted
    field is one quote. Missing trailing fields read as null. No header is
    assumed: a header line becomes an ordinary row that later cleaning drops.
    """
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])
    df = (spark.read.schema(schema)
          .option("header", "false")
          .option("quote", '"')
          .option("escape", '"')
          .option("mode", "PERMISSIVE")
          .csv(path))
    return df.select(*[F.col(f"_c{pos}").alias(name) for pos, name in sorted(names.items())])


def _csv_reader(spark: SparkSession):
    return (spark.read
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "false"))


def read_inferred_csv(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV with a header line and column types inferred from the data.

    Numbers are typed by inference; columns inferred as dates or timestamps
    are read as the text they are, because inference would turn a release
    date written ``1996`` into ``1996-01-01 00:00:00``.
    """
    inferred = (_csv_reader(spark).option("inferSchema", "true")
                .option("samplingRatio", sampling_ratio).csv(path).schema)
    fields = [StructField(f.name, StringType(), True)
              if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)) else f
              for f in inferred.fields]
    return _csv_reader(spark).schema(StructType(fields)).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as quoted CSV, replacing this process's earlier output at ``path``."""
    (df.write.mode(output_mode(path))
     .option("header", str(header).lower())
     .option("quoteAll", "true")
     .option("escape", '"')
     .csv(path))


def write_kv_report(df: DataFrame, key: Column | str, value: Column | str, path: str,
                    order_by: Sequence[Column | str] | None = None) -> None:
    """Write ``key<TAB>value`` lines ordered by ``order_by`` (default: the key).

    The sort is a range-partitioned distributed sort, so the part files,
    taken in name order, hold the lines in order. Earlier output of this
    process in the folder is replaced.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    order = list(order_by) if order_by else [key_col]
    (df.orderBy(*order)
     .select(F.concat_ws("\t", key_col.cast("string"), value_col.cast("string")).alias("value"))
     .write.mode(output_mode(path)).text(path))


def read_kv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``key<TAB>value`` report back as (key, value) string columns."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("value"))
