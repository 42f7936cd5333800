"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Callers select the columns they need right away so that the Parquet scan
    reads only those columns (Catalyst prunes the ``ReadSchema``).
    """
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a folder of part files is watched itself. For a table
    that is one file, its folder is watched and only files named like the
    table are picked up. Files added later are read by later triggers.
    """
    if schema is None:
        schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, table_path(tables_dir, name)):
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
