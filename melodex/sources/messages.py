"""Message topics: reading listen messages as a stream and publishing messages.

A message is ``(seq, arrived_at, value)`` with the JSON payload as bytes in
``value``, and ``seq`` tells which of two messages is the newer one. On a
cluster the topic is Kafka, where one listener's messages spread over the
partitions; there ``seq`` holds the broker's time, the partition and the
offset, in this order. Offline it is a number, and the columns come from
Parquet files arriving in a folder, and publishing writes gzip-compressed
JSON text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

MESSAGE_SCHEMA = StructType([
    StructField("seq", LongType(), True),
    StructField("arrived_at", TimestampType(), True),
    StructField("value", BinaryType(), True),
])


TOPIC_SEQ = StructType([
    StructField("timestamp", TimestampType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
])


def topic_seq() -> Column:
    """The order of a topic's records: by time, then partition, then offset."""
    return F.struct("timestamp", F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset"))


def read_message_stream(spark: SparkSession, topic: str | None = None, servers: str | None = None,
                        folder: str | None = None, starting_offsets: str = "earliest",
                        max_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Listen messages as a stream, from Kafka (``servers`` and ``topic``) or from a folder.

    From Kafka, ``seq`` has the type ``TOPIC_SEQ``; give it to the store
    that takes the messages.
    ``min_partitions`` splits large offset ranges at the source, so a topic
    with few partitions still decodes on many cores without a shuffle.
    """
    if servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        raw = reader.load()
        return raw.select(topic_seq().alias("seq"), F.col("timestamp").alias("arrived_at"), "value")
    if folder is None:
        raise ValueError("give Kafka servers and a topic, or a folder")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(folder)


def publish(messages: DataFrame, topic: str | None = None, servers: str | None = None,
            folder: str | None = None) -> None:
    """Publish the ``value`` column as messages, gzip-compressed, without keys.

    To Kafka when ``servers`` is given; otherwise as gzip-compressed text
    files of one JSON payload per line in ``folder``.
    """
    if servers:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("topic", topic)
         .option("kafka.compression.type", "gzip")
         .save())
        return
    if folder is None:
        raise ValueError("give Kafka servers and a topic, or a folder")
    (messages.select(F.col("value").cast("string").alias("value"))
     .write.mode("append").option("compression", "gzip").text(folder))
