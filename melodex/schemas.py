"""Schemas of the listening data."""

from __future__ import annotations

from pyspark.sql.types import (FloatType, IntegerType, StringType, StructField, StructType)

# The keyed listening history: key (name, date, hour, time), newest first.
HISTORY_KEY = ["name", "date", "hour", "time"]

HISTORY_COLUMNS = [
    ("name", StringType()), ("date", StringType()), ("hour", IntegerType()), ("time", StringType()),
    ("id", IntegerType()), ("song", StringType()), ("artists", StringType()),
    ("duration_ms", IntegerType()), ("album_name", StringType()),
    ("album_release_date", StringType()), ("danceability", FloatType()),
    ("energy", FloatType()), ("musical_key", IntegerType()), ("loudness", FloatType()),
    ("mode", FloatType()), ("speechiness", FloatType()), ("acousticness", FloatType()),
    ("instrumentalness", FloatType()), ("liveness", FloatType()), ("valence", FloatType()),
    ("tempo", FloatType()),
]

HISTORY_SCHEMA = StructType([StructField(n, t, True) for n, t in HISTORY_COLUMNS])
HISTORY_NAMES = [n for n, _ in HISTORY_COLUMNS]

# Song attributes copied from the catalog into the history (catalog name -> history name).
SONG_ATTRIBUTES = [
    ("artists", "artists"), ("duration_ms", "duration_ms"), ("album_name", "album_name"),
    ("album_release_date", "album_release_date"), ("danceability", "danceability"),
    ("energy", "energy"), ("key", "musical_key"), ("loudness", "loudness"), ("mode", "mode"),
    ("speechiness", "speechiness"), ("acousticness", "acousticness"),
    ("instrumentalness", "instrumentalness"), ("liveness", "liveness"), ("valence", "valence"),
    ("tempo", "tempo"),
]

# A listen event as producers send it.
LISTEN_EVENT_SCHEMA = StructType([
    StructField("id", IntegerType(), True),
    StructField("name", StringType(), True),
    StructField("song", StringType(), True),
    StructField("time", StringType(), True),
])
