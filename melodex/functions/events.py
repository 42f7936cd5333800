"""Listen messages: decoding JSON payloads, deriving date and hour, formatting times.

Payloads are parsed once into Spark's VARIANT type. A field is kept only
when its JSON type is the expected one: ``id`` must be a JSON integer within
int range and ``name``, ``song`` and ``time`` JSON strings; anything else
(missing, null, a number where text is expected, ``"123"`` for the id)
reads as null. Invalid JSON, or JSON that is not an object, makes every
field null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value: Column | str) -> Column:
    """The UTF-8 JSON payload as a VARIANT, or null when it does not parse.

    The parser ignores what follows a complete value. So the payload is
    parsed as the first of exactly two elements of an array; the second is a
    hash of the payload, which no payload can hold itself.
    """
    text = _col(value).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    whole = F.transform(F.array(wrapped), lambda w: F.when(
        (F.try_variant_get(w, "$[1]", "long") == F.xxhash64(text)) & F.try_variant_get(w, "$[2]", "variant").isNull(),
        F.try_variant_get(w, "$[0]", "variant")))
    return whole[0]


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the session read JSON objects that hold a name twice, as the JSON standard allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(payload: Column, value: Column | str) -> Column:
    """True when the payload parsed and its text opens with ``{``, i.e. is a JSON object."""
    text = _col(value).cast("string")
    return F.coalesce(payload.isNotNull() & text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def _json_type(payload: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(payload, f"$.{field}", "variant"))


def string_field(payload: Column, field: str) -> Column:
    """A JSON string field, or null."""
    return F.when(_json_type(payload, field) == F.lit("STRING"),
                  F.try_variant_get(payload, f"$.{field}", "string"))


def int_field(payload: Column, field: str) -> Column:
    """A JSON integer field within int range, or null."""
    return F.when(_json_type(payload, field) == F.lit("BIGINT"),
                  F.try_variant_get(payload, f"$.{field}", "int"))


def date_of(time: Column | str) -> Column:
    """The text before the first space; null when there is no space."""
    t = _col(time)
    pos = F.instr(t, " ")
    return F.when(pos > 0, F.substring(t, F.lit(1), pos - 1))


def calendar_date(text: Column | str) -> Column:
    """The real calendar day that ``yyyy-MM-dd`` text names; null for any other text."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


def event_instant(time: Column | str, arrived_at: Column | str) -> Column:
    """When an event happened, from its ``yyyy-MM-dd HH:mm`` text and the arrival of its message; null for other text.

    Hours 00 and 13 to 23 are taken as written. Hours 01 to 12 come from a
    12-hour clock without AM or PM and name two instants of the day: it is
    the later one, unless that lies over a minute after the arrival.
    Independent of the session time zone.
    """
    t = _col(time)
    day = F.when(t.rlike(r"^[^ ]+ ([01][0-9]|2[0-3]):[0-5][0-9]\z"), calendar_date(F.substring(t, 1, 10)))
    hour, minute = F.substring(t, 12, 2).try_cast("int"), F.substring(t, 15, 2).try_cast("int")
    midnight = F.unix_date(day).cast("long") * 86400

    def at(hour: Column) -> Column:
        return F.timestamp_seconds(midnight + hour * 3600 + minute * 60)

    evening = at(hour % 12 + 12)
    return (F.when(~hour.between(1, 12), at(hour))
            .when(F.unix_micros(evening) <= F.unix_micros(_col(arrived_at)) + 60_000_000, evening)
            .otherwise(at(hour % 12)))


def hour_of(time: Column | str) -> Column:
    """The two characters after the first space as an integer, if both are digits.

    The clock is taken as written: ``10:05`` gives 10 and ``22:05`` gives 22.
    """
    t = _col(time)
    pos = F.instr(t, " ")
    two = F.substring(t, pos + 1, F.lit(2))
    return F.when((pos > 0) & two.rlike("^[0-9]{2}$"), two.cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as a timestamp without time zone, read on a UTC clock.

    Independent of the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def minute_text(ts: Column | str, clock: int = 24, utc: bool = True) -> Column:
    """Format to the minute, ``yyyy-MM-dd HH:mm``; seconds are dropped.

    With ``clock=12`` the hour is written 12, 01 to 11 without AM or PM, so
    22:05 reads 10:05 and 00:05 reads 12:05, as the event producers write it.
    ``utc`` reads instants on a UTC clock; set it to False for timestamps
    without time zone.
    """
    if clock not in (12, 24):
        raise ValueError("clock must be 12 or 24")
    wall = utc_wall_clock(ts) if utc else _col(ts)
    return F.date_format(wall, "yyyy-MM-dd HH:mm" if clock == 24 else "yyyy-MM-dd hh:mm")


def encode_listen(*fields: str) -> Column:
    """A JSON object of the given fields, in order, as UTF-8 bytes; null fields are left out."""
    return F.to_json(F.struct(*[F.col(f) for f in fields])).cast("binary")
