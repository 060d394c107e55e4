"""RSVP broker records: decoding, parsing, flattening and quarantine.

A broker record carries the RSVP as UTF-8 JSON bytes in ``value``. The message
schema is declared with every leaf as text, as the stream job reads it: a JSON
number becomes its shortest decimal text (``43.70`` reads as ``'43.7'``).
Batch and streaming jobs share these functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoscore.functions.text import is_json_object, is_json_value, to_double

_S = T.StringType()

TOPIC_TYPE = T.ArrayType(T.StructType([T.StructField("urlkey", _S), T.StructField("topic_name", _S)]))

RSVP_SCHEMA = T.StructType([
    T.StructField("venue", T.StructType([T.StructField(n, _S) for n in ("venue_name", "lon", "lat", "venue_id")])),
    T.StructField("visibility", _S),
    T.StructField("response", _S),
    T.StructField("guests", _S),
    T.StructField("member", T.StructType([T.StructField(n, _S) for n in ("member_id", "photo", "member_name")])),
    T.StructField("rsvp_id", _S),
    T.StructField("mtime", _S),
    T.StructField("event", T.StructType([T.StructField(n, _S)
                                         for n in ("event_name", "event_id", "time", "event_url")])),
    T.StructField("group", T.StructType(
        [T.StructField("group_topics", TOPIC_TYPE)]
        + [T.StructField(n, _S) for n in ("group_city", "group_country", "group_id", "group_name", "group_lon",
                                          "group_urlname", "group_state", "group_lat")])),
])

# Broker envelope as stored: one row per record.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", _S), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The 22 flattened message columns, in order.
FLAT_COLUMNS = ("group_name", "group_country", "group_state", "group_city", "group_lat", "group_lon", "group_id",
                "group_topics", "member_name", "response", "guests", "venue_name", "lon", "lat", "venue_id",
                "visibility", "member_id", "photo", "event_name", "event_id", "time", "event_url")

_SOURCE = {
    **{c: f"group.{c}" for c in ("group_name", "group_country", "group_state", "group_city", "group_lat",
                                 "group_lon", "group_id", "group_topics")},
    **{c: f"member.{c}" for c in ("member_name", "member_id", "photo")},
    **{c: f"venue.{c}" for c in ("venue_name", "lon", "lat", "venue_id")},
    **{c: f"event.{c}" for c in ("event_name", "event_id", "time", "event_url")},
    **{c: c for c in ("response", "guests", "visibility")},
}


def decoded_text(value: Column) -> Column:
    """UTF-8 text of the payload; each invalid byte becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def message_schema(fields: tuple[str, ...] | None = None) -> T.StructType:
    """The declared message schema, narrowed to the flat ``fields`` a job reads.

    ``fields`` are flat column names (see FLAT_COLUMNS) or top-level message
    fields such as ``rsvp_id``. Parsing only these lets the JSON reader skip
    the rest, such as long topic lists.
    """
    if fields is None:
        return RSVP_SCHEMA
    wanted = {_SOURCE.get(f, f) for f in fields}
    top = []
    for field in RSVP_SCHEMA.fields:
        if isinstance(field.dataType, T.StructType):
            sub = [c for c in field.dataType.fields if f"{field.name}.{c.name}" in wanted]
            if sub:
                top.append(T.StructField(field.name, T.StructType(sub)))
        elif field.name in wanted:
            top.append(field)
    return T.StructType(top)


def parse_message(value: Column, schema: T.StructType = RSVP_SCHEMA) -> Column:
    """The RSVP struct; null unless the payload is one JSON object.

    An object that merely mismatches the schema keeps the fields that fit.
    The parser ignores text after the value. So the payload is parsed as the
    first of two list elements: the second one, which holds the payload's
    length, is found in its place only if the payload is one whole value.
    """
    length = F.length(value).cast("string")
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", _S)]))
    listed = F.from_json(F.concat(F.lit("["), decoded_text(value), F.lit(',{"_end":"'), length, F.lit('"}]')), marked,
                         {"allowSingleQuotes": "false"})
    # the one-element list binds the parsed payload, which is then computed once
    alone = F.transform(F.array(listed), lambda x: F.when((F.size(x) == 2) & (F.get(x, F.lit(1))["_end"] == length), F.get(x, F.lit(0))))
    return F.get(alone, F.lit(0))


def with_message(records: DataFrame, schema: T.StructType = RSVP_SCHEMA) -> DataFrame:
    """Add the parsed message as ``_msg``, parsed once per record.

    The parse sits in a generator, and predicates on a generator's output are
    not pushed beneath it, so a later filter on a message field does not make
    Spark parse the JSON a second time below the projection (or before the
    scan is spread over the cluster).
    """
    parsed = F.array(F.struct(parse_message(F.col("value"), schema).alias("_msg")))
    return records.select("*", F.inline(parsed))


def flatten(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
            extra: tuple[str, ...] = (), columns: tuple[str, ...] = FLAT_COLUMNS) -> DataFrame:
    """Broker records to flat RSVP rows: ``keep`` columns, broker_time, ``columns`` and ``extra``.

    ``columns`` are any of the 22 flat fields (all by default); ``extra`` may
    name further message fields kept as text, such as ``rsvp_id`` or
    ``mtime``. Only the named fields are parsed.
    """
    m = with_message(records, message_schema(tuple(columns) + tuple(extra)))
    cols = [F.col(c) for c in keep] + [F.col("timestamp").alias("broker_time")]
    cols += [F.col(f"_msg.{_SOURCE[c]}").alias(c) for c in columns]
    cols += [F.col(f"_msg.{e}").alias(e) for e in extra]
    return m.select(*cols)


def city_rows(flat: DataFrame, city: str = "Toronto") -> DataFrame:
    """Rows whose group_city equals ``city`` exactly (case and spaces matter; null is dropped)."""
    return flat.where(F.col("group_city") == F.lit(city))


def with_group_position(flat: DataFrame) -> DataFrame:
    """Replace text coordinates by doubles (null when not a number)."""
    return (flat.withColumn("group_lat", to_double(F.col("group_lat")))
            .withColumn("group_lon", to_double(F.col("group_lon"))))


def quarantine_reason(value: Column) -> Column:
    """First reason a payload cannot become an RSVP row, or null when it can.

    Tested in order: empty, not_utf8, not_json, not_object, no_group.
    """
    raw = value.cast("string")
    text = F.make_valid_utf8(raw)
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
            .when(~F.is_valid_utf8(raw), F.lit("not_utf8"))
            .when(~is_json_value(text), F.lit("not_json"))
            .when(~text.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
            .when(F.get_json_object(text, "$.group").isNull(), F.lit("no_group")))


def publishable(value: Column) -> Column:
    """True when the payload is strict UTF-8 holding one JSON object."""
    raw = value.cast("string")
    return value.isNotNull() & F.is_valid_utf8(raw) & is_json_object(raw)
