"""Broker messages to typed events and back.

``decode_messages`` never fails on a bad message: every message is classified
exactly once as accepted (a typed event) or rejected (with a reason), with
Spark's JSON reader and column expressions only, so it runs unchanged on a
batch table or a stream.

Accepted: the payload is a JSON object whose ``event_type`` is a JSON string
and whose ``event_ts`` is a JSON number of epoch seconds, or a JSON string
holding an ISO-8601 date-time (date, 'T', time, optional fraction) with 'Z', a
+hh:mm / -hh:mm offset, or no zone meaning UTC. Rejected reasons, in order:
``not_json`` (NULL, unparsable or not an object), ``missing_field``
(``event_type`` or ``event_ts`` absent or null, or ``event_type`` not a
string) and ``bad_timestamp`` (anything else, such as numbers written as text).

``event_ts`` and ``event_type`` are read as VARIANT, which keeps the JSON kind
of the value (number, string, null) that a string or double field would erase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.timefmt import epoch_seconds_decimal, ntz_epoch_micros

PAYLOAD_FIELDS = "event_id: STRING, user_id: STRING, session_id: STRING, event_type: VARIANT, event_ts: VARIANT"
ISO_DATETIME = r"^\s*((\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(\.\d+)?)?)(Z|[+-]\d{2}:\d{2})?\s*$"
NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
EVENT_COLUMNS = ("event_id", "user_id", "session_id", "event_type", "event_time")


def _kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(list(NUMERIC_KINDS)) | kind.startswith("DECIMAL")


def _number_micros(v: Column) -> Column:
    """Epoch seconds (any JSON number) to microseconds, rounded half-even."""
    seconds = F.try_variant_get(v, "$", "decimal(38,9)")
    return F.bround(seconds * F.lit(1_000_000), 0).try_cast("long")


def _iso_micros(v: Column) -> Column:
    """Epoch microseconds of ISO-8601 text; without a zone the text is read as
    UTC (an explicit 'Z' is added), whatever the session time zone."""
    text = F.try_variant_get(v, "$", "string")
    local = F.regexp_extract(text, ISO_DATETIME, 1)
    zone = F.regexp_extract(text, ISO_DATETIME, 5)
    explicit = F.concat(local, F.when(zone == "", F.lit("Z")).otherwise(zone))
    ts = F.when(text.rlike(ISO_DATETIME), explicit).try_cast("timestamp")
    return F.unix_micros(ts)


def classify_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Messages plus ``_reason`` (NULL when accepted) and the decoded event columns.

    The payload is parsed once, as the only element of a list: text after the
    object, or a second object, then breaks the list or lengthens it, and the
    message is rejected. The decoded columns are produced by a
    generator over a one-element array, which keeps Catalyst from pushing a
    later accepted/rejected filter below the parse and parsing again.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")), f"array<struct<{PAYLOAD_FIELDS}>>",
                         {"allowSingleQuotes": "false"})
    parsed = messages.select("*", listed.alias("_list")).select(
        *messages.columns, F.when(F.size("_list") == 1, F.get("_list", F.lit(0))).alias("_j"))
    kinds = parsed.select(
        "*", (F.col("_j").isNotNull() & F.json_object_keys(F.col(payload)).isNotNull()).alias("_is_object"),
        _kind(F.col("_j.event_type")).alias("_et_kind"), _kind(F.col("_j.event_ts")).alias("_ts_kind"))
    ts, ts_kind, et_kind = F.col("_j.event_ts"), F.col("_ts_kind"), F.col("_et_kind")
    timed = kinds.select("*", F.when(_is_number(ts_kind), _number_micros(ts))
                         .when(ts_kind == "STRING", _iso_micros(ts)).alias("_micros"))
    micros = F.col("_micros")
    reason = (F.when(~F.col("_is_object"), F.lit("not_json"))
              .when(et_kind.isNull() | (et_kind != "STRING") | ts_kind.isNull() | (ts_kind == "VOID"),
                    F.lit("missing_field"))
              .when(micros.isNull(), F.lit("bad_timestamp")))
    decoded = F.struct(
        reason.alias("_reason"),
        F.col("_j.event_id").alias("event_id"),
        F.col("_j.user_id").alias("user_id"),
        F.col("_j.session_id").alias("session_id"),
        F.try_variant_get(F.col("_j.event_type"), "$", "string").alias("event_type"),
        F.timestamp_micros(micros).alias("event_time"),
    )
    return timed.select(*messages.columns, F.inline(F.array(decoded)))


def spread_for_parsing(messages: DataFrame) -> DataFrame:
    """Spread a batch source over all cores before CPU-heavy JSON parsing when
    it arrives in fewer splits than the cluster has cores (a single large file,
    say). Sources with enough splits, and streams, are returned unchanged, so
    no shuffle is added where the scan is already parallel."""
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() >= cores:
        return messages
    return messages.repartition(cores)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",),
                    payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Split messages into ``(events, rejected)``.

    ``events``: ``keep`` columns plus event_id, user_id, session_id, event_type
    (exactly as sent) and event_time (instant, microseconds); every accepted
    delivery stays a separate row. ``rejected``: ``keep`` columns, the payload
    unchanged and a ``reason``. Both are lazy views of one classification.
    """
    classified = classify_messages(messages, payload)
    events = classified.where(F.col("_reason").isNull()).select(*keep, *EVENT_COLUMNS)
    rejected = classified.where(F.col("_reason").isNotNull()).select(
        *keep, F.col(payload).alias("payload"), F.col("_reason").alias("reason"))
    return events, rejected


def encode_events(events: DataFrame) -> DataFrame:
    """Web events as keyed JSON messages ``(key, value)``.

    key is the session id as stored; value is a JSON object with event_id and
    user_id as decimal strings (user_id null when NULL), session_id, event_type
    as stored and event_ts as epoch seconds (UTC reading of the wall-clock
    time) to the microsecond. Null fields are written as JSON null.
    """
    body = F.struct(
        F.col("event_id").cast("string").alias("event_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("session_id").alias("session_id"),
        F.col("event_type").alias("event_type"),
        epoch_seconds_decimal(ntz_epoch_micros("event_ts")).alias("event_ts"),
    )
    return events.select(F.col("session_id").alias("key"),
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def encode_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows of any table as keyed JSON messages ``(key, value)``.

    ``key`` names the column that all versions of a row share; its text is the
    key of the message. ``value`` is a JSON object with every column: numbers
    as numbers, dates as ``2026-03-01``, times as epoch seconds (wall-clock
    times read as UTC) to the microsecond, and NULL as null.
    """
    def plain(field: T.StructField):
        if isinstance(field.dataType, T.TimestampNTZType):
            return epoch_seconds_decimal(ntz_epoch_micros(field.name)).alias(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return epoch_seconds_decimal(F.unix_micros(field.name)).alias(field.name)
        return F.col(field.name)
    body = F.to_json(F.struct(*[plain(f) for f in rows.schema.fields]), {"ignoreNullFields": "false"})
    return rows.select(F.col(key).cast("string").alias("key"), body.alias("value"))


def decode_rows(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """The table of ``schema`` that ``encode_rows`` made ``messages`` from."""
    times = (T.TimestampType, T.TimestampNTZType)
    sent = T.StructType([T.StructField(f.name, T.DecimalType(24, 6) if isinstance(f.dataType, times) else f.dataType) for f in schema.fields])
    row = messages.select(F.from_json("value", sent).alias("row")).select("row.*")

    def typed(field: T.StructField):
        micros = (F.col(field.name) * 1_000_000).cast("long")
        if isinstance(field.dataType, T.TimestampNTZType):
            return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")).alias(field.name)
        return F.timestamp_micros(micros).alias(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
    return row.select(*[typed(f) for f in schema.fields])
