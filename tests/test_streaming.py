"""Structured Streaming jobs: final state, late data, restart and idempotent writes.

The broker messages here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F
from keelson.operators.windows import with_window, window_metrics
from keelson.session import new_run_dir
from keelson.sources.messages import decode_messages
from keelson.streaming.store import BatchKeyedTable

T0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC
SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_key STRING, payload STRING, arrived_at TIMESTAMP"


def message(offset, event_ts, event_type, arrived, payload=None):
    body = payload if payload is not None else json.dumps(
        {"event_id": f"e{offset}", "user_id": "u1", "session_id": "s1", "event_type": event_type,
         "event_ts": event_ts})
    return (offset, 0, "s1", body, dt.datetime.fromtimestamp(arrived, dt.timezone.utc).replace(tzinfo=None))


def on_time_messages():
    rows, offset = [], 0
    for minute in range(120):
        for k, kind in enumerate(("page_view", "page_view", "purchase", "session_start")[: 1 + minute % 4]):
            ts = T0 + minute * 60 + k
            rows.append(message(offset, ts, kind, ts + 2))
            offset += 1
    rows.append(message(offset, None, "page_view", T0 + 7300, payload="not json {"))
    return rows


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_changes_nothing(spark):
    table = BatchKeyedTable(new_run_dir(spark, "store-test"), ["k"], keep="last")
    first = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double")
    table.write_batch(first, 0)
    table.write_batch(spark.createDataFrame([(1, 11.0)], "k int, v double"), 1)
    table.write_batch(spark.createDataFrame([(1, 11.0)], "k int, v double"), 1)
    assert as_set(table.read(spark)) == [(1, 11.0), (2, 20.0)]


def test_decoding_ignores_the_session_time_zone(spark, odd):
    messages = spark.read.parquet(f"{odd}/event_messages.parquet")

    def micros():
        events, _ = decode_messages(messages)
        return sorted(tuple(r) for r in events.select("msg_offset", F.unix_micros("event_time")).collect())

    in_utc = micros()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = micros()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere


def test_compaction_keeps_the_resolved_table(spark):
    for keep in ("last", "first"):
        table = BatchKeyedTable(new_run_dir(spark, "store-test"), ["k"], keep=keep)
        table.write_batch(spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double"), 0)
        table.write_batch(spark.createDataFrame([(1, 11.0)], "k int, v double"), 1)
        before = as_set(table.read(spark))
        assert table.compact(spark) == 1
        assert as_set(table.read(spark)) == before
        table.write_batch(spark.createDataFrame([(2, 22.0), (3, 30.0)], "k int, v double"), 2)
        expected = {"last": [(1, 11.0), (2, 22.0), (3, 30.0)], "first": [(1, 10.0), (2, 20.0), (3, 30.0)]}
        assert as_set(table.read(spark)) == expected[keep]
        assert as_set(table.batches_before(spark, 2).select("k", "v")) == sorted(
            [(1, 10.0 if keep == "first" else 11.0), (2, 20.0)])


def test_reading_the_last_hours_opens_only_their_days(spark, out_dir, capsys):
    table = BatchKeyedTable(out_dir, ["window_start", "metric"], time="window_start")
    for batch in range(3):
        rows = [(float(T0 + day * 86_400 + 60 * batch), "m", float(batch)) for day in range(5)]
        table.write_batch(spark.createDataFrame(rows, "window_start double, metric string, value double"), batch)
        if batch == 1:
            table.compact(spark)
    since = T0 + 4 * 86_400 + 60
    recent = table.read(spark, since=since)
    assert as_set(recent) == [(float(since), "m", 1.0), (float(since + 60), "m", 2.0)]
    assert len(as_set(table.read(spark))) == 15
    recent.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert scans and all("day#" in line and f">= {int(since // 86_400)}" in line for line in scans)
