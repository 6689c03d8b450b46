"""Jobs without reference SQL, checked against brute force, round trips or bounds."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.jobs import quality as Q
from keelson.jobs import stream as S
from keelson.jobs import warehouse as W
from keelson.operators.windows import with_window
from keelson.session import new_run_dir
from keelson.sources.messages import decode_messages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_dau_within_five_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = {r.date: r.dau for r in W.daily_active_users_job(spark, root).collect()}
    approx = {r.date: r.approx_dau for r in W.approx_daily_active_users_job(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_round_trip(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    encoded = W.encode_events_job(spark, root)
    events = spark.read.parquet(f"{root}/web_events.parquet")
    assert encoded.count() == events.count()
    sample = {r.value for r in encoded.limit(200).collect()}
    for value in sample:
        assert set(json.loads(value)) == {"event_id", "user_id", "session_id", "event_type", "event_ts"}
    back = encoded.select(F.col("key").alias("msg_key"), F.col("value").alias("payload"),
                          F.monotonically_increasing_id().alias("msg_offset"))
    decoded, rejected = decode_messages(back)
    expected = events.select(F.col("event_id").cast("string"), F.col("user_id").cast("string"), "session_id",
                             "event_type", F.to_utc_timestamp(F.col("event_ts").cast("timestamp"), "UTC"))
    got = decoded.select("event_id", "user_id", "session_id", "event_type", "event_time")
    assert rejected.where(F.col("reason") != "missing_field").count() == 0
    assert got.exceptAll(expected).count() == 0
    assert expected.where(F.col("event_type").isNotNull()).exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dim_users_against_pandas(spark, data_root, folder, out_dir):
    root = f"{data_root}/{folder}"
    got = W.dim_users_job(spark, root, out_dir=out_dir).toPandas().set_index("user_id")
    users = pd.read_parquet(f"{root}/app_users.parquet")
    events = pd.read_parquet(f"{root}/web_events.parquet").drop_duplicates("event_id")
    orders = pd.read_parquet(f"{root}/shop_orders.parquet").drop_duplicates("order_id")
    assert sorted(got.index) == sorted(users.user_id.unique())
    ev = events.groupby("user_id").agg(n=("event_id", "size"), first=("event_ts", "min"), last=("event_ts", "max"))
    done = orders[orders.status.str.strip(" ").str.lower() == "completed"]
    od = done.groupby("user_id").agg(n=("order_id", "size"), rev=("amount", lambda s: sum(x for x in s if x is not None)))
    for uid, row in got.iterrows():
        candidates = users[users.user_id == uid]
        norm = {(c.strip(" ").lower() if isinstance(c, str) else None, p.strip(" ").lower())
                for c, p in zip(candidates.country, candidates.plan)}
        assert (row.country if isinstance(row.country, str) else None, row.plan) in norm
        assert row.n_events == (ev.n.get(uid, 0) if uid in ev.index else 0)
        assert row.n_completed_orders == (od.n.get(uid, 0) if uid in od.index else 0)
        assert float(row.lifetime_revenue) == pytest.approx(float(od.rev.get(uid, 0)) if uid in od.index else 0.0)
        if uid in ev.index:
            assert row.first_event_ts == ev["first"][uid] and row.last_event_ts == ev["last"][uid]
        else:
            assert pd.isna(row.first_event_ts)


def test_stream_metrics_equal_batch_outside_late_windows(spark, sf001):
    stream_rows = {(r.window_start, r.metric): r.value for r in S.stream_metrics_job(spark, sf001).collect()}
    batch_rows = {(r.window_start, r.metric): r.value for r in S.window_metrics_job(spark, sf001).collect()}
    late_windows = {r.window_start for r in S.stream_late_data_job(spark, sf001).collect()}
    assert late_windows
    for key, value in batch_rows.items():
        if key[0] in late_windows:
            continue
        assert stream_rows.get(key) == value, key
    assert set(stream_rows) <= set(batch_rows)


def test_stream_late_data_matches_brute_force(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/event_messages.parquet")
    events, _ = decode_messages(messages, keep=("msg_offset", "arrived_at"))
    pdf = (with_window(events).withColumn("window_start", F.unix_seconds("window_ts").cast("double"))
           .select("msg_offset", "arrived_at", "window_start").toPandas()
           .sort_values(["arrived_at", "msg_offset"]))
    newest, late = None, []
    for offset, ws in zip(pdf.msg_offset, pdf.window_start):
        if newest is not None and ws < newest - 1800:
            late.append(offset)
        newest = ws if newest is None else max(newest, ws)
    got = sorted(r.msg_offset for r in S.stream_late_data_job(spark, sf001).collect())
    assert got == sorted(late)


def test_quality_run_appends_and_reruns_the_same(spark, sf001):
    history = new_run_dir(spark, "history-test")
    stored = Q.quality_run_job(spark, sf001, history_dir=history)
    rows = stored.collect()
    assert len(rows) == 12 and {r.run_id for r in rows} == {Q.RUN_ID}
    scores = {r.table_name: r.table_score for r in rows}
    assert scores["orders_clean"] == 100.0 and scores["orders_drifted"] < 100.0
    again = Q.quality_run_job(spark, sf001, history_dir=history).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert spark.read.parquet(history).count() == 12
    import os
    assert os.listdir(history.replace("file:", "")) and any(
        p.startswith("run_date=2026-04-01") for p in os.listdir(history.replace("file:", "")))


def test_expectation_suite_values(spark, sf001):
    rows = {r.ordinal: r for r in Q.expectation_suite_job(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/orders_drifted.parquet")
    n = len(pdf)
    null_frac = pdf.amount.isna().sum() / n
    assert rows[2].score == pytest.approx(1 - null_frac)
    vals = pdf.amount.dropna()
    assert rows[3].score == pytest.approx(((vals >= 0) & (vals <= 10000)).sum() / len(vals))
    q = pdf.quantity.dropna()
    assert rows[4].score == pytest.approx(((q >= 1) & (q <= 10)).sum() / len(q))
    assert [rows[i].severity for i in range(1, 7)] == ["critical", "warning", "warning", "info", "warning", "warning"]
    assert rows[1].column_name == "" and rows[5].column_name == "created_at"


def test_freshness_check_age(spark, sf001):
    got = {r.table_name: r for r in Q.freshness_check_job(spark, sf001).collect()}
    for table in ("orders_clean", "orders_drifted"):
        newest = pd.read_parquet(f"{sf001}/{table}.parquet").created_at.max()
        age = (pd.Timestamp("2026-03-31 12:00:00", tz="UTC") - newest).total_seconds() / 3600
        assert got[table].age_hours == pytest.approx(age)
        assert got[table].passed == (age <= 48)


def test_custom_check_is_scored(spark, sf001):
    rows = Q.custom_check_job(spark, sf001).collect()
    custom = [r for r in rows if r.check_name == "allowed_values_check"]
    assert len(custom) == 2 and all(r.severity == "info" for r in custom)
    assert len({(r.table_name, r.table_score) for r in rows}) == 2
