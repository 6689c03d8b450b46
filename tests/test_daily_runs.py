"""Jobs that keep results current: daily marts, the event archive and the quality backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.jobs import quality, warehouse
from keelson.operators.funnel import session_funnel
from keelson.plans.daily_marts import DailyMarts
from keelson.plans.quality import expectation_checks, read_history, run_suite, scored_results
from keelson.sources.messages import decode_messages
from keelson.streaming.archive import EventArchive


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_marts_continue_and_take_a_batch_twice(spark, small, out_dir):
    events, orders = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("web_events", "shop_orders"))
    daily = DailyMarts(spark, out_dir)
    daily.catch_up(events.where("event_id <= 700"), orders.where("order_id <= 100"))
    daily = DailyMarts(spark, out_dir)
    daily.catch_up(events, orders, batches=3)
    whole = rows(warehouse.incremental_daily_marts_job(spark, small, batches=1))
    assert rows(daily.read()) == whole
    daily.apply(events.where("event_id < 500"), orders.where("order_id < 200"))
    assert rows(daily.read()) == whole


def test_daily_marts_of_empty_tables(spark, small, out_dir):
    daily = DailyMarts(spark, out_dir)
    daily.catch_up(*(spark.read.parquet(f"{small}/{t}.parquet").where("false") for t in ("web_events", "shop_orders")))
    assert daily.read().count() == 0


def test_archive_keeps_the_first_delivery_across_batches(spark, out_dir):
    # Made up for the test: one event delivered three times, once changed, and two events without an id.
    def payload(event_id, day, user):
        name = f'"event_id":"{event_id}",' if event_id else ""
        return f'{{{name}"event_type":"page_view","event_ts":{day * 86400},"user_id":"{user}"}}'
    batches = [[(1, payload("a", 1, "first")), (2, payload("a", 1, "again")), (3, payload(None, 1, "x")), (4, "broken")],
               [(5, payload("a", 9, "changed")), (6, payload(None, 1, "x")), (7, payload("b", 2, "y"))]]
    archive = EventArchive(spark, f"{out_dir}/archive")
    schema = "msg_offset BIGINT, arrived_at TIMESTAMP, payload STRING"
    for i, batch in enumerate(batches):
        data = [(n, dt.datetime(2026, 3, 1, 0, n), text) for n, text in batch]
        spark.createDataFrame(data, schema).write.parquet(f"{out_dir}/in/part-{i}")
        for _ in range(2):
            archive.take_available(spark.readStream.schema(schema).parquet(f"{out_dir}/in/part-*"))
    assert sorted((r.msg_offset, r.user_id) for r in archive.read().collect()) == [(1, "first"), (3, "x"), (6, "x"), (7, "y")]
    assert [r.msg_offset for r in spark.read.parquet(f"{out_dir}/archive/quarantine").collect()] == [4]


def test_later_batches_do_not_read_the_archive(spark, small, out_dir, monkeypatch):
    messages = spark.read.parquet(f"{small}/event_messages.parquet")
    archive = EventArchive(spark, f"{out_dir}/archive")

    def refuse(self):
        raise AssertionError("the archive was read")
    with monkeypatch.context() as patched:
        patched.setattr(EventArchive, "_stored", refuse)
        for part in (0, 1):
            messages.where(F.col("msg_offset") % 2 == part).write.parquet(f"{out_dir}/in/part-{part}")
            archive.take_available(spark.readStream.schema(messages.schema).parquet(f"{out_dir}/in/part-*"))
    ids = archive.read().where("event_id IS NOT NULL").select("event_id")
    assert ids.count() == ids.distinct().count() == decode_messages(messages)[0].select("event_id").where("event_id IS NOT NULL").distinct().count()


def test_backfill_equals_one_run_per_day(spark, small, out_dir):
    summary = {r["run_date"]: r for r in quality.quality_backfill_job(spark, small, history_dir=f"{out_dir}/h").collect()}
    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    day = F.col("order_ts").cast("date")
    week = orders.where(day <= F.lit("2026-03-07").cast("date"))
    drift = {"type": "drift_check", "column": "amount", "baseline_table": week, "severity": "warning"}
    checks = expectation_checks({"table": "shop_orders", "checks": [*quality.RAW_ORDER_CHECKS, drift]})
    days = sorted(r[0] for r in orders.select(day).distinct().collect() if r[0] > dt.date(2026, 3, 7))
    assert sorted(summary) == days
    for date in (days[0], days[-1]):
        now = (date + dt.timedelta(days=1)).isoformat()
        alone = scored_results(run_suite(orders.where(day == F.lit(date)), "shop_orders", checks, now)).collect()
        got = summary[date]
        assert (got["total_checks"], got["passed_checks"]) == (5, sum(r["passed"] for r in alone))
        assert got["table_score"] == pytest.approx(alone[0]["table_score"], abs=1e-4)
    stored = read_history(spark, f"{out_dir}/h")
    assert stored.count() == 5 * len(days) and stored.select("run_id").distinct().count() == len(days)


@pytest.mark.parametrize("steps, counts", [
    ("vcp", (1, 1, 1)), ("cvp", (1, 0, 0)), ("pvc", (1, 1, 0)), ("cvpcp", (1, 1, 1)), ("cp", (0, 0, 0)), ("vpc", (1, 1, 0))])
def test_funnel_steps_count_in_order(spark, steps, counts):
    kinds = {"v": "page_view", "c": "add_to_cart", "p": "purchase"}
    events = spark.createDataFrame([("s", kinds[k], dt.datetime(2026, 3, 2, 1, i)) for i, k in enumerate(steps)],
                                   "session_id STRING, event_type STRING, event_time TIMESTAMP")
    assert tuple(session_funnel(events).first())[1:] == (1, *counts)
