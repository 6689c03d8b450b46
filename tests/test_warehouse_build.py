"""Gated warehouse build and all-or-nothing raw load, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.operators import datatests, marts
from keelson.plans.warehouse import warehouse_build
from keelson.session import new_run_dir
from keelson.sources.loads import RAW_SCHEMAS, full_refresh_load
from keelson.sources.versions import VersionedTables

D = dt.date(2026, 3, 1)
T = dt.datetime(2026, 3, 2, 10, 0)


def tables(spark, plan="pro", amount="10.00"):
    users = spark.createDataFrame([(1, D, "US", " Free"), (2, D, "de", plan)], RAW_SCHEMAS["app_users"])
    events = spark.createDataFrame([(10, 1, "page_view", T, "s1"), (11, 2, " Click", T, "s2")],
                                   RAW_SCHEMAS["web_events"])
    orders = spark.createDataFrame([(100, 1, Decimal(amount), T, "completed"), (101, 2, Decimal("5.50"), T, "placed")],
                                   RAW_SCHEMAS["shop_orders"])
    return {"app_users": users, "web_events": events, "shop_orders": orders}


def report(df):
    return {r.model: (r.status, r.n_rows, r.failed_tests) for r in df.collect()}


def test_clean_build_builds_everything_and_reruns_the_same(spark):
    out = new_run_dir(spark, "wh-test")
    first = report(warehouse_build(spark, tables(spark), out))
    assert all(v[0] == "built" for v in first.values()), first
    assert first["load"][1] == 6 and first["dim_users"][1] == 2 and first["daily_active_users"][1] == 1
    dim = spark.read.parquet(f"{out}/marts/dim_users").orderBy("user_id").collect()
    assert dim[0].plan == "free" and dim[0].lifetime_revenue == Decimal("10.00") and dim[1].n_completed_orders == 0
    assert report(warehouse_build(spark, tables(spark), out)) == first


def test_failing_test_fails_its_model_and_skips_dependents(spark):
    out = new_run_dir(spark, "wh-test")
    warehouse_build(spark, tables(spark), out)
    before = spark.read.parquet(f"{out}/marts/dim_users").count()
    got = report(warehouse_build(spark, tables(spark, plan="trial"), out))
    assert got["stg_users"] == ("failed", 2, 1)
    assert got["dim_users"] == ("skipped", None, 0)
    assert got["daily_active_users"][0] == "built" and got["revenue_by_day"][0] == "built"
    assert spark.read.parquet(f"{out}/marts/dim_users").count() == before


def test_negative_revenue_fails_the_mart_and_keeps_the_old_one(spark):
    out = new_run_dir(spark, "wh-test")
    warehouse_build(spark, tables(spark), out)
    got = report(warehouse_build(spark, tables(spark, amount="-50.00"), out))
    assert got["revenue_by_day"] == ("failed", 1, 1)
    kept = spark.read.parquet(f"{out}/marts/revenue_by_day").first()
    assert kept.revenue == Decimal("10.00")


def test_load_violation_skips_everything(spark):
    t = tables(spark)
    t["web_events"] = t["web_events"].unionByName(t["web_events"].limit(1))
    got = report(warehouse_build(spark, t, new_run_dir(spark, "wh-test")))
    assert got["load"] == ("failed", 7, 1)
    assert all(v == ("skipped", None, 0) for k, v in got.items() if k != "load")


def test_raw_load_is_all_or_nothing(spark):
    out = new_run_dir(spark, "load-test")
    ok = full_refresh_load(spark, tables(spark), out).collect()
    assert all(r.loaded for r in ok) and {r.n_rows for r in ok} == {2}
    assert VersionedTables(spark, out).read("web_events").count() == 2
    bad = tables(spark)
    bad["app_users"] = bad["app_users"].withColumn("country", F.lit(None).cast("string"))
    bad["shop_orders"] = bad["shop_orders"].where("order_id = 100")
    rows = {r.table_name: r for r in full_refresh_load(spark, bad, out).collect()}
    assert not any(r.loaded for r in rows.values()) and rows["app_users"].null_rows == 2
    assert VersionedTables(spark, out).read("shop_orders").count() == 2


def test_empty_day_snapshot_gives_zeros(spark):
    t = tables(spark)
    row = marts.day_snapshot(t["app_users"], t["web_events"], t["shop_orders"], "2027-01-01").first()
    assert (row.dau, row.revenue, row.n_orders, row.n_users, row.n_events) == (0, Decimal("0.00"), 0, 2, 2)


def test_expected_value_tests_report_missing_days(spark):
    t = tables(spark)
    dau = marts.daily_active_users(t["web_events"])
    got = datatests.assert_dau(spark, dau, [("2026-03-02", 2), ("2026-03-05", 1)]).collect()
    assert [(r.date.isoformat(), r.actual_dau) for r in got] == [("2026-03-05", None)]
    rev = marts.revenue_by_day(t["shop_orders"])
    assert datatests.assert_revenue(spark, rev, [("2026-03-02", "10.005", 1)]).count() == 0
    assert datatests.assert_revenue(spark, rev, [("2026-03-02", "10.02", 1)]).count() == 1


@pytest.mark.parametrize("hot", [None, [1]])
def test_events_before_signup_with_and_without_hot_keys(spark, hot):
    users = spark.createDataFrame([(1, dt.date(2026, 3, 5), "us", "pro")], RAW_SCHEMAS["app_users"])
    events = spark.createDataFrame([(1, 1, "click", T, "s"), (1, 1, "click", T, "s"), (2, 1, "click",
                                   dt.datetime(2026, 3, 5, 0, 0), "s"), (3, 9, "click", T, "s"),
                                   (4, None, "click", T, "s")], RAW_SCHEMAS["web_events"])
    found = datatests.events_before_signup(users, events, hot=hot)
    got = sorted(r.event_id for r in found.collect())
    assert got == [1, 3, 4]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [event_id") < plan.index("Join"), "only failing events are reduced to distinct ones"
