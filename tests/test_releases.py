"""Tables that are replaced together, models that run at the same time, and releases of the warehouse."""

import threading

import pytest
from pyspark.sql import functions as F

from keelson.operators import staging
from keelson.plans.models import Model, ModelTest, build_models
from keelson.plans.releases import WarehouseReleases
from keelson.sources import loads
from keelson.sources.versions import VersionedTables
from tests.test_warehouse_build import tables


def test_readers_see_whole_versions_only(spark, out_dir, monkeypatch):
    loads.full_refresh_load(spark, tables(spark), out_dir)
    stored = VersionedTables(spark, out_dir)
    twice = {name: df.union(df.selectExpr(f"{df.columns[0]} + 1000", *df.columns[1:])) for name, df in tables(spark).items()}

    def stop_at_orders(df, ddl):
        if "order_id" in ddl and calls.append(1) is None and len(calls) > 1:
            raise RuntimeError("stopped for the test")
        return original(df, ddl)
    original, calls = loads.typed, []
    with monkeypatch.context() as patched:
        patched.setattr(loads, "typed", stop_at_orders)
        with pytest.raises(RuntimeError):
            loads.full_refresh_load(spark, twice, out_dir)
    assert [stored.read(name).count() for name in twice] == [2, 2, 2] and stored.published() == [1]
    assert all(r["loaded"] for r in loads.full_refresh_load(spark, twice, out_dir).collect())
    assert [stored.read(name).count() for name in twice] == [4, 4, 4]
    assert stored.read("app_users", version=1).count() == 2
    with pytest.raises(FileNotFoundError):
        stored.read("app_users", version=9)


def test_counts_taken_while_writing_equal_the_profile(spark, out_dir):
    events = tables(spark)["web_events"]
    for name, df in (("dirty", events.union(events).union(events.selectExpr("event_id", "null", "event_type", "event_ts", "null"))),
                     ("empty", events.where("false")), ("nothing", spark.createDataFrame([], events.schema))):
        found = loads.write_profiled(df, name, f"{out_dir}/{name}")
        assert found == loads.constraint_profile(df, name).first().asDict()
        assert spark.read.parquet(f"{out_dir}/{name}").count() == found["n_rows"]


def test_independent_models_run_at_the_same_time(spark, out_dir):
    both_there = threading.Barrier(2, timeout=60)

    def build():
        both_there.wait()
        return spark.range(3)
    bad = ModelTest("none above 1", broken=F.col("id") > 1)
    report = build_models(spark, [
        Model("a", build), Model("b", build, tests=[bad], path=f"{out_dir}/b"), Model("c", lambda: spark.range(1), parents=("a", "b")),
        Model("d", lambda: spark.range(5), parents=("a",), path=f"{out_dir}/d")])
    assert report == {"a": ("built", 3, 0), "b": ("failed", 3, 1), "c": ("skipped", None, 0), "d": ("built", 5, 0)}
    assert spark.read.parquet(f"{out_dir}/d").count() == 5


def test_a_failed_release_changes_nothing(spark, out_dir):
    releases = WarehouseReleases(spark, out_dir)
    assert [tuple(r)[1:] for r in releases.describe().collect()] == [(0, 0, None)] * 6
    assert not releases.attempt(1, tables(spark, plan="trial"))
    assert releases.latest() == 0
    assert releases.attempt(1, tables(spark)) and not releases.attempt(2, tables(spark, amount="-50.00"))
    seen = {r["table_name"]: (r["visible_release"], r["n_rows"], r["control_total"]) for r in releases.describe().collect()}
    assert seen["app_users"] == (1, 2, None) and seen["revenue_by_day"][:2] == (1, 1) and float(seen["dim_users"][2]) == 10.0
    assert releases.attempt(2, tables(spark, amount="20.00")) and releases.attempt(1, tables(spark, plan="trial"))
    assert releases.latest() == 2 and float(releases.read("marts/revenue_by_day", 1).first()["revenue"]) == 10.0


def test_layers_are_schemas_of_the_catalogue(spark, out_dir):
    releases = WarehouseReleases(spark, out_dir)
    releases.attempt(1, tables(spark))
    releases.register(prefix="shop_")
    assert spark.table("shop_marts.dim_users").count() == 2
    for name, view, table in (("stg_users", staging.stg_users, "app_users"), ("stg_events", staging.stg_events, "web_events"),
                              ("stg_orders", staging.stg_orders, "shop_orders")):
        found = spark.table(f"shop_staging.{name}")
        assert found.schema.simpleString() == view(spark.table(f"shop_raw.{table}")).schema.simpleString()
        assert found.exceptAll(view(releases.read(f"raw/{table}"))).isEmpty() and found.count() == 2
    releases.attempt(2, tables(spark, amount="20.00"))
    releases.register(prefix="shop_")
    assert float(spark.table("shop_marts.revenue_by_day").first()["revenue"]) == 20.0
