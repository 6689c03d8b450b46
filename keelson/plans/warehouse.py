"""The gated daily warehouse build.

load -> stg_users, stg_events, stg_orders -> daily_active_users,
revenue_by_day, dim_users. Each model is built and then tested; a model whose
test fails is 'failed', a model built from a failed or skipped model is
'skipped', and the rest are 'built'. Models that do not depend on each other run
at the same time. Load validates all three raw tables before writing any. Staging models stay
views; marts are tested from a reliable checkpoint and overwrite their
previous table only when every test passes, so a failing test leaves the old
mart in place. The report has one row per model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import marts
from keelson.operators.datatests import (EVENT_TYPES, ORDER_STATUSES, PLANS)
from keelson.operators.staging import stg_events, stg_orders, stg_users
from keelson.plans.models import Model, ModelTest, build_models
from keelson.sources.loads import RAW_SCHEMAS, constraint_profile, typed, write_profiled, write_view

MODELS = ("load", "stg_users", "stg_events", "stg_orders", "daily_active_users", "revenue_by_day", "dim_users")
REPORT_SCHEMA = "model STRING, status STRING, n_rows BIGINT, failed_tests BIGINT"


def not_null(column: str) -> ModelTest:
    return ModelTest(f"not_null({column})", F.col(column).isNull())


def unique(column: str) -> ModelTest:
    return ModelTest(f"unique({column})", violations=lambda df: df.where(F.col(column).isNotNull())
                     .groupBy(column).count().where(F.col("count") > 1))


def accepted(column: str, values) -> ModelTest:
    return ModelTest(f"accepted_values({column})", ~F.col(column).isin(list(values)))


def at_least(column: str, minimum=0) -> ModelTest:
    return ModelTest(f"accepted_range({column})", F.col(column) < F.lit(minimum))


def related(column: str, parent: Callable[[], DataFrame], parent_column: str) -> ModelTest:
    def violations(df: DataFrame) -> DataFrame:
        keys = df.where(F.col(column).isNotNull()).groupBy(column).count()
        parents = parent().select(F.col(parent_column).alias(column)).distinct()
        return keys.join(parents, column, "left_anti")
    return ModelTest(f"relationships({column})", violations=violations)


def warehouse_build(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse_dir: str, unseen: bool = False) -> DataFrame:
    """Run the whole build; return ``(model, status, n_rows, failed_tests)``.

    If nobody reads ``warehouse_dir`` yet (``unseen``), the raw tables are
    validated while they are written. Otherwise they are validated first, and
    written only if all pass.
    """
    root = warehouse_dir.rstrip("/")
    typed_raw = {name: typed(df, RAW_SCHEMAS[name]) for name, df in raw.items()}
    if unseen:
        rows = [write_profiled(df, name, f"{root}/raw/{name}") for name, df in typed_raw.items()]
    else:
        profile = None
        for name, df in typed_raw.items():
            p = constraint_profile(df, name)
            profile = p if profile is None else profile.unionByName(p)
        rows = profile.collect()
    violated = sum(len(r["null_columns"]) + (1 if r["duplicate_keys"] else 0) for r in rows)
    total_rows = sum(r["n_rows"] for r in rows)
    if violated:
        return _report(spark, {"load": ("failed", total_rows, violated)} | {model: ("skipped", None, 0) for model in MODELS[1:]})
    if not unseen:
        for name, df in typed_raw.items():
            df.write.mode("overwrite").parquet(f"{root}/raw/{name}")
    stored = {name: spark.read.parquet(f"{root}/raw/{name}") for name in typed_raw}
    return _report(spark, {"load": ("built", total_rows, 0)} | build_models(spark, _models(stored, f"{root}/marts")))


def _models(stored: Mapping[str, DataFrame], marts_dir: str) -> list[Model]:
    """Staging views over the stored raw tables, and the marts built from them."""
    users, events, orders = stored["app_users"], stored["web_events"], stored["shop_orders"]
    staging = {"stg_users": stg_users(users), "stg_events": stg_events(events), "stg_orders": stg_orders(orders)}

    def view(name: str, *tests: ModelTest) -> Model:
        return Model(name, lambda: write_view(staging[name], name), tests)

    def mart(name: str, parents: tuple[str, ...], build: Callable[[], DataFrame], *tests: ModelTest) -> Model:
        return Model(name, build, tests, parents, f"{marts_dir}/{name}")

    known_user = related("user_id", lambda: staging["stg_users"], "user_id")
    return [
        view("stg_users", not_null("user_id"), unique("user_id"), accepted("plan", PLANS)),
        view("stg_events", not_null("event_id"), unique("event_id"), accepted("event_type", EVENT_TYPES), known_user),
        view("stg_orders", not_null("order_id"), unique("order_id"), accepted("status", ORDER_STATUSES), known_user),
        mart("daily_active_users", ("stg_events",), lambda: marts.daily_active_users(events),
             not_null("date"), unique("date"), at_least("dau")),
        mart("revenue_by_day", ("stg_orders",), lambda: marts.revenue_by_day(orders),
             not_null("date"), unique("date"), at_least("revenue"), at_least("n_orders")),
        mart("dim_users", ("stg_users", "stg_events", "stg_orders"), lambda: marts.dim_users(users, events, orders),
             not_null("user_id"), unique("user_id")),
    ]


def _report(spark: SparkSession, report: Mapping[str, tuple]) -> DataFrame:
    return spark.createDataFrame([(m, *report[m]) for m in MODELS], REPORT_SCHEMA)


#: The main measure of each mart, whose sum is its control total.
MEASURES = {"daily_active_users": "dau", "revenue_by_day": "revenue", "dim_users": "lifetime_revenue"}


def with_control_totals(report: DataFrame, warehouse_dir: str) -> DataFrame:
    """Add ``control_total`` to a build report: the sum of each built mart's main measure."""
    spark = report.sparkSession
    totals = {}
    for model, measure in MEASURES.items():
        if not report.where((F.col("model") == model) & (F.col("status") == "built")).isEmpty():
            mart = spark.read.parquet(f"{warehouse_dir.rstrip('/')}/marts/{model}")
            totals[model] = mart.agg(F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(22,2)")).first()[0]
    total = F.lit(None).cast("decimal(22,2)")
    for model, value in totals.items():
        total = F.when(F.col("model") == model, F.lit(value)).otherwise(total)
    return report.withColumn("control_total", total.cast("decimal(22,2)"))
