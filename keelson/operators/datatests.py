"""Warehouse data tests. Each returns its violations; no rows means a pass.

The tests aggregate before they compare: not-null counts are one global
aggregate per table, uniqueness and referential tests group by key with a
map-side combine first, so a key holding a third of the rows still costs one
pre-aggregated row per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.text import normalize_category
from keelson.operators.joins import hot_keys, split_skew_join
from keelson.operators.staging import stg_events
from keelson.sources.tables import query_scan

PLANS = ("free", "pro", "enterprise")
EVENT_TYPES = ("page_view", "click", "signup", "purchase")
ORDER_STATUSES = ("placed", "completed", "refunded")


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_null)`` for every column, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot([], df.columns, "column_name", "n_null")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("n_null").cast("bigint").alias("n_null")))


def test_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """SQL NULL counts of every column of every table (NaN is not NULL)."""
    return _union_all(null_counts(df, name) for name, df in tables.items())


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``(table_name, key_value, n_rows)`` for each non-NULL key stored twice or more."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("bigint").alias("key_value"),
                    F.col("count").alias("n_rows")))


def test_unique(keyed_tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated key values per table; ``keyed_tables`` maps name to (frame, key)."""
    return _union_all(duplicate_keys(df, key, name) for name, (df, key) in keyed_tables.items())


def accepted_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """``(layer, column_name, value, n_rows)`` outside ``allowed`` for the stored
    value (layer 'raw') and the staged value (layer 'staging'), in one scan."""
    layers = F.array(
        F.struct(F.lit("raw").alias("layer"), F.col(column).alias("value")),
        F.struct(F.lit("staging").alias("layer"), normalize_category(column).alias("value")),
    )
    both = df.select(F.inline(layers))
    return (both.where(F.col("value").isNotNull() & ~F.col("value").isin(list(allowed)))
            .groupBy("layer", "value").count()
            .select("layer", F.lit(column).alias("column_name"), "value",
                    F.col("count").alias("n_rows")))


def test_accepted_values(checks: Iterable[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Union of :func:`accepted_values` over ``(frame, column, allowed)`` triples."""
    return _union_all(accepted_values(df, col, allowed) for df, col, allowed in checks)


def below_minimum(mart: DataFrame, column: str, key: str = "date", minimum=0,
                  value_type: str = "decimal(22,2)") -> DataFrame:
    """``(column_name, <key>, value)`` for mart rows whose column is below ``minimum``.
    NULL passes; the bound itself passes."""
    return (mart.where(F.col(column) < F.lit(minimum))
            .select(F.lit(column).alias("column_name"), key,
                    F.col(column).cast(value_type).alias("value")))


def test_accepted_range(checks: Iterable[tuple[DataFrame, str]], minimum=0) -> DataFrame:
    """Union of :func:`below_minimum` over ``(mart, column)`` pairs."""
    return _union_all(below_minimum(df, col, minimum=minimum) for df, col in checks)


def orphans(child: DataFrame, parent: DataFrame, key: str, table_name: str) -> DataFrame:
    """``(table_name, <key>, n_rows)`` for non-NULL child keys absent from the parent.

    The child is counted per key first, so the anti join sees one row per key
    whatever the skew of the child.
    """
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return (per_key.join(parents, key, "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias(key), "n_rows"))


def test_relationships(children: Mapping[str, DataFrame], parent: DataFrame, key: str) -> DataFrame:
    """Orphaned keys of every child table against one parent."""
    return _union_all(orphans(df, parent, key, name) for name, df in children.items())


def events_before_signup(users: DataFrame, events: DataFrame, hot: list | None = None) -> DataFrame:
    """Distinct events dated before their user's earliest signup, or whose user
    is NULL or unknown (then ``signup_date`` is NULL).

    This is a row-level join on ``user_id``, where one user can hold a large
    share of the events, so hot users are joined through a bounded broadcast.
    Copies of an event are all dated alike, so only the events that fail are
    reduced to one row each, and no task has to hold the others.
    """
    signup = users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
    dated = stg_events(events).select("event_id", "user_id", "event_date")
    if hot is None:
        hot = hot_keys(dated, "user_id")
    joined = split_skew_join(dated, signup, "user_id", "left", hot=hot)
    return (joined.where(F.col("signup_date").isNull() | (F.col("event_date") < F.col("signup_date")))
            .select("event_id", "user_id", "event_date", "signup_date").dropDuplicates(["event_id"]))


def _expected_frame(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def assert_dau(spark: SparkSession, dau_mart: DataFrame, expected: Sequence[tuple]) -> DataFrame:
    """Mismatches against expected ``(date, dau)`` pairs; a missing day is a mismatch.

    The expected pairs are a parameter list, so broadcasting them is bounded.
    """
    schema = T.StructType([T.StructField("date", T.DateType()),
                           T.StructField("expected_dau", T.LongType())])
    rows = [(dt.date.fromisoformat(str(d)), int(v)) for d, v in expected]
    exp = _expected_frame(spark, rows, schema)
    actual = dau_mart.select("date", F.col("dau").alias("actual_dau"))
    joined = F.broadcast(exp).join(actual, "date", "left")
    return (joined.where(F.col("actual_dau").isNull() | (F.col("actual_dau") != F.col("expected_dau")))
            .select("date", "actual_dau", "expected_dau"))


def assert_revenue(spark: SparkSession, revenue_mart: DataFrame, expected: Sequence[tuple],
                   tolerance: str = "0.01") -> DataFrame:
    """Mismatches against expected ``(date, revenue, n_orders)`` triples: revenue
    off by more than ``tolerance`` or a different order count; a missing day is
    a mismatch."""
    schema = T.StructType([T.StructField("date", T.DateType()),
                           T.StructField("expected_revenue", T.DecimalType(14, 2)),
                           T.StructField("expected_n_orders", T.LongType())])
    rows = [(dt.date.fromisoformat(str(d)), Decimal(str(r)).quantize(Decimal("0.01")), int(n))
            for d, r, n in expected]
    exp = _expected_frame(spark, rows, schema)
    actual = revenue_mart.select("date", F.col("revenue").alias("actual_revenue"),
                                 F.col("n_orders").alias("actual_n_orders"))
    joined = F.broadcast(exp).join(actual, "date", "left")
    absent = F.col("actual_n_orders").isNull()
    revenue_off = F.coalesce(F.abs(F.col("actual_revenue") - F.col("expected_revenue"))
                             > F.lit(Decimal(tolerance)), F.lit(True))
    off = absent | revenue_off | (F.col("actual_n_orders") != F.col("expected_n_orders"))
    return (joined.where(off)
            .select("date", "actual_revenue", "expected_revenue", "actual_n_orders", "expected_n_orders"))


def custom_sql_test(spark: SparkSession, sql: str, models: Mapping[str, DataFrame],
                    variables: Mapping | None = None) -> DataFrame:
    """Run user SQL over named models; ``{name}`` in the text refers to a model and
    ``:name`` to a variable. Used as a model, or as a test that passes when it
    returns no rows."""
    return query_scan(spark, sql, dict(variables or {}), **models)
