"""Typed, all-or-nothing full-refresh loads of raw tables.

Every input is validated before anything is written: NOT NULL on every
column and a primary key on the first column. If any table violates a
constraint, nothing is written. Otherwise all tables are cast to their declared
schemas, written as a new version and shown to readers in one step (see
:mod:`keelson.sources.versions`). A load that stops between two tables leaves
readers on the previous ones, and a rerun completes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.rows import combine_single_rows
from keelson.sources.versions import VersionedTables

RAW_SCHEMAS: dict[str, str] = {
    "app_users": "user_id BIGINT, signup_date DATE, country STRING, plan STRING",
    "web_events": "event_id BIGINT, user_id BIGINT, event_type STRING, event_ts TIMESTAMP_NTZ, session_id STRING",
    "shop_orders": "order_id BIGINT, user_id BIGINT, amount DECIMAL(12,2), order_ts TIMESTAMP_NTZ, status STRING",
}

PROFILE_SCHEMA = "table_name STRING, n_rows BIGINT, null_rows BIGINT, duplicate_keys BIGINT, null_columns ARRAY<STRING>"


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Cast ``df`` to a declared schema (ANSI casts fail loudly on bad values)."""
    schema = T.StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def constraint_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row: stored rows, rows with a NULL anywhere, repeated first-column
    values, and the names of columns holding NULL. Two aggregations: one
    global pass for the NULL counts and one keyed count for the key."""
    key = df.columns[0]
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    nulls = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("null_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in df.columns])
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    both = combine_single_rows(nulls, dups)
    null_cols = F.filter(F.array(*[F.when(F.col(f"_null_{c}") > 0, F.lit(c)) for c in df.columns]),
                         lambda x: x.isNotNull())
    return both.select(F.lit(table_name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
                       F.col("null_rows").cast("bigint").alias("null_rows"),
                       F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
                       null_cols.alias("null_columns"))


def write_profiled(df: DataFrame, table_name: str, path: str) -> dict:
    """Write ``df`` and return its ``constraint_profile``, counted on the way.

    Only the key is read again, from the written column. For tables that stay
    unpublished until they pass.
    """
    key, seen = df.columns[0], Observation(table_name)
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    (df.observe(seen, F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("null_rows"),
                *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns])
     .write.mode("overwrite").parquet(path))
    repeated = (df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(key).isNotNull())
                .groupBy(key).count().where("count > 1").count())
    return {"table_name": table_name, "n_rows": seen.get["n_rows"], "null_rows": seen.get["null_rows"], "duplicate_keys": repeated,
            "null_columns": [c for c in df.columns if seen.get[f"null_{c}"]]}


def full_refresh_load(spark: SparkSession, tables: Mapping[str, DataFrame], raw_dir: str,
                      schemas: Mapping[str, str] = RAW_SCHEMAS) -> DataFrame:
    """Validate all tables, then replace all or none.

    ``VersionedTables(spark, raw_dir).read(name)`` reads a loaded table. Returns ``(table_name, n_rows, null_rows, duplicate_keys, loaded)``, one row
    per table; ``loaded`` is the same for every row.
    """
    profiles = None
    for name, df in tables.items():
        p = constraint_profile(typed(df, schemas[name]), name)
        profiles = p if profiles is None else profiles.unionByName(p)
    rows = profiles.collect()
    ok = all(r["null_rows"] == 0 and r["duplicate_keys"] == 0 for r in rows)
    if ok:
        versions = VersionedTables(spark, raw_dir)
        version = versions.latest() + 1
        for name, df in tables.items():
            typed(df, schemas[name]).write.mode("overwrite").parquet(f"{versions.path(version)}/{name}")
        versions.publish(version)
    return spark.createDataFrame(
        [(r["table_name"], r["n_rows"], r["null_rows"], r["duplicate_keys"], ok) for r in rows],
        "table_name STRING, n_rows BIGINT, null_rows BIGINT, duplicate_keys BIGINT, loaded BOOLEAN")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise a model as a Parquet table (overwrite) and return a reader of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_view(df: DataFrame, name: str) -> DataFrame:
    """Materialise a model as a temporary view; it stays lazy."""
    df.createOrReplaceTempView(name)
    return df
