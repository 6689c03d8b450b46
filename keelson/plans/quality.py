"""Quality suites and runs.

A suite runs every configured check of one table. All aggregate checks share
one ``df.agg`` (one scan of the table); schema checks read no rows; drift
checks bring their own plan. Results are stacked with ``inline`` on the
aggregated row, so table rows never leave the executors.

A run executes the suites of several tables under one run id, scores each
table, appends the results to a history table partitioned by run date and
returns the stored rows with a run summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.checks import (CheckContext, CheckSpec, checks_from_config, clamp_score,
                                      lookup_check, metrics_map, utc_micros)
from keelson.operators.scoring import run_summary, with_table_score
from keelson.session import path_exists, reliable_checkpoint

RESULT_COLUMNS = ("ordinal", "table_name", "column_name", "check_name", "passed", "score",
                  "severity", "detail", "metrics")
HISTORY_COLUMNS = ("run_id", "run_ts", "table_name", "column_name", "check_name", "passed", "score",
                   "severity", "detail", "table_score")
HISTORY_SCHEMA = ("run_id STRING, run_ts TIMESTAMP, table_name STRING, column_name STRING, check_name STRING, "
                  "passed BOOLEAN, score DOUBLE, severity STRING, detail STRING, table_score DOUBLE, run_date DATE")


def _result_struct(ordinal: int, table: str, spec: CheckSpec, severity: str,
                   values: Mapping[str, Column]) -> Column:
    return F.struct(
        F.lit(ordinal).cast("int").alias("ordinal"),
        F.lit(table).alias("table_name"),
        F.lit(spec.column or "").alias("column_name"),
        F.lit(spec.check).alias("check_name"),
        values["passed"].cast("boolean").alias("passed"),
        values["score"].cast("double").alias("score"),
        F.lit(severity).alias("severity"),
        values["detail"].cast("string").alias("detail"),
        values.get("metrics", metrics_map()).cast("map<string,double>").alias("metrics"),
    )


def run_suite(df: DataFrame, table: str, checks: Sequence[CheckSpec], now: str | Column | None = None,
              baselines: Mapping[str, DataFrame] | None = None, cache: dict | None = None,
              by: Sequence[str] = ()) -> DataFrame:
    """One result row per check, in config order (``ordinal`` from 1).

    With ``by``, every group of rows that share these columns is checked on
    its own, all groups in one pass; ``now`` may then be a column of them.

    An unknown check type gives a failed result with score 0 and severity
    'warning' instead of an exception. Scores are clamped to [0, 1].
    """
    spark = df.sparkSession
    ctx = CheckContext(table=table, now=now, baselines=dict(baselines or {}),
                       cache=cache if cache is not None else {}, by=tuple(by))
    aggregates: list[Column] = []
    pending = []
    frames: list[DataFrame] = []
    for ordinal, spec in enumerate(checks, 1):
        found = lookup_check(spec.check)
        if found is None:
            values = {"passed": F.lit(False), "score": F.lit(0.0),
                      "detail": F.lit(f"Unknown check type '{spec.check}'.")}
            pending.append((ordinal, spec, "warning", lambda a, v=values: v, ""))
            continue
        fn, default_severity = found
        severity = spec.severity or default_severity
        plan = fn(df, spec, ctx)
        if plan.frame is not None:
            s = _result_struct(ordinal, table, spec, severity,
                               {k: F.col(k) for k in ("passed", "score", "detail", "metrics")})
            frames.append(plan.frame.select(*by, F.inline(F.array(s))))
            continue
        prefix = f"_c{ordinal}_"
        aggregates += [col.alias(prefix + name) for name, col in plan.aggregates.items()]
        pending.append((ordinal, spec, severity, plan.result, prefix))
    if pending:
        if by:
            row = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *aggregates)
        else:
            row = df.agg(*aggregates) if aggregates else spark.range(1)
        structs = [_result_struct(o, table, spec, sev, result(lambda name, p=prefix: F.col(p + name)))
                   for o, spec, sev, result, prefix in pending]
        frames.insert(0, row.select(*by, F.inline(F.array(*structs))))
    if not frames:
        return spark.createDataFrame([], "ordinal INT, table_name STRING, column_name STRING, check_name STRING, "
                                         "passed BOOLEAN, score DOUBLE, severity STRING, detail STRING, "
                                         "metrics MAP<STRING,DOUBLE>")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.withColumn("score", clamp_score(F.col("score")))


def expectation_checks(expectation: Mapping) -> list[CheckSpec]:
    """CheckSpecs of an expectation with its table defaults applied.

    ``table`` is required; ``schema`` and ``checks`` default to empty. A
    schema check takes its columns from ``schema``; a freshness check's column
    defaults to ``timestamp_column``, then ``created_at``.
    """
    if "table" not in expectation:
        raise ValueError("an expectation needs a 'table'")
    specs = []
    for spec in checks_from_config(expectation.get("checks", [])):
        params = dict(spec.params)
        column = spec.column
        if spec.check == "schema_check" and "columns" not in params:
            params["columns"] = dict(expectation.get("schema", {}))
        if spec.check == "freshness_check" and not column:
            column = expectation.get("timestamp_column") or "created_at"
        specs.append(CheckSpec(spec.check, column, params, spec.severity))
    return specs


def run_expectation(df: DataFrame, expectation: Mapping, now: str | None = None,
                    baselines: Mapping[str, DataFrame] | None = None, cache: dict | None = None) -> DataFrame:
    """Run one expectation (a plain dict) against its table's DataFrame.

    Suites of one run may share ``cache``, so a baseline named by several
    suites has its bins computed once."""
    return run_suite(df, expectation["table"], expectation_checks(expectation), now, baselines, cache)


def scored_results(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Results with each table's score repeated on its rows; the checks run once."""
    return with_table_score(results, by)


def write_history(rows: DataFrame, history_dir: str) -> None:
    """Append one run's rows to the history below ``history_dir``, partitioned by run date (UTC).

    Earlier runs stay as they are. Only when the run is stored already, its
    date is written anew with the other runs of that date unchanged.
    """
    spark = rows.sparkSession
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("run_ts") / F.lit(86_400_000_000)).cast("int"))
    fresh = reliable_checkpoint(rows.select(*HISTORY_COLUMNS).withColumn("run_date", utc_day))
    writer = "append"
    if path_exists(spark, history_dir):
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
        run = fresh.select("run_date", "run_id").distinct()
        if not stored.join(F.broadcast(run), ["run_date", "run_id"], "left_semi").isEmpty():
            others = (stored.join(F.broadcast(run.select("run_date").distinct()), "run_date", "left_semi")
                      .join(F.broadcast(run), ["run_date", "run_id"], "left_anti"))
            fresh, writer = reliable_checkpoint(fresh.unionByName(others)), "overwrite"
    (fresh.write.mode(writer).option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(history_dir))


def read_history(spark, history_dir: str) -> DataFrame:
    """The stored history in its declared column order and types."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_dir).select(*HISTORY_COLUMNS)


def quality_run(suites: Sequence[tuple[DataFrame, Mapping]], run_id: str, run_ts: str, now: str,
                history_dir: str, baselines: Mapping[str, DataFrame] | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Run every suite (in table-name order) under one run id.

    Returns ``(stored_rows, summary)``: the history rows of this run and its
    one-row summary, stored beside the history, both as read back. A suite without checks
    scores 100 but stores no rows.
    """
    ordered = sorted(suites, key=lambda pair: pair[1]["table"])
    tables = [exp["table"] for _, exp in ordered]
    results = None
    cache: dict = {}
    for df, expectation in ordered:
        part = run_expectation(df, expectation, now, baselines, cache)
        results = part if results is None else results.unionByName(part)
    ts_col = F.timestamp_micros(F.lit(utc_micros(run_ts)))
    rows = scored_results(results).select(
        F.lit(run_id).alias("run_id"), ts_col.alias("run_ts"), "table_name", "column_name",
        "check_name", "passed", "score", "severity", "detail", "table_score")
    write_history(rows, history_dir)
    spark = rows.sparkSession
    stored = read_history(spark, history_dir).where(F.col("run_id") == F.lit(run_id))
    summary_dir = f"{history_dir.rstrip('/')}_summaries/run={quote(run_id, safe='')}"
    run_summary(stored, tables).write.mode("overwrite").parquet(summary_dir)
    return stored, spark.read.parquet(summary_dir)


def backfill_runs(df: DataFrame, expectation: Mapping, day: Column, baselines: Mapping[str, DataFrame],
                  history_dir: str) -> DataFrame:
    """Check every day of ``df`` as if its run had taken place at the midnight that ends it.

    Each day is a run with an id of its own. All days share one pass over the
    table. Results join the history; the run summaries ``(run_date,
    total_checks, failed_checks, passed_checks, table_score)`` are stored
    beside it and returned. Repeating the backfill writes the same rows.
    """
    spark, table = df.sparkSession, expectation["table"]
    midnight = (F.unix_date("run_date") + F.lit(1)).cast("long") * F.lit(86_400_000_000)
    results = run_suite(df.withColumn("run_date", day), table, expectation_checks(expectation), midnight,
                        baselines, by=["run_date"])
    run_id = F.concat(F.lit(f"{table}-"), F.col("run_date").cast("string"))
    rows = reliable_checkpoint(scored_results(results, ["run_date"]).select(
        "run_date", run_id.alias("run_id"), F.timestamp_micros(midnight).alias("run_ts"), "table_name", "column_name",
        "check_name", "passed", "score", "severity", "detail", "table_score"))
    write_history(rows, history_dir)
    failed = F.count_if(~F.col("passed"))
    summary_dir = f"{history_dir.rstrip('/')}_summaries/backfill={quote(table, safe='')}"
    (rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("total_checks"), failed.alias("failed_checks"),
                                  F.count_if("passed").alias("passed_checks"), F.max("table_score").alias("table_score"))
     .write.mode("overwrite").parquet(summary_dir))
    return spark.read.parquet(summary_dir)
