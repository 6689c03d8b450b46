"""Table scores and run summaries from check results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.checks import clamp_score, severity_weight


def _score(weighted: Column, weight: Column) -> Column:
    """``round(100 * weighted / weight, 4)``, or 100.0 without positive weight."""
    return F.when(weight > 0, F.round(F.lit(100.0) * weighted / weight, 4)).otherwise(F.lit(100.0))


def _per_table(results: DataFrame, tables: Sequence[str] | None) -> DataFrame:
    w = severity_weight(F.col("severity"))
    per = results.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_checks"), F.count_if(~F.col("passed")).alias("n_failed"),
        F.sum(w * clamp_score(F.col("score"))).alias("_ws"), F.sum(w).alias("_w"))
    if tables:
        names = results.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
        per = names.join(per, "table_name", "left")
    score = _score(F.col("_ws"), F.col("_w"))
    return per.select("table_name", F.coalesce("n_checks", F.lit(0)).alias("n_checks"),
                      F.coalesce("n_failed", F.lit(0)).alias("n_failed"), score.alias("table_score"))


def table_scores(results: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, table_score)``: ``round(100 * sum(w * s) / sum(w), 4)`` with
    weights info 1, warning 2, critical 3 (2 otherwise) over clamped scores;
    ``passed`` plays no part. Tables listed in ``tables`` without results, or
    with zero total weight, score 100.0.
    """
    return _per_table(results, tables).select("table_name", "table_score")


def with_table_score(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``results`` with its table's score (as in :func:`table_scores`) added to
    every row as ``table_score``; per group of ``by``, if given.

    The score is a window over the table's own result rows, one per check, so
    the checks behind ``results`` run once; a join back to an aggregate of the
    same rows would plan every check twice.
    """
    w = severity_weight(F.col("severity"))
    table = Window.partitionBy("table_name", *by)
    weighted = F.sum(w * clamp_score(F.col("score"))).over(table)
    return results.withColumn("table_score", _score(weighted, F.sum(w).over(table)))


def run_summary(results: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """One row: ``total_checks``, ``failed_checks``, ``passed_checks`` and a
    ``scores`` map from table name to table score. The map holds one entry
    per monitored table, so its size is bounded by the run's suites."""
    per = _per_table(results, tables)
    return per.agg(
        F.sum("n_checks").cast("bigint").alias("total_checks"),
        F.sum("n_failed").cast("bigint").alias("failed_checks"),
        (F.sum("n_checks") - F.sum("n_failed")).cast("bigint").alias("passed_checks"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "table_score"))).alias("scores"))
