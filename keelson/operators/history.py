"""Queries over the stored history of quality runs.

The latest run is found with a top-1 ordering (each partition keeps its own
best row, so nothing is sorted globally) and then selected with a semi join
against that single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.checks import clamp_score, normalized_severity


def normalize_results(history: DataFrame) -> DataFrame:
    """Scores clamped to [0, 1] (-0.0 as 0.0); unknown severities become 'warning'."""
    return (history.withColumn("score", clamp_score(F.col("score")))
            .withColumn("severity", normalized_severity(F.col("severity"))))


def latest_run(history: DataFrame) -> DataFrame:
    """``(run_id, run_ts)`` of the greatest ``run_ts``; ties go to the greatest
    ``run_id``. No row for an empty history."""
    return history.select("run_id", "run_ts").orderBy(F.desc("run_ts"), F.desc("run_id")).limit(1)


def _of_latest(history: DataFrame) -> DataFrame:
    return history.join(F.broadcast(latest_run(history).select("run_id")), "run_id", "left_semi")


def run_results(history: DataFrame, run_id: str | None = None) -> DataFrame:
    """Rows of one run (the latest by default) ordered by table, check and column."""
    rows = _of_latest(history) if run_id is None else history.where(F.col("run_id") == F.lit(run_id))
    return rows.orderBy("table_name", "check_name", "column_name")


def all_results(history: DataFrame) -> DataFrame:
    """Every stored row, newest run first."""
    return history.orderBy(F.desc("run_ts"), F.desc("run_id"), "table_name", "check_name", "column_name")


def failing_checks(history: DataFrame) -> DataFrame:
    """Failed checks of the latest run, for a review panel."""
    return (_of_latest(history).where(~F.col("passed"))
            .select("table_name", "column_name", "check_name", "severity", "score", "detail"))


def run_scores(history: DataFrame, run_id: str | None = None) -> DataFrame:
    """Distinct ``(table_name, table_score, run_ts)`` of one run (the latest by default)."""
    rows = _of_latest(history) if run_id is None else history.where(F.col("run_id") == F.lit(run_id))
    return rows.select("table_name", "table_score", "run_ts").distinct()


def score_trends(history: DataFrame) -> DataFrame:
    """Largest stored score per ``(run_id, run_ts, table_name)``, oldest first."""
    return (history.groupBy("run_id", "run_ts", "table_name")
            .agg(F.max("table_score").alias("table_score"))
            .orderBy("run_ts", "run_id", "table_name"))


def score_trend_pivot(history: DataFrame, tables: Sequence[str]) -> DataFrame:
    """One row per ``run_ts`` and one column per listed table holding the largest
    stored score of that table at that time (NULL when absent). The column
    list is a parameter, so the pivot needs no extra pass to find it."""
    return (history.groupBy("run_ts").pivot("table_name", list(tables)).agg(F.max("table_score"))
            .select("run_ts", *[F.col(t).cast("double").alias(t) for t in tables]))
