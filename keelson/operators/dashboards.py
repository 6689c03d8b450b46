"""Read-side queries over metric and alert tables, for dashboards.

Top-k reads use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.timefmt import clock_label


def recent_metrics(metrics: DataFrame, min_window_start: float) -> DataFrame:
    """Metric rows with ``window_start`` at or after the cut-off, newest first."""
    return (metrics.where(F.col("window_start") >= F.lit(float(min_window_start)))
            .orderBy(F.desc("window_start"), "metric"))


def metric_series(metrics: DataFrame, metric: str) -> DataFrame:
    """One metric in time order with a UTC ``HH:MM:SS`` label."""
    return (metrics.where(F.col("metric") == F.lit(metric))
            .select("window_start", clock_label(F.col("window_start")).alias("label"), "value")
            .orderBy("window_start"))


def latest_metric_values(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Newest value of each named metric; 0.0 for a metric without rows."""
    spark = metrics.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "metric string")
    newest = (metrics.where(F.col("metric").isin(list(names))).groupBy("metric")
              .agg(F.max_by("value", "window_start").alias("value")))
    return (wanted.join(newest, "metric", "left")
            .select("metric", F.coalesce("value", F.lit(0.0)).alias("value")))


def latest_metrics(metrics: DataFrame, limit: int = 500) -> DataFrame:
    """The newest ``limit`` metric rows by window start, then metric."""
    return metrics.orderBy(F.desc("window_start"), "metric").limit(limit)


def latest_alerts(alerts: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` alerts by ``ts``, then metric."""
    return alerts.orderBy(F.desc("ts"), "metric").limit(limit)
