"""Tumbling windows over decoded events and the metrics derived from them.

Windows are epoch-aligned: ``start = floor(epoch seconds / W) * W``. Only
windows holding events exist. The same expressions serve batch jobs and
streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.timefmt import window_start_micros

KNOWN_TYPES = ("page_view", "session_start", "add_to_cart", "purchase")
RATE = "events_per_minute"
CONVERSION = "conversion_rate"
METRICS = (RATE, CONVERSION)


def with_window(events: DataFrame, width_seconds: int = 60, time_col: str = "event_time") -> DataFrame:
    """Adds ``window_ts`` (window start as a timestamp) to each event."""
    if width_seconds <= 0:
        raise ValueError("window width must be positive")
    start = window_start_micros(F.unix_micros(F.col(time_col)), width_seconds)
    return events.withColumn("window_ts", F.timestamp_micros(start))


def window_bounds(window_ts: Column, width_seconds: int) -> list[Column]:
    """``window_start`` and ``window_end`` as epoch seconds (doubles)."""
    start = (F.unix_micros(window_ts) / F.lit(1_000_000)).cast("double")
    return [start.alias("window_start"), (start + F.lit(float(width_seconds))).alias("window_end")]


def type_counts(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """``(window_ts, event_type, n)``: events per window and exact type."""
    return (with_window(events, width_seconds)
            .groupBy("window_ts", "event_type").agg(F.count(F.lit(1)).alias("n")))


def counts_map(pairs: Column, known: Sequence[str] = KNOWN_TYPES) -> Column:
    """A type -> count map from an array of ``(event_type, n)`` structs, with the
    known types always present (0 when absent)."""
    actual = F.map_from_entries(pairs)
    defaults = F.create_map(*[x for t in known for x in (F.lit(t), F.lit(0).cast("bigint"))])
    missing = F.map_filter(defaults, lambda k, v: ~F.array_contains(F.map_keys(actual), k))
    return F.map_concat(missing, actual)


def windows_from_type_counts(counts: DataFrame, width_seconds: int = 60) -> DataFrame:
    """``(window_start, window_end, total, counts)`` from per-type counts."""
    grouped = counts.groupBy("window_ts").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.collect_list(F.struct(F.col("event_type"), F.col("n").cast("bigint"))).alias("_pairs"))
    return grouped.select(*window_bounds(F.col("window_ts"), width_seconds), "total",
                          counts_map(F.col("_pairs")).alias("counts"))


def tumbling_windows(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Total and per-type counts for every non-empty window.

    Counting happens per ``(window, type)`` with a map-side combine, so the
    second aggregation sees at most one row per type and window.
    """
    return windows_from_type_counts(type_counts(events, width_seconds), width_seconds)


def window_aggregates(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """``(window_ts, total, purchases, page_views)`` in one aggregation."""
    et = F.col("event_type")
    return (with_window(events, width_seconds).groupBy("window_ts").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(et == F.lit("purchase")).alias("purchases"),
        F.count_if(et == F.lit("page_view")).alias("page_views")))


def metrics_from_aggregates(aggs: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Long-form metric rows ``(window_start, window_end, metric, value)``: event
    rate per minute (total divided by the full width) and purchases per page
    view (0.0 without page views; it counts events and may exceed 1)."""
    rate = (F.col("total") / F.lit(width_seconds / 60.0)).cast("double")
    conversion = F.coalesce(F.try_divide(F.col("purchases").cast("double"), F.col("page_views").cast("double")),
                            F.lit(0.0))
    wide = aggs.select(*window_bounds(F.col("window_ts"), width_seconds),
                       rate.alias(RATE), conversion.alias(CONVERSION))
    return wide.unpivot(["window_start", "window_end"], list(METRICS), "metric", "value")


def window_metrics(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Two metric rows per non-empty window."""
    return metrics_from_aggregates(window_aggregates(events, width_seconds), width_seconds)
