"""The stream metric job.

One source of broker messages feeds three streaming queries:

* quarantine: undecodable messages with a reason, appended to Parquet (the
  file sink's commit log makes it exactly-once);
* window counts: per ``(window, event_type)`` counts, updated every trigger
  and upserted by key;
* metrics: per-window totals, purchases and page views, updated every trigger,
  turned into long-form metric rows and upserted by ``(window_start, metric)``;
  in the same micro-batch the recent metric rows are tested against the
  threshold rules and new breaches are stored once (first write wins).

Event time is the window start itself, watermarked ``horizon * W + W / 2``
seconds behind the newest window seen in earlier micro-batches. Because
window starts are multiples of ``W``, an event is dropped exactly when its
window lies more than ``horizon`` windows below that newest window, and such
a window's state has already been finalised and evicted. Offsets and state
live in the checkpoint, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.alerts import Rule, threshold_alerts
from keelson.operators.windows import (metrics_from_aggregates, window_bounds,
                                       windows_from_type_counts, with_window)
from keelson.sources.messages import decode_messages
from keelson.streaming.store import BatchKeyedTable

METRIC_SCHEMA = "window_start DOUBLE, window_end DOUBLE, metric STRING, value DOUBLE"
ALERT_SCHEMA = "ts DOUBLE, metric STRING, value DOUBLE, threshold DOUBLE, message STRING"
COUNT_SCHEMA = "window_start DOUBLE, event_type STRING, window_end DOUBLE, n BIGINT"


@dataclass
class StreamLayout:
    """Where the job keeps its outputs and checkpoints."""

    root: str

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def window_counts(self) -> str:
        return f"{self.root}/window_counts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def watermarked_events(messages: DataFrame, width_seconds: int, horizon_windows: int) -> DataFrame:
    """Accepted events with ``window_ts`` and the lateness watermark applied."""
    events, _ = decode_messages(messages)
    delay = horizon_windows * width_seconds + width_seconds // 2
    return with_window(events, width_seconds).withWatermark("window_ts", f"{delay} seconds")


@dataclass
class MetricStreamJob:
    """Start, feed and stop the three streaming queries of the metric job."""

    spark: SparkSession
    source: DataFrame
    layout: StreamLayout
    rules: Sequence[Rule] = ()
    width_seconds: int = 60
    horizon_windows: int = 30
    trigger_seconds: int = 5
    outputs: tuple = ("metrics", "window_counts", "quarantine")
    state_partitions: int | None = 8
    no_data_batches: bool = True
    compact_every: int | None = 100
    queries: list = field(default_factory=list)
    dropped_by_watermark: dict = field(default_factory=dict)

    def __post_init__(self):
        self.metric_table = BatchKeyedTable(self.layout.metrics, ["window_start", "metric"], keep="last", time="window_start")
        self.alert_table = BatchKeyedTable(self.layout.alerts, ["ts", "metric"], keep="first", time="ts")
        self.count_table = BatchKeyedTable(self.layout.window_counts, ["window_start", "event_type"], keep="last", time="window_start")

    # -- micro-batch handlers -------------------------------------------------
    def _on_metric_batch(self, aggs: DataFrame, batch_id: int) -> None:
        rows = metrics_from_aggregates(aggs, self.width_seconds).persist()
        try:
            if rows.isEmpty():
                return
            self.metric_table.write_batch(rows, batch_id)
            self._maybe_compact(self.metric_table, batch_id)
            if self.rules:
                first = rows.agg(F.min("window_end")).first()[0]
                found = threshold_alerts(rows, self.rules)
                earlier = self.alert_table.batches_before(self.spark, batch_id, since=first)
                if earlier is not None:
                    found = found.join(earlier.select("ts", "metric"), ["ts", "metric"], "left_anti")
                self.alert_table.write_batch(found, batch_id)
                self._maybe_compact(self.alert_table, batch_id)
        finally:
            rows.unpersist()

    def _on_count_batch(self, counts: DataFrame, batch_id: int) -> None:
        rows = counts.select(*window_bounds(F.col("window_ts"), self.width_seconds), "event_type",
                             F.col("n").cast("bigint").alias("n"))
        if rows.isEmpty():
            return
        self.count_table.write_batch(rows.select("window_start", "event_type", "window_end", "n"), batch_id)
        self._maybe_compact(self.count_table, batch_id)

    def _maybe_compact(self, table: BatchKeyedTable, batch_id: int) -> None:
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            table.compact(self.spark)

    # -- lifecycle ------------------------------------------------------------
    def start(self, available_now: bool = False) -> "MetricStreamJob":
        events = watermarked_events(self.source, self.width_seconds, self.horizon_windows)
        _, rejected = decode_messages(self.source)
        et = F.col("event_type")
        aggs = events.groupBy("window_ts").agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(et == F.lit("purchase")).alias("purchases"),
            F.count_if(et == F.lit("page_view")).alias("page_views"))
        counts = events.groupBy("window_ts", "event_type").agg(F.count(F.lit(1)).alias("n"))

        def trigger(writer):
            if available_now:
                return writer.trigger(availableNow=True)
            return writer.trigger(processingTime=f"{self.trigger_seconds} seconds")

        if self.trigger_seconds < 0:
            raise ValueError("trigger_seconds must not be negative")

        writers = {
            "metrics": lambda: aggs.writeStream.outputMode("update").foreachBatch(self._on_metric_batch)
            .option("checkpointLocation", self.layout.checkpoint("metrics")),
            "window_counts": lambda: counts.writeStream.outputMode("update").foreachBatch(self._on_count_batch)
            .option("checkpointLocation", self.layout.checkpoint("window_counts")),
            "quarantine": lambda: rejected.writeStream.outputMode("append").format("parquet")
            .option("path", self.layout.quarantine)
            .option("checkpointLocation", self.layout.checkpoint("quarantine")),
        }
        self.queries = [self._start_with_state_partitions(trigger(writers[name]())) for name in self.outputs]
        return self

    def _start_with_state_partitions(self, writer):
        """Start a query whose stateful operators use ``state_partitions``.

        With ``no_data_batches`` off, state is evicted on the next batch with
        data instead of in an extra empty batch; update-mode output is the
        same, which suits replays that only care about the final tables.

        The window state is bounded by the lateness horizon (a few dozen
        windows times the event types) whatever the input volume, and the
        input to the state store is pre-aggregated per window, so a small
        fixed partition count fits any scale. A restarted query keeps the
        count recorded in its checkpoint.
        """
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(self.no_data_batches).lower()}
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        previous = {key: self.spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            self.spark.conf.set(key, value)
        try:
            return writer.start()
        finally:
            for key, value in previous.items():
                self.spark.conf.set(key, value)

    def process_available(self) -> None:
        """Block until every query has consumed all data available now."""
        for q in self.queries:
            if q.isActive:
                q.processAllAvailable()
            self._collect_progress(q)

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            self._collect_progress(q)

    def stop(self, flush: bool = True) -> None:
        """Stop the queries; with ``flush`` the available data is processed first."""
        if flush:
            self.process_available()
        for q in self.queries:
            if q.isActive:
                q.stop()
        self.queries = []

    def _collect_progress(self, query) -> None:
        for p in query.recentProgress:
            for op in (p.stateOperators or []):
                self.dropped_by_watermark[(query.id, p.batchId)] = op.numRowsDroppedByWatermark

    @property
    def rows_dropped_by_watermark(self) -> int:
        """Rows the stateful operators dropped as too late, over all batches seen."""
        return int(sum(self.dropped_by_watermark.values()))

    # -- read side ------------------------------------------------------------
    def metrics(self, since: float | None = None) -> DataFrame:
        """Stored metrics, or only those of windows from ``since`` (epoch seconds) on."""
        return self.metric_table.read(self.spark, "window_start DOUBLE, metric STRING, window_end DOUBLE, value DOUBLE", since) \
            .select("window_start", "window_end", "metric", "value")

    def alerts(self) -> DataFrame:
        return self.alert_table.read(self.spark, "ts DOUBLE, metric STRING, value DOUBLE, threshold DOUBLE, message STRING") \
            .select("ts", "metric", "value", "threshold", "message")

    def window_counts(self) -> DataFrame:
        raw = self.count_table.read(self.spark, COUNT_SCHEMA)
        counts = raw.select(F.timestamp_micros((F.col("window_start") * 1_000_000).cast("long")).alias("window_ts"),
                            "event_type", "n")
        return windows_from_type_counts(counts, self.width_seconds)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema("msg_offset BIGINT, payload STRING, reason STRING").parquet(self.layout.quarantine)

