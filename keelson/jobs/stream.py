"""Stream metric jobs over ``event_messages`` and ``threshold_rules``.

Batch jobs compute windows, metrics and alerts over the whole table at once.
Streaming jobs replay the table through Structured Streaming in arrival
order and return the final state of the stream's output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.rows import combine_single_rows
from keelson.jobs.common import fresh_dir
from keelson.operators import dashboards, windows
from keelson.operators.alerts import alert_incidents, load_rules, threshold_alerts
from keelson.operators.funnel import session_funnel
from keelson.operators.lateness import too_late_events
from keelson.sources.messages import EVENT_COLUMNS, classify_messages, decode_messages, spread_for_parsing
from keelson.sources.replay import ReplaySource
from keelson.sources.tables import read_table
from keelson.streaming.archive import EventArchive
from keelson.streaming.final_alerts import FinalWindowAlerts
from keelson.streaming.metrics_job import MetricStreamJob, StreamLayout

RECENT_CUTOFF = 1773013200.0
SERIES_METRIC = "conversion_rate"
TILE_METRICS = ("events_per_minute", "conversion_rate", "cart_rate")
REPLAY_SLICES = 8
DECODED_SCHEMA = ("msg_offset BIGINT, event_id STRING, user_id STRING, session_id STRING, event_type STRING, "
                  "event_time TIMESTAMP, payload STRING, reason STRING, outcome STRING")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, root, "event_messages"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    events, _ = decode_messages(_messages(spark, root))
    return events


def decode_events_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decode every message in one pass that writes accepted events and the
    quarantine of rejected messages side by side; returns the stored events."""
    target = out_dir or fresh_dir(spark, "decoded")
    classified = classify_messages(_messages(spark, root))
    accepted = F.col("_reason").isNull()
    (classified.select("msg_offset", *EVENT_COLUMNS, F.when(~accepted, F.col("payload")).alias("payload"),
                       F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
                       F.col("_reason").alias("reason"))
     .write.mode("overwrite").partitionBy("outcome").parquet(target))
    stored = spark.read.schema(DECODED_SCHEMA).parquet(target)
    return stored.where("outcome = 'accepted'").select("msg_offset", *EVENT_COLUMNS)


def rejected_messages_job(spark: SparkSession, root: str) -> DataFrame:
    _, rejected = decode_messages(_messages(spark, root))
    return rejected


def tumbling_windows_job(spark: SparkSession, root: str, width_seconds: int = 60) -> DataFrame:
    return windows.tumbling_windows(_events(spark, root), width_seconds)


def window_metrics_job(spark: SparkSession, root: str, width_seconds: int = 60) -> DataFrame:
    return windows.window_metrics(_events(spark, root), width_seconds)


def hourly_window_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_metrics(_events(spark, root), 3600)


def threshold_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    rules = load_rules(read_table(spark, root, "threshold_rules"))
    return threshold_alerts(windows.window_metrics(_events(spark, root)), rules)


def alert_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of consecutive windows merged into incidents."""
    return alert_incidents(threshold_alerts_job(spark, root), load_rules(read_table(spark, root, "threshold_rules")))


def session_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions a day go from page view to cart to purchase."""
    return session_funnel(_events(spark, root))


def recent_metrics_job(spark: SparkSession, root: str, cutoff: float = RECENT_CUTOFF) -> DataFrame:
    return dashboards.recent_metrics(windows.window_metrics(_events(spark, root)), cutoff)


def metric_series_job(spark: SparkSession, root: str, metric: str = SERIES_METRIC) -> DataFrame:
    return dashboards.metric_series(windows.window_metrics(_events(spark, root)), metric)


def latest_metric_values_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.latest_metric_values(windows.window_metrics(_events(spark, root)), TILE_METRICS)


def latest_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.latest_metrics(windows.window_metrics(_events(spark, root)), 500)


def latest_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.latest_alerts(threshold_alerts_job(spark, root), 100)


# ------------------------------------------------------------------ streaming

def replay_stream(spark: SparkSession, root: str, out_dir: str | None = None, slices: int = REPLAY_SLICES,
                  width_seconds: int = 60, horizon_windows: int = 30, with_rules: bool = True,
                  outputs: tuple = ("metrics", "window_counts", "quarantine")) -> MetricStreamJob:
    """Replay ``event_messages`` through the streaming metric job in arrival
    order and stop it after the last slice (with a final flush). A replay
    triggers micro-batches back to back instead of every few seconds."""
    base = out_dir or fresh_dir(spark, "stream")
    messages = read_table(spark, root, "event_messages")
    rules = load_rules(read_table(spark, root, "threshold_rules")) if with_rules else []
    replay = ReplaySource(messages, f"{base}/source", slices)
    replay.publish_next()
    job = MetricStreamJob(spark, replay.stream(spark), StreamLayout(f"{base}/out"), rules,
                          width_seconds=width_seconds, horizon_windows=horizon_windows,
                          trigger_seconds=0, outputs=outputs, no_data_batches=False).start()
    job.process_available()
    while replay.publish_next():
        job.process_available()
    job.stop(flush=True)
    return job


def stream_window_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_stream(spark, root, with_rules=False, outputs=("window_counts", "quarantine")).window_counts()


def stream_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_stream(spark, root, with_rules=False, outputs=("metrics", "quarantine")).metrics()


def stream_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_stream(spark, root, outputs=("metrics", "quarantine")).alerts()


def stream_late_data_job(spark: SparkSession, root: str, width_seconds: int = 60,
                         horizon_windows: int = 30) -> DataFrame:
    """Accepted events beyond the lateness horizon, in arrival order terms."""
    events, _ = decode_messages(_messages(spark, root), keep=("msg_offset", "arrived_at"))
    start = (F.unix_micros(F.col("window_ts")) / F.lit(1_000_000)).cast("double")
    keyed = windows.with_window(events, width_seconds).withColumn("window_start", start).drop("window_ts")
    return too_late_events(keyed, width_seconds, horizon_windows)


def stream_run_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Account for every message of a full replay in one row, stored beside the window counts.

    An event is counted if the final window counts hold it. The stream drops
    only events beyond the lateness horizon, and not always all of them.
    """
    job = replay_stream(spark, root, with_rules=False, outputs=("window_counts", "quarantine"))
    counted = job.window_counts().agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n_counted"))
    outcomes = classify_messages(_messages(spark, root)).agg(
        F.count("*").alias("n_messages"), F.count_if(F.col("_reason").isNull()).alias("n_accepted"))
    late = stream_late_data_job(spark, root).agg(F.count("*").alias("n_too_late"))
    accepted = F.col("n_accepted")
    report = combine_single_rows(counted, outcomes, late).select(
        "n_messages", "n_accepted", (F.col("n_messages") - accepted).alias("n_rejected"), "n_too_late",
        "n_counted", (accepted - F.col("n_counted")).alias("n_dropped"))
    target = f"{job.layout.root}/run_report"
    report.write.mode("overwrite").parquet(target)
    return spark.read.schema(report.schema).parquet(target)


def stream_event_archive_job(spark: SparkSession, root: str, out_dir: str | None = None,
                             slices: int = REPLAY_SLICES) -> DataFrame:
    """Replay the messages in arrival order into the event archive, one run per slice."""
    base = out_dir or fresh_dir(spark, "event_archive")
    replay = ReplaySource(read_table(spark, root, "event_messages"), f"{base}/source", slices)
    archive = EventArchive(spark, f"{base}/archive")
    while replay.publish_next():
        archive.take_available(replay.stream(spark))
    return archive.read()


def final_window_alerts_job(spark: SparkSession, root: str, out_dir: str | None = None, slices: int = REPLAY_SLICES) -> DataFrame:
    """Replay the messages in arrival order and return the alerts of finished windows."""
    base = out_dir or fresh_dir(spark, "final_alerts")
    messages = read_table(spark, root, "event_messages").select("msg_offset", "payload", "arrived_at")
    replay = ReplaySource(messages, f"{base}/source", slices)
    alerts = FinalWindowAlerts(spark, f"{base}/alerts", load_rules(read_table(spark, root, "threshold_rules")))
    while replay.publish_next():
        alerts.take_available(replay.stream(spark))
    return alerts.alerts()


def stream_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of final metric rows and of distinct alerts over them, with gates."""
    job = replay_stream(spark, root, with_rules=False, outputs=("metrics", "quarantine"))
    metric_rows = job.metrics()
    rules = load_rules(read_table(spark, root, "threshold_rules"))
    alerts = threshold_alerts(metric_rows, rules).select("ts", "metric").distinct()
    both = combine_single_rows(metric_rows.agg(F.count(F.lit(1)).alias("n_metric_rows")),
                               alerts.agg(F.count(F.lit(1)).alias("n_alerts")))
    return both.select(F.col("n_metric_rows").cast("bigint").alias("n_metric_rows"),
                       F.col("n_alerts").cast("bigint").alias("n_alerts"),
                       (F.col("n_metric_rows") > 0).alias("metrics_ok"),
                       (F.col("n_alerts") > 0).alias("alerts_ok"))


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over event_messages and threshold_rules.
# Times are handled as epoch microseconds, so no session time zone is involved.

DECODED_MESSAGES_SQL = r"""
SELECT msg_offset, payload, reason, event_id, user_id, session_id, event_type, micros
FROM (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN et_kind IS NULL OR et_kind <> 'VARCHAR' OR ts_kind IS NULL OR ts_kind = 'NULL' THEN 'missing_field'
         WHEN micros IS NULL THEN 'bad_timestamp' END AS reason
  FROM (
    SELECT *,
      CASE WHEN ts_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(round(TRY_CAST(json_extract(payload, '$.event_ts')::VARCHAR AS DECIMAL(38,9)) * 1000000) AS BIGINT)
           WHEN ts_kind = 'VARCHAR' AND iso_local IS NOT NULL
             THEN epoch_us(TRY_CAST(replace(iso_local, 'T', ' ') AS TIMESTAMP))
                  - CASE WHEN iso_zone IN ('', 'Z') THEN 0
                         ELSE (CASE WHEN left(iso_zone, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(iso_zone, 2, 2) AS BIGINT) * 3600
                                 + CAST(substr(iso_zone, 5, 2) AS BIGINT) * 60) * 1000000 END
      END AS micros
    FROM (
      SELECT *,
        CASE WHEN regexp_matches(ts_text, '^\s*\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\s*$')
             THEN regexp_extract(ts_text, '(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)', 1) END AS iso_local,
        regexp_extract(ts_text, '(Z|[+-]\d{2}:\d{2})\s*$', 1) AS iso_zone
      FROM (
        SELECT msg_offset, payload, is_obj,
          CASE WHEN is_obj THEN json_type(payload, '$.event_type') END AS et_kind,
          CASE WHEN is_obj THEN json_type(payload, '$.event_ts') END AS ts_kind,
          CASE WHEN is_obj AND json_type(payload, '$.event_ts') = 'VARCHAR'
               THEN json_extract_string(payload, '$.event_ts') END AS ts_text,
          CASE WHEN is_obj THEN json_extract_string(payload, '$.event_id') END AS event_id,
          CASE WHEN is_obj THEN json_extract_string(payload, '$.user_id') END AS user_id,
          CASE WHEN is_obj THEN json_extract_string(payload, '$.session_id') END AS session_id,
          CASE WHEN is_obj AND json_type(payload, '$.event_type') = 'VARCHAR'
               THEN json_extract_string(payload, '$.event_type') END AS event_type
        FROM (
          SELECT msg_offset, payload,
            coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj
          FROM event_messages)))))
"""

DECODE_EVENTS_SQL = f"""
SELECT msg_offset, event_id, user_id, session_id, event_type, make_timestamp(micros) AS event_time
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT msg_offset, payload, reason FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""


def window_metrics_sql(width_seconds: int) -> str:
    """Reference SQL for the long-form metrics over windows of ``width_seconds``."""
    return f"""
WITH ev AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
agg AS (
  SELECT CAST(floor(micros / {width_seconds * 1_000_000}.0) AS BIGINT) * {width_seconds} AS ws,
         count(*) AS total,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views
  FROM ev GROUP BY 1)
SELECT CAST(ws AS DOUBLE) AS window_start, CAST(ws + {width_seconds} AS DOUBLE) AS window_end,
       'events_per_minute' AS metric, total / {width_seconds / 60.0} AS value FROM agg
UNION ALL
SELECT CAST(ws AS DOUBLE), CAST(ws + {width_seconds} AS DOUBLE), 'conversion_rate',
       CASE WHEN page_views = 0 THEN 0.0 ELSE purchases / page_views END FROM agg
"""


WINDOW_METRICS_SQL = window_metrics_sql(60)
HOURLY_WINDOW_METRICS_SQL = window_metrics_sql(3600)

TUMBLING_WINDOWS_SQL = f"""
WITH ev AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
tc AS (SELECT CAST(floor(micros / 60000000.0) AS BIGINT) * 60 AS ws, event_type, count(*) AS n
       FROM ev GROUP BY 1, 2),
known(t) AS (VALUES ('page_view'), ('session_start'), ('add_to_cart'), ('purchase')),
filled AS (
  SELECT ws, event_type, n FROM tc
  UNION ALL
  SELECT w.ws, k.t, 0 FROM (SELECT DISTINCT ws FROM tc) w CROSS JOIN known k
  WHERE NOT EXISTS (SELECT 1 FROM tc WHERE tc.ws = w.ws AND tc.event_type = k.t))
SELECT CAST(ws AS DOUBLE) AS window_start, CAST(ws + 60 AS DOUBLE) AS window_end, sum(n) AS total,
       map_from_entries(list(struct_pack(k := event_type, v := n))) AS counts
FROM filled GROUP BY ws
"""

THRESHOLD_ALERTS_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL})
SELECT m.window_end AS ts, m.metric, m.value, r.threshold,
       m.metric || '=' || printf('%.4f', m.value) || ' breached threshold ('
       || CASE r.op WHEN 'gt' THEN '>' WHEN 'ge' THEN '>=' WHEN 'lt' THEN '<' ELSE '<=' END
       || ' ' || CAST(r.threshold AS VARCHAR) || ')' AS message
FROM m JOIN threshold_rules r ON r.metric = m.metric
WHERE CASE r.op WHEN 'gt' THEN m.value > r.threshold WHEN 'ge' THEN m.value >= r.threshold
                WHEN 'lt' THEN m.value < r.threshold ELSE m.value <= r.threshold END
"""

RECENT_METRICS_SQL = f"""
SELECT * FROM ({WINDOW_METRICS_SQL}) WHERE window_start >= {RECENT_CUTOFF}
ORDER BY window_start DESC, metric
"""

METRIC_SERIES_SQL = f"""
SELECT window_start, strftime(make_timestamp(CAST(window_start * 1000000 AS BIGINT)), '%H:%M:%S') AS label, value
FROM ({WINDOW_METRICS_SQL}) WHERE metric = 'conversion_rate' ORDER BY window_start
"""

LATEST_METRIC_VALUES_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL}),
names(metric) AS (VALUES ('events_per_minute'), ('conversion_rate'), ('cart_rate'))
SELECT n.metric, coalesce((SELECT arg_max(value, window_start) FROM m WHERE m.metric = n.metric), 0.0) AS value
FROM names n
"""

LATEST_METRICS_SQL = f"""
SELECT * FROM ({WINDOW_METRICS_SQL}) ORDER BY window_start DESC, metric LIMIT 500
"""

LATEST_ALERTS_SQL = f"""
SELECT * FROM ({THRESHOLD_ALERTS_SQL}) ORDER BY ts DESC, metric LIMIT 100
"""

FINAL_WINDOW_ALERTS_SQL = f"""
WITH ev AS (SELECT CAST(floor(micros / 60000000.0) AS BIGINT) * 60 AS ws, event_type, arrived_at, msg_offset
            FROM ({DECODED_MESSAGES_SQL}) JOIN (SELECT msg_offset, arrived_at FROM event_messages) USING (msg_offset) WHERE reason IS NULL),
placed AS (SELECT *, max(ws) OVER (ORDER BY arrived_at, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM ev),
agg AS (SELECT ws, count(*) AS total, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
               count(*) FILTER (WHERE event_type = 'page_view') AS page_views
        FROM placed WHERE newest IS NULL OR ws >= newest - 1800 GROUP BY ws),
m AS (SELECT ws, 'events_per_minute' AS metric, CAST(total AS DOUBLE) AS value FROM agg
      UNION ALL SELECT ws, 'conversion_rate', CASE WHEN page_views = 0 THEN 0.0 ELSE purchases / page_views END FROM agg)
SELECT CAST(ws + 60 AS DOUBLE) AS ts, m.metric, m.value, r.threshold,
       m.metric || '=' || printf('%.4f', m.value) || ' breached threshold ('
       || CASE r.op WHEN 'gt' THEN '>' WHEN 'ge' THEN '>=' WHEN 'lt' THEN '<' ELSE '<=' END
       || ' ' || CAST(r.threshold AS VARCHAR) || ')' AS message
FROM m JOIN threshold_rules r ON r.metric = m.metric
WHERE ws < (SELECT max(ws) FROM ev) - 1800
  AND CASE r.op WHEN 'gt' THEN m.value > r.threshold WHEN 'ge' THEN m.value >= r.threshold
                WHEN 'lt' THEN m.value < r.threshold ELSE m.value <= r.threshold END
"""

ALERT_INCIDENTS_SQL = f"""
WITH runs AS (SELECT *, ts - 60 * row_number() OVER (PARTITION BY metric ORDER BY ts) AS run FROM ({THRESHOLD_ALERTS_SQL}))
SELECT metric, min(ts) - 60 AS started_at, max(ts) AS ended_at, count(*) AS n_windows,
       CASE WHEN any_value(op) IN ('lt', 'le') THEN min(value) ELSE max(value) END AS worst_value,
       any_value(runs.threshold) AS threshold
FROM runs JOIN threshold_rules USING (metric) GROUP BY metric, run
"""

SESSION_FUNNEL_SQL = f"""
WITH ev AS (SELECT session_id, CAST(event_time AS DATE) AS date, event_type, event_time AS t
            FROM ({DECODE_EVENTS_SQL}) WHERE session_id IS NOT NULL),
viewed AS (SELECT session_id, date, min(t) AS t FROM ev WHERE event_type = 'page_view' GROUP BY ALL),
carted AS (SELECT session_id, date, min(ev.t) AS t FROM ev JOIN viewed v USING (session_id, date)
           WHERE event_type = 'add_to_cart' AND ev.t >= v.t GROUP BY ALL),
purchased AS (SELECT DISTINCT session_id, date FROM ev JOIN carted c USING (session_id, date)
              WHERE event_type = 'purchase' AND ev.t >= c.t)
SELECT date, count(*) AS n_visits, count(v.session_id) AS n_viewed, count(c.session_id) AS n_carted,
       count(p.session_id) AS n_purchased
FROM (SELECT DISTINCT session_id, date FROM ev) e
LEFT JOIN viewed v USING (session_id, date) LEFT JOIN carted c USING (session_id, date)
LEFT JOIN purchased p USING (session_id, date) GROUP BY date
"""

STREAM_EVENT_ARCHIVE_SQL = f"""
SELECT msg_offset, event_id, user_id, session_id, event_type, event_time, CAST(event_time AS DATE) AS event_date
FROM ({DECODE_EVENTS_SQL}) JOIN (SELECT msg_offset, arrived_at FROM event_messages) USING (msg_offset)
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_offset) = 1
"""
