"""Data-quality jobs over ``orders_clean``, ``orders_drifted``, the raw warehouse
tables and the stored ``check_results`` history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import stable_dir
from keelson.operators import drift, history
from keelson.operators.checks import CheckPlan, CheckSpec, register_check
from keelson.operators.scoring import run_summary, table_scores
from keelson.plans.quality import (backfill_runs, expectation_checks, quality_run, run_expectation, run_suite,
                                   scored_results)
from keelson.sources.tables import read_table

NOW = "2026-03-31T12:00:00Z"
RUN_ID = "run-2026-03-31"
RUN_TS = "2026-04-01T00:00:00Z"
MONITORED = ("orders_clean", "orders_drifted")
BASELINE_TABLE = "orders_clean"
SUITE_COLUMNS = ("table_name", "column_name", "check_name", "passed", "score", "severity", "detail")

# The standard suite for a monitored order table.
ORDERS_SCHEMA = {"id": "int", "amount": "float", "quantity": "int", "status": "string", "created_at": "datetime"}
STANDARD_CHECKS = (
    {"type": "schema_check", "severity": "critical"},
    {"type": "null_check", "column": "amount", "threshold": 0.0, "severity": "warning"},
    {"type": "range_check", "column": "amount", "min": 0, "max": 10000, "threshold": 1.0, "severity": "warning"},
    {"type": "range_check", "column": "quantity", "min": 1, "max": 10, "threshold": 1.0, "severity": "info"},
    {"type": "freshness_check", "column": "created_at", "max_age_hours": 48, "severity": "warning"},
    {"type": "drift_check", "column": "amount", "bins": 10, "threshold": 0.2,
     "baseline_table": BASELINE_TABLE, "severity": "warning"},
)


def orders_expectation(table: str, checks=STANDARD_CHECKS) -> dict:
    return {"table": table, "timestamp_column": "created_at", "schema": ORDERS_SCHEMA, "checks": list(checks)}


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in MONITORED}


def _baselines(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {BASELINE_TABLE: tables[BASELINE_TABLE]}


def _single_check(spark: SparkSession, root: str, checks, extra=()) -> DataFrame:
    tables = _tables(spark, root)
    out, cache = None, {}
    for name in MONITORED:
        part = run_expectation(tables[name], orders_expectation(name, checks), NOW, _baselines(tables), cache)
        out = part if out is None else out.unionByName(part)
    return out.select(*SUITE_COLUMNS[:6], *extra, "detail")


def schema_check_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_check(spark, root, [STANDARD_CHECKS[0]])


def null_check_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_check(spark, root, [STANDARD_CHECKS[1]])


def range_check_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_check(spark, root, [STANDARD_CHECKS[2], STANDARD_CHECKS[3]])


def freshness_check_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_check(spark, root, [STANDARD_CHECKS[4]],
                         extra=[F.col("metrics")["age_hours"].alias("age_hours")])


def drift_check_job(spark: SparkSession, root: str) -> DataFrame:
    return _single_check(spark, root, [STANDARD_CHECKS[5]],
                         extra=[F.col("metrics")["psi"].alias("psi"), F.col("metrics")["ks"].alias("ks")])


def expectation_suite_job(spark: SparkSession, root: str, table: str = "orders_drifted") -> DataFrame:
    tables = _tables(spark, root)
    suite = run_expectation(tables[table], orders_expectation(table), NOW, _baselines(tables))
    return suite.select("ordinal", *SUITE_COLUMNS)


def _all_results(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    out, cache = None, {}
    for name in MONITORED:
        part = run_expectation(tables[name], orders_expectation(name), NOW, _baselines(tables), cache)
        out = part if out is None else out.unionByName(part)
    return out


def table_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return table_scores(_all_results(spark, root), MONITORED)


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(_all_results(spark, root), MONITORED)


def quality_run_job(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    """Run both suites under one run id, append to the history and return the stored rows."""
    tables = _tables(spark, root)
    target = history_dir or stable_dir(spark, "quality_history", root)
    stored, _summary = quality_run([(tables[t], orders_expectation(t)) for t in MONITORED],
                                   RUN_ID, RUN_TS, NOW, target, _baselines(tables))
    return stored


# ---------------------------------------------------------------- custom check

def allowed_values_check(df: DataFrame, spec: CheckSpec, ctx) -> CheckPlan:
    """Share of non-NULL values that, trimmed of spaces and lower-cased, are in
    ``values``; passes when the share is at least ``threshold`` (default 1.0)."""
    col = spec.column
    if col not in df.columns:
        return CheckPlan(result=lambda a: {"passed": F.lit(False), "score": F.lit(0.0),
                                           "detail": F.lit(f"{ctx.table} has no column {col}")})
    allowed = [str(v) for v in spec.params.get("values", [])]
    threshold = float(spec.params.get("threshold", 1.0))
    v = F.lower(F.trim(F.col(col).cast("string")))

    def result(a):
        n, good = a("values"), a("allowed")
        share = F.when(n > 0, good / n).otherwise(F.lit(1.0))
        return {"passed": share >= F.lit(threshold), "score": share,
                "detail": F.format_string(f"%d of %d values of '{col}' allowed (share %.4f)", good, n, share)}

    return CheckPlan(aggregates={"values": F.count(v), "allowed": F.count_if(v.isin(allowed))}, result=result)


def custom_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Register a user check type and run it with the standard suite; scored like
    the built-in checks."""
    register_check("allowed_values_check", allowed_values_check, "info")
    checks = list(STANDARD_CHECKS) + [{"type": "allowed_values_check", "column": "status",
                                       "values": ["placed", "shipped", "delivered", "cancelled",
                                                  "completed", "refunded", "pending"],
                                       "threshold": 0.99, "severity": "info"}]
    tables = _tables(spark, root)
    out, cache = None, {}
    for name in MONITORED:
        part = run_expectation(tables[name], orders_expectation(name, checks), NOW, _baselines(tables), cache)
        out = part if out is None else out.unionByName(part)
    return scored_results(out).select("ordinal", *SUITE_COLUMNS, "table_score")


# ---------------------------------------------------------- raw warehouse suites

RAW_NOW = "2026-03-31T00:00:00Z"


def _raw_suite(df: DataFrame, table: str, checks) -> DataFrame:
    suite = run_suite(df, table, expectation_checks({"table": table, "checks": checks}), RAW_NOW)
    return scored_results(suite).select("ordinal", "column_name", "check_name", "passed", "score",
                                                 "severity", "detail", "table_score")


RAW_ORDER_CHECKS = (
    {"type": "schema_check", "severity": "critical",
     "columns": {"order_id": "int", "user_id": "int", "amount": "float", "order_ts": "datetime", "status": "string"}},
    {"type": "null_check", "column": "amount", "threshold": 0.0, "severity": "warning"},
    {"type": "range_check", "column": "amount", "min": 0, "max": 10000, "threshold": 1.0, "severity": "warning"},
    {"type": "freshness_check", "column": "order_ts", "max_age_hours": 48, "severity": "warning"},
)


def raw_orders_quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    return _raw_suite(read_table(spark, root, "shop_orders"), "shop_orders", RAW_ORDER_CHECKS)


def quality_backfill_job(spark: SparkSession, root: str, baseline_start: str = "2026-03-01",
                         baseline_end: str = "2026-03-07", history_dir: str | None = None) -> DataFrame:
    """Check each day of shop orders after the baseline week; one summary row per day's run."""
    orders = read_table(spark, root, "shop_orders")
    day = F.col("order_ts").cast("date")
    baseline = orders.where(day.between(F.lit(baseline_start).cast("date"), F.lit(baseline_end).cast("date")))
    drift_from_baseline = {"type": "drift_check", "column": "amount", "bins": 10, "threshold": 0.2,
                           "baseline_table": "baseline_week", "severity": "warning"}
    return backfill_runs(orders.where(day > F.lit(baseline_end).cast("date")),
                         {"table": "shop_orders", "checks": [*RAW_ORDER_CHECKS, drift_from_baseline]}, day,
                         {"baseline_week": baseline}, history_dir or stable_dir(spark, "backfill_history", root))


def raw_events_quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    checks = [
        {"type": "schema_check", "severity": "critical",
         "columns": {"event_id": "int", "user_id": "int", "event_type": "string", "event_ts": "datetime",
                     "session_id": "string"}},
        {"type": "null_check", "column": "user_id", "threshold": 0.0, "severity": "warning"},
        {"type": "null_check", "column": "session_id", "threshold": 0.01, "severity": "info"},
        {"type": "freshness_check", "column": "event_ts", "max_age_hours": 48, "severity": "warning"},
    ]
    return _raw_suite(read_table(spark, root, "web_events"), "web_events", checks)


# ------------------------------------------------------------------ drift jobs

def _samples(spark: SparkSession, root: str):
    tables = _tables(spark, root)
    return (drift.numeric_values(tables["orders_clean"], "amount"),
            drift.numeric_values(tables["orders_drifted"], "amount"))


def empirical_cdf_job(spark: SparkSession, root: str) -> DataFrame:
    base, _ = _samples(spark, root)
    return drift.empirical_cdf(base)


def drift_bins_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = _samples(spark, root)
    return drift.drift_bins(base, cur, 10)


def psi_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = _samples(spark, root)
    stats = drift.drift_stats(base, cur, 10)
    return stats.select(F.when(F.coalesce("n_current", F.lit(0)) > 0, F.col("psi"))
                        .otherwise(F.lit(0.0)).alias("psi"))


def ks_statistic_job(spark: SparkSession, root: str) -> DataFrame:
    base, cur = _samples(spark, root)
    ks = drift.ks_by_group(cur, base)
    return ks.select(F.coalesce("ks", F.lit(0.0)).alias("ks"))


def daily_amount_drift_job(spark: SparkSession, root: str, baseline_start: str = "2026-03-01",
                           baseline_end: str = "2026-03-07", bins: int = 10,
                           threshold: float = 0.2) -> DataFrame:
    """PSI and KS of each day's order amounts after the baseline week against it."""
    orders = read_table(spark, root, "shop_orders")
    distinct_orders = (orders.select("order_id", F.col("order_ts").cast("date").alias("date"), "amount")
                       .dropDuplicates(["order_id"]))
    values = drift.numeric_values(distinct_orders, "amount", keep=("date",))
    lo, hi = F.lit(baseline_start).cast("date"), F.lit(baseline_end).cast("date")
    baseline = values.where((F.col("date") >= lo) & (F.col("date") <= hi)).select("x")
    current = values.where(F.col("date") > hi)
    stats = drift.drift_stats(baseline, current, bins, by=["date"])
    return stats.select("date", F.col("n_current").cast("bigint").alias("n_current"), "psi", "ks",
                        (F.col("psi") <= F.lit(threshold)).alias("passed"))


# ------------------------------------------------------------- history queries

def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "check_results")


def normalize_results_job(spark: SparkSession, root: str) -> DataFrame:
    return history.normalize_results(_history(spark, root))


def latest_run_job(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_run(_history(spark, root))


def run_results_job(spark: SparkSession, root: str) -> DataFrame:
    return history.run_results(_history(spark, root))


def failing_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return history.failing_checks(_history(spark, root))


def run_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return history.run_scores(_history(spark, root))


def score_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return history.score_trends(_history(spark, root))


def score_trend_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return history.score_trend_pivot(_history(spark, root), MONITORED)


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the history queries, over check_results.

LATEST_RUN_SQL = """
SELECT run_id, run_ts FROM check_results ORDER BY run_ts DESC, run_id DESC LIMIT 1
"""

NORMALIZE_RESULTS_SQL = """
SELECT run_id, run_ts, table_name, column_name, check_name, passed,
       least(1.0, greatest(0.0, score)) + 0.0 AS score,
       CASE WHEN severity IN ('info', 'warning', 'critical') THEN severity ELSE 'warning' END AS severity,
       detail, table_score
FROM check_results
"""

RUN_RESULTS_SQL = f"""
SELECT * FROM check_results WHERE run_id = (SELECT run_id FROM ({LATEST_RUN_SQL}))
ORDER BY table_name, check_name, column_name
"""

FAILING_CHECKS_SQL = f"""
SELECT table_name, column_name, check_name, severity, score, detail FROM check_results
WHERE run_id = (SELECT run_id FROM ({LATEST_RUN_SQL})) AND NOT passed
"""

RUN_SCORES_SQL = f"""
SELECT DISTINCT table_name, table_score, run_ts FROM check_results
WHERE run_id = (SELECT run_id FROM ({LATEST_RUN_SQL}))
"""

SCORE_TRENDS_SQL = """
SELECT run_id, run_ts, table_name, max(table_score) AS table_score FROM check_results
GROUP BY run_id, run_ts, table_name ORDER BY run_ts
"""

SCORE_TREND_PIVOT_SQL = """
SELECT run_ts,
       max(table_score) FILTER (WHERE table_name = 'orders_clean') AS orders_clean,
       max(table_score) FILTER (WHERE table_name = 'orders_drifted') AS orders_drifted
FROM check_results GROUP BY run_ts
"""


# Reference SQL for the drift jobs. The quantile probabilities are written out
# as the doubles k * 0.1, which is what the jobs use.

_QS = ", ".join(repr(q) for q in drift.quantile_probabilities(10))

_SAMPLES_SQL = """
b AS (SELECT CAST(amount AS DOUBLE) + 0.0 AS x FROM orders_clean WHERE amount IS NOT NULL AND NOT isnan(amount)),
c AS (SELECT CAST(amount AS DOUBLE) + 0.0 AS x FROM orders_drifted WHERE amount IS NOT NULL AND NOT isnan(amount))
"""

_EDGES_SQL = f"""
raw_edges AS (SELECT list_sort(list_distinct(quantile_cont(x, [{_QS}]))) AS e FROM b),
edges AS (
  SELECT CASE WHEN len(e) < 2 THEN ['-inf'::DOUBLE, 'inf'::DOUBLE]
              ELSE list_concat(['-inf'::DOUBLE], e[2:len(e) - 1], ['inf'::DOUBLE]) END AS e
  FROM raw_edges)
"""

EMPIRICAL_CDF_SQL = f"""
WITH {_SAMPLES_SQL}, v AS (SELECT x, count(*) AS n FROM b GROUP BY x)
SELECT x AS value, sum(n) OVER (ORDER BY x) / sum(n) OVER () AS cdf FROM v
"""

DRIFT_BINS_SQL = f"""
WITH {_SAMPLES_SQL}, {_EDGES_SQL},
bins AS (SELECT i - 1 AS bin, e[i] AS lower, e[i + 1] AS upper FROM edges, range(1, len(e)) t(i))
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       (SELECT count(*) FROM b WHERE b.x >= lower AND b.x < upper) AS expected,
       (SELECT count(*) FROM c WHERE c.x >= lower AND c.x < upper) AS actual
FROM bins
"""

PSI_SQL = f"""
WITH {_SAMPLES_SQL}, d AS ({DRIFT_BINS_SQL.replace('WITH ' + _SAMPLES_SQL + ',', 'WITH', 1)}),
t AS (SELECT sum(expected) AS ne, sum(actual) AS na FROM d)
SELECT CASE WHEN (SELECT ne FROM t) = 0 OR (SELECT na FROM t) = 0 THEN 0.0 ELSE
  sum((greatest(actual / (SELECT na FROM t), 1e-6) - greatest(expected / (SELECT ne FROM t), 1e-6))
      * ln(greatest(actual / (SELECT na FROM t), 1e-6) / greatest(expected / (SELECT ne FROM t), 1e-6))) END AS psi
FROM d
"""

KS_STATISTIC_SQL = f"""
WITH {_SAMPLES_SQL},
u AS (SELECT x, 1 AS wb, 0 AS wc FROM b UNION ALL SELECT x, 0, 1 FROM c),
cum AS (SELECT x, sum(wb) OVER w / (SELECT count(*) FROM b) AS fb, sum(wc) OVER w / (SELECT count(*) FROM c) AS fc
        FROM u WINDOW w AS (ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CASE WHEN (SELECT count(*) FROM b) = 0 OR (SELECT count(*) FROM c) = 0 THEN 0.0
            ELSE max(abs(fb - fc)) END AS ks FROM cum
"""

DAILY_AMOUNT_DRIFT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, CAST(order_ts AS DATE) AS d, CAST(amount AS DOUBLE) + 0.0 AS x
           FROM shop_orders WHERE amount IS NOT NULL),
b AS (SELECT x FROM o WHERE d BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'),
c AS (SELECT d, x FROM o WHERE d > DATE '2026-03-07'),
{_EDGES_SQL},
bins AS (SELECT i - 1 AS bin, e[i] AS lower, e[i + 1] AS upper FROM edges, range(1, len(e)) t(i)),
days AS (SELECT d, count(*) AS n FROM c GROUP BY d),
exp AS (SELECT bin, lower, upper, (SELECT count(*) FROM b WHERE b.x >= lower AND b.x < upper) AS n FROM bins),
act AS (SELECT days.d, bins.bin, (SELECT count(*) FROM c WHERE c.d = days.d AND c.x >= bins.lower AND c.x < bins.upper) AS n
        FROM days CROSS JOIN bins),
psi AS (
  SELECT act.d, sum((greatest(act.n / days.n, 1e-6) - greatest(exp.n / (SELECT count(*) FROM b), 1e-6))
                    * ln(greatest(act.n / days.n, 1e-6) / greatest(exp.n / (SELECT count(*) FROM b), 1e-6))) AS psi
  FROM act JOIN exp USING (bin) JOIN days USING (d) GROUP BY act.d),
u AS (SELECT days.d, b.x, 1 AS wb, 0 AS wc FROM days CROSS JOIN b UNION ALL SELECT d, x, 0, 1 FROM c),
cum AS (SELECT d, sum(wb) OVER w / (SELECT count(*) FROM b) AS fb,
               sum(wc) OVER w / max(days.n) OVER (PARTITION BY d) AS fc
        FROM u JOIN days USING (d)
        WINDOW w AS (PARTITION BY d ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks AS (SELECT d, max(abs(fb - fc)) AS ks FROM cum GROUP BY d)
SELECT days.d AS date, days.n AS n_current, psi.psi, ks.ks, psi.psi <= 0.2 AS passed
FROM days JOIN psi USING (d) JOIN ks USING (d)
"""
