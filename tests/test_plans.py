"""Physical plans: no Python in the hot path, filters and projections at the scan."""

import pytest

from keelson.jobs import quality as Q
from keelson.jobs import stream as S
from keelson.jobs import warehouse as W

BATCH_JOBS = [
    W.stg_users_job, W.stg_events_job, W.stg_orders_job, W.daily_active_users_job,
    W.approx_daily_active_users_job, W.revenue_by_day_job, W.user_event_rollup_job, W.user_order_rollup_job,
    W.day_snapshot_job, W.test_not_null_job, W.test_unique_job, W.test_accepted_values_job,
    W.test_accepted_range_job, W.test_relationships_job, W.events_before_signup_job, W.assert_dau_job,
    W.assert_revenue_job, W.custom_sql_test_job,
    S.rejected_messages_job, S.tumbling_windows_job, S.window_metrics_job, S.hourly_window_metrics_job,
    S.threshold_alerts_job, S.recent_metrics_job, S.metric_series_job, S.latest_metric_values_job,
    S.latest_metrics_job, S.latest_alerts_job, S.stream_late_data_job,
    Q.schema_check_job, Q.null_check_job, Q.range_check_job, Q.freshness_check_job, Q.drift_check_job,
    Q.expectation_suite_job, Q.table_scores_job, Q.run_summary_job, Q.empirical_cdf_job, Q.drift_bins_job,
    Q.psi_job, Q.ks_statistic_job, Q.daily_amount_drift_job, Q.normalize_results_job, Q.latest_run_job,
    Q.run_results_job, Q.failing_checks_job, Q.run_scores_job, Q.score_trends_job, Q.score_trend_pivot_job,
    Q.raw_orders_quality_suite_job, Q.raw_events_quality_suite_job,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_day_snapshot_pushes_the_day_range(spark, sf001):
    plan = plan_of(W.day_snapshot_job(spark, sf001))
    assert "GreaterThanOrEqual(event_ts,2026-03-11T00:00)" in plan
    assert "GreaterThanOrEqual(order_ts,2026-03-11T00:00)" in plan


def test_drift_reads_one_column_with_pushed_null_filter(spark, sf001):
    plan = plan_of(Q.psi_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount)]" in plan
    assert "ReadSchema: struct<amount:double>" in plan


def test_decode_reads_only_the_payload_column_it_needs(spark, sf001):
    plan = plan_of(S.window_metrics_job(spark, sf001))
    assert "ReadSchema: struct<payload:string>" in plan
    assert plan.count("from_json") == 1


def test_dim_users_aggregates_before_joining(spark, sf001, out_dir):
    from keelson.operators.marts import dim_users
    from keelson.sources.tables import read_table
    df = dim_users(*(read_table(spark, sf001, t) for t in ("app_users", "web_events", "shop_orders")))
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    first_join = logical.index("Join LeftOuter")
    assert "Aggregate" in logical[first_join:]


def test_table_scores_do_not_plan_the_checks_twice(spark, sf001):
    from keelson.plans.quality import run_expectation, scored_results
    from keelson.sources.tables import read_table

    tables = {t: read_table(spark, sf001, t) for t in Q.MONITORED}
    results = run_expectation(tables["orders_drifted"], Q.orders_expectation("orders_drifted"), Q.NOW,
                              {Q.BASELINE_TABLE: tables[Q.BASELINE_TABLE]})
    scans = plan_of(results).count("FileScan")
    assert scans > 0 and plan_of(scored_results(results)).count("FileScan") == scans
