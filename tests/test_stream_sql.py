"""Batch stream jobs against their reference SQL."""

import pytest

from keelson.jobs import stream as S
from tests.reference import assert_matches

CASES = [
    (S.decode_events_job, S.DECODE_EVENTS_SQL, False),
    (S.rejected_messages_job, S.REJECTED_MESSAGES_SQL, False),
    (S.tumbling_windows_job, S.TUMBLING_WINDOWS_SQL, False),
    (S.window_metrics_job, S.WINDOW_METRICS_SQL, False),
    (S.hourly_window_metrics_job, S.HOURLY_WINDOW_METRICS_SQL, False),
    (S.threshold_alerts_job, S.THRESHOLD_ALERTS_SQL, False),
    (S.alert_incidents_job, S.ALERT_INCIDENTS_SQL, False),
    (S.session_funnel_job, S.SESSION_FUNNEL_SQL, False),
    (S.stream_event_archive_job, S.STREAM_EVENT_ARCHIVE_SQL, False),
    (S.recent_metrics_job, S.RECENT_METRICS_SQL, True),
    (S.metric_series_job, S.METRIC_SERIES_SQL, True),
    (S.latest_metric_values_job, S.LATEST_METRIC_VALUES_SQL, False),
    (S.latest_metrics_job, S.LATEST_METRICS_SQL, True),
    (S.latest_alerts_job, S.LATEST_ALERTS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql, ordered=ordered)
