"""Warehouse jobs against their reference SQL, on regular and odd tables."""

import pytest

from keelson.jobs import warehouse as W
from tests.reference import assert_matches

CASES = [
    (W.stg_users_job, W.STG_USERS_SQL),
    (W.stg_events_job, W.STG_EVENTS_SQL),
    (W.stg_orders_job, W.STG_ORDERS_SQL),
    (W.daily_active_users_job, W.DAILY_ACTIVE_USERS_SQL),
    (W.revenue_by_day_job, W.REVENUE_BY_DAY_SQL),
    (W.user_event_rollup_job, W.USER_EVENT_ROLLUP_SQL),
    (W.user_order_rollup_job, W.USER_ORDER_ROLLUP_SQL),
    (W.signup_retention_job, W.SIGNUP_RETENTION_SQL),
    (W.incremental_daily_marts_job, W.INCREMENTAL_DAILY_MARTS_SQL),
    (W.day_snapshot_job, W.DAY_SNAPSHOT_SQL),
    (W.test_not_null_job, W.TEST_NOT_NULL_SQL),
    (W.test_unique_job, W.TEST_UNIQUE_SQL),
    (W.test_accepted_values_job, W.TEST_ACCEPTED_VALUES_SQL),
    (W.test_accepted_range_job, W.TEST_ACCEPTED_RANGE_SQL),
    (W.test_relationships_job, W.TEST_RELATIONSHIPS_SQL),
    (W.events_before_signup_job, W.EVENTS_BEFORE_SIGNUP_SQL),
    (W.assert_dau_job, W.ASSERT_DAU_SQL),
    (W.assert_revenue_job, W.ASSERT_REVENUE_SQL),
    (W.custom_sql_test_job, W.CUSTOM_SQL_TEST_SQL),
    (W.raw_full_refresh_load_job, W.RAW_FULL_REFRESH_LOAD_SQL),
    (W.segment_revenue_job, W.SEGMENT_REVENUE_SQL),
    (W.visit_revenue_job, W.VISIT_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql)
