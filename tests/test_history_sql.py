"""History queries against their reference SQL."""

import pytest

from keelson.jobs import quality as Q
from tests.reference import assert_matches

CASES = [
    (Q.latest_run_job, Q.LATEST_RUN_SQL, False),
    (Q.normalize_results_job, Q.NORMALIZE_RESULTS_SQL, False),
    (Q.run_results_job, Q.RUN_RESULTS_SQL, False),
    (Q.failing_checks_job, Q.FAILING_CHECKS_SQL, False),
    (Q.run_scores_job, Q.RUN_SCORES_SQL, False),
    (Q.score_trends_job, Q.SCORE_TRENDS_SQL, False),
    (Q.score_trend_pivot_job, Q.SCORE_TREND_PIVOT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql, ordered=ordered)


def test_run_results_are_ordered(spark, data_root):
    rows = Q.run_results_job(spark, f"{data_root}/sf0.01").collect()
    keys = [(r.table_name, r.check_name, r.column_name) for r in rows]
    assert keys == sorted(keys)
