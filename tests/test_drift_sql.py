"""Drift jobs against their reference SQL."""

import pytest

from keelson.jobs import quality as Q
from tests.reference import assert_matches

CASES = [
    (Q.empirical_cdf_job, Q.EMPIRICAL_CDF_SQL),
    (Q.drift_bins_job, Q.DRIFT_BINS_SQL),
    (Q.psi_job, Q.PSI_SQL),
    (Q.ks_statistic_job, Q.KS_STATISTIC_SQL),
    (Q.daily_amount_drift_job, Q.DAILY_AMOUNT_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_drift_job_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql, tol=1e-9)
