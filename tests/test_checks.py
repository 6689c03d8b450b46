"""Quality checks on small hand-made tables, including every degenerate case."""

import math

import pytest
from pyspark.sql import functions as F

from keelson.operators.checks import CheckContext, CheckSpec, drift_check
from keelson.operators.scoring import run_summary, table_scores
from keelson.plans.quality import expectation_checks, run_expectation, run_suite

NOW = "2026-03-31T12:00:00Z"


def one(spark, rows, ddl, spec, now=NOW, baselines=None):
    df = spark.createDataFrame(rows, ddl)
    out = run_suite(df, "t", [spec], now, baselines).collect()
    assert len(out) == 1
    return out[0]


def test_null_check_cases(spark):
    r = one(spark, [(1.0,), (None,), (3.0,), (None,)], "x double", CheckSpec("null_check", "x", {"threshold": 0.1}))
    assert (r.passed, r.score) == (False, 0.5)
    rows = [(float(i),) for i in range(9)] + [(None,)]
    r = one(spark, rows, "x double", CheckSpec("null_check", "x", {"threshold": 0.2}))
    assert r.passed and math.isclose(r.score, 0.9)
    r = one(spark, [(1.0,), (float("nan"),)], "x double", CheckSpec("null_check", "x", {}))
    assert (r.passed, r.score) == (False, 0.5)


@pytest.mark.parametrize("rows,threshold,expected", [
    ([], 0.0, (True, 1.0)),                       # empty table
    ([(None,), (None,)], 0.0, (False, 0.0)),      # all NULL
    ([(None,), (None,)], 1.0, (True, 0.0)),       # all NULL, threshold 1
])
def test_null_check_degenerate(spark, rows, threshold, expected):
    r = one(spark, rows, "x double", CheckSpec("null_check", "x", {"threshold": threshold}))
    assert (r.passed, r.score) == expected


def test_missing_column_fails_every_check(spark):
    for kind in ("null_check", "range_check", "freshness_check"):
        r = one(spark, [(1.0,)], "x double", CheckSpec(kind, "nope", {"min": 0, "max": 1}))
        assert (r.passed, r.score) == (False, 0.0), kind


def test_drift_check_on_a_missing_column_fails_in_every_group(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 4.0)], "day int, x double")
    for by, groups in (((), [()]), (("day",), [(1,), (2,)])):
        plan = drift_check(df, CheckSpec("drift_check", "nope", {"baseline": [1.0]}), CheckContext("t", by=by))
        rows = plan.frame.select(*by, "passed", "score").collect()
        assert sorted(tuple(r) for r in rows) == [(*group, False, 0.0) for group in groups]


def test_range_check_cases(spark):
    r = one(spark, [(-5,), (20,), (30,), (500,)], "x int", CheckSpec("range_check", "x", {"min": 0, "max": 100}))
    assert (r.passed, r.score) == (False, 0.5)
    r = one(spark, [(10,), (None,), (30,), (None,)], "x int", CheckSpec("range_check", "x", {"min": 0, "max": 100}))
    assert (r.passed, r.score) == (True, 1.0)
    r = one(spark, [(-1000,), (0,), (5000,)], "x int", CheckSpec("range_check", "x", {"min": 0}))
    assert not r.passed and math.isclose(r.score, 2 / 3)
    r = one(spark, [], "x int", CheckSpec("range_check", "x", {"min": 0, "max": 1}))
    assert (r.passed, r.score) == (True, 1.0)
    r = one(spark, [("a",), ("5",), (None,)], "x string", CheckSpec("range_check", "x", {"min": 0, "max": 10}))
    assert (r.passed, r.score) == (True, 1.0)


@pytest.mark.parametrize("hours_old,expected", [(2, (True, 1.0)), (30, (False, 0.75)), (36, (False, 0.5)),
                                                (100, (False, 0.0)), (-5, (True, 1.0))])
def test_freshness_linear_decay(spark, hours_old, expected):
    df = spark.sql(f"SELECT timestamp_micros(unix_micros(TIMESTAMP'2026-03-31 12:00:00+00:00') "
                   f"- {hours_old} * 3600000000) AS ts")
    r = run_suite(df, "t", [CheckSpec("freshness_check", "ts", {"max_age_hours": 24})], NOW).collect()[0]
    assert (r.passed, round(r.score, 9)) == expected
    assert math.isclose(r.metrics["age_hours"], hours_old)


def test_freshness_without_values_fails(spark):
    for rows in ([], [(None,)]):
        r = one(spark, rows, "ts timestamp", CheckSpec("freshness_check", "ts", {}))
        assert (r.passed, r.score) == (False, 0.0)


def test_freshness_reads_wall_clock_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-31 10:00:00' AS ts")
    r = run_suite(df, "t", [CheckSpec("freshness_check", "ts", {"max_age_hours": 1})], NOW).collect()[0]
    assert math.isclose(r.metrics["age_hours"], 2.0)


def test_schema_check(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    r = run_suite(df, "t", [CheckSpec("schema_check", None, {"columns": {"id": "int", "name": "string", "x": "float"}})]).collect()[0]
    assert (r.passed, round(r.score, 6), r.severity, r.column_name) == (False, round(2 / 3, 6), "critical", "")
    r = run_suite(df, "t", [CheckSpec("schema_check", None, {"columns": {"id": "string", "name": "string", "ID": "int"}})]).collect()[0]
    assert round(r.score, 6) == round(1 / 3, 6)
    r = run_suite(df, "t", [CheckSpec("schema_check", None, {"columns": ["id", "name"]})]).collect()[0]
    assert (r.passed, r.score) == (True, 1.0)
    r = run_suite(df, "t", [CheckSpec("schema_check", None, {"columns": {}})]).collect()[0]
    assert (r.passed, r.score) == (True, 1.0)
    r = run_suite(df, "t", [CheckSpec("schema_check", None, {"columns": {"id": "float", "name": "any"}})]).collect()[0]
    assert r.passed


def test_unknown_check_type_is_a_failed_warning(spark):
    df = spark.createDataFrame([(1,)], "x int")
    r = run_suite(df, "t", [CheckSpec("nonsense", "x", {})]).collect()[0]
    assert (r.passed, r.score, r.severity) == (False, 0.0, "warning")


def test_drift_check_cases(spark):
    base = spark.createDataFrame([(float(i),) for i in range(100)], "x double")
    same = spark.createDataFrame([(float(i),) for i in range(100)], "amount double")
    r = one(spark, [(float(i),) for i in range(100)], "amount double",
            CheckSpec("drift_check", "amount", {"baseline": base}))
    assert (r.passed, r.score) == (True, 1.0) and r.metrics["psi"] == 0.0 and r.metrics["ks"] == 0.0
    far = [(float(i),) for i in range(1000, 1100)]
    r = one(spark, far, "amount double", CheckSpec("drift_check", "amount", {"baseline": base}))
    assert not r.passed and r.score == 0.0 and r.metrics["ks"] == 1.0
    r = one(spark, [(None,)], "amount double", CheckSpec("drift_check", "amount", {"baseline": base}))
    assert (r.passed, r.score) == (True, 1.0) and "psi" not in r.metrics
    empty = spark.createDataFrame([], "x double")
    r = one(spark, [(1.0,)], "amount double", CheckSpec("drift_check", "amount", {"baseline": empty}))
    assert (r.passed, r.score) == (True, 1.0)
    r = one(spark, [(1.0,)], "amount double", CheckSpec("drift_check", "amount", {"baseline": [1.0, 2.0, 3.0]}))
    assert "3 baseline and 1 current" in r.detail
    r = one(spark, [(float(i),) for i in range(100)], "amount double",
            CheckSpec("drift_check", "amount", {"baseline_table": same}))
    assert (r.passed, r.score) == (True, 1.0)


def test_fused_suite_equals_separate_checks(spark, sf001):
    df = spark.read.parquet(f"{sf001}/orders_drifted.parquet")
    specs = [CheckSpec("null_check", "amount", {}), CheckSpec("range_check", "amount", {"min": 0, "max": 10000}),
             CheckSpec("range_check", "quantity", {"min": 1, "max": 10}, "info"),
             CheckSpec("freshness_check", "created_at", {"max_age_hours": 48})]
    fused = [(r.check_name, r.column_name, r.passed, r.score) for r in run_suite(df, "t", specs, NOW).orderBy("ordinal").collect()]
    single = [tuple(run_suite(df, "t", [s], NOW).select("check_name", "column_name", "passed", "score").first())
              for s in specs]
    assert fused == single


def test_fused_suite_scans_the_table_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/orders_drifted.parquet")
    specs = [CheckSpec("null_check", "amount", {}), CheckSpec("range_check", "amount", {"min": 0, "max": 10000}),
             CheckSpec("freshness_check", "created_at", {"max_age_hours": 48})]
    plan = run_suite(df, "t", specs, NOW)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scores_weighting(spark):
    ddl = "table_name string, passed boolean, score double, severity string"
    res = spark.createDataFrame([("t", True, 1.0, "critical"), ("t", True, 1.0, "warning"),
                                 ("t", False, 0.5, "warning"), ("t", False, 0.0, "info")], ddl)
    assert table_scores(res).first().table_score == 75.0
    s = run_summary(res, ["t", "empty"]).first()
    assert (s.total_checks, s.failed_checks, s.passed_checks) == (4, 2, 2)
    assert s.scores == {"t": 75.0, "empty": 100.0}
    a = spark.createDataFrame([("a", True, 0.0, "critical"), ("a", True, 1.0, "info"),
                               ("b", True, 1.0, "critical"), ("b", True, 0.0, "info")], ddl)
    got = {r.table_name: r.table_score for r in table_scores(a).collect()}
    assert got == {"a": 25.0, "b": 75.0}


def test_score_from_per_check_results(spark):
    ddl = "table_name string, passed boolean, score double, severity string"
    res = spark.createDataFrame([("d", False, 1.0, "critical"), ("d", False, 0.92, "warning"),
                                 ("d", False, 849 / 920, "warning"), ("d", True, 1.0, "info"),
                                 ("d", False, 0.0, "warning"), ("d", False, 0.0, "warning")], ddl)
    assert table_scores(res).first().table_score == 64.0471


def test_clamped_scores_and_unknown_severity_weight(spark):
    ddl = "table_name string, passed boolean, score double, severity string"
    res = spark.createDataFrame([("t", True, 1.2, "error"), ("t", True, -0.0, "info")], ddl)
    assert table_scores(res).first().table_score == round(100 * 2 / 3, 4)


def test_expectation_defaults(spark):
    specs = expectation_checks({"table": "t", "timestamp_column": "ts", "schema": {"a": "int"},
                                "checks": [{"type": "schema_check"}, {"type": "freshness_check"}]})
    assert specs[0].params["columns"] == {"a": "int"} and specs[1].column == "ts"
    specs = expectation_checks({"table": "t", "checks": [{"type": "freshness_check"}]})
    assert specs[0].column == "created_at"
    with pytest.raises(ValueError):
        expectation_checks({"checks": []})


def test_suite_results_never_collect_rows(spark, sf001):
    df = spark.read.parquet(f"{sf001}/orders_clean.parquet")
    out = run_expectation(df, {"table": "orders_clean", "checks": [{"type": "null_check", "column": "amount"}]}, NOW)
    assert out.where(F.col("passed")).count() == 1


def test_psi_from_counts(spark):
    from keelson.operators.drift import psi_from_counts

    same = spark.createDataFrame([(i, 10, 10) for i in range(4)], "bin int, expected long, actual long")
    assert psi_from_counts(same).first().psi == 0.0
    flipped = spark.createDataFrame([(0, 40, 10), (1, 30, 20), (2, 20, 30), (3, 10, 40)],
                                    "bin int, expected long, actual long")
    assert psi_from_counts(flipped).first().psi > 0.2
    empty_side = spark.createDataFrame([(0, 0, 5), (1, 0, 5)], "bin int, expected long, actual long")
    assert psi_from_counts(empty_side).first().psi == 0.0
