"""The streaming jobs over the stored messages agree with their batch forms."""

import pytest

from keelson.jobs import stream
from keelson.operators import drift
from keelson.plans.quality import HISTORY_COLUMNS, read_history, write_history
from keelson.session import new_run_dir
from keelson.sources.messages import decode_messages


def late_windows(spark, root):
    return {r["window_start"] for r in stream.stream_late_data_job(spark, root).select("window_start").distinct().collect()}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("slices", [2, 12])
def test_every_breach_is_stored_once(spark, small, slices):
    late = late_windows(spark, small)
    stored = [(r["ts"], r["metric"]) for r in stream.replay_stream(spark, small, slices=slices, outputs=("metrics",)).alerts().collect()]
    wanted = {(r["ts"], r["metric"]) for r in stream.threshold_alerts_job(spark, small).collect() if r["ts"] not in late}
    assert len(stored) == len(set(stored))
    assert wanted and wanted <= set(stored)


def test_window_counts_agree_with_the_batch_form(spark, small):
    late = late_windows(spark, small)

    def on_time(df):
        return {r["window_start"]: (r["total"], dict(r["counts"])) for r in df.collect() if r["window_start"] not in late}
    batch = on_time(stream.tumbling_windows_job(spark, small))
    assert batch and on_time(stream.stream_window_counts_job(spark, small)) == batch


def test_run_report_accounts_for_every_message(spark, small):
    report = stream.stream_run_report_job(spark, small).first()
    messages = spark.read.parquet(f"{small}/event_messages.parquet").count()
    assert report["n_messages"] == messages == report["n_accepted"] + report["n_rejected"]
    assert report["n_counted"] + report["n_dropped"] == report["n_accepted"]
    assert 0 <= report["n_dropped"] <= report["n_too_late"]


def test_health_gate_sees_metrics_and_alerts(spark, small):
    health = stream.stream_health_job(spark, small).first()
    assert health["metrics_ok"] and health["alerts_ok"]


GOOD = '{"event_type":"a","event_ts":1}'
# Made up for the test: payloads that a lenient parser takes for the object at their start.
BAD = [GOOD + " x", GOOD + GOOD, f"{GOOD},{GOOD}", "{'event_type':'a','event_ts':1}", f"[{GOOD}]", "null", '"a"', "", None]


def test_only_one_whole_json_object_is_accepted(spark):
    rows = spark.createDataFrame(list(enumerate([GOOD, f" {GOOD}\n", *BAD])), "msg_offset long, payload string")
    accepted, rejected = decode_messages(rows)
    assert sorted(r["msg_offset"] for r in accepted.collect()) == [0, 1]
    assert {r["payload"] for r in rejected.collect()} == set(BAD)


@pytest.mark.parametrize("payloads, accepted", [([GOOD], 1), (["x"], 0), ([], 0)])
def test_decoding_survives_tables_of_one_kind(spark, out_dir, payloads, accepted):
    rows = [(i, 0, "k", p) for i, p in enumerate(payloads)]
    (spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key string, payload string")
     .write.parquet(f"{out_dir}/event_messages.parquet"))
    assert stream.decode_events_job(spark, out_dir).count() == accepted


def test_cdf_gap_is_zero_without_a_sample(spark):
    none, some = spark.createDataFrame([], "x double"), spark.createDataFrame([(1.0,), (2.0,)], "x double")
    for current, baseline in ((some, none), (none, some), (none, none)):
        assert [r["ks"] or 0.0 for r in drift.ks_by_group(current, baseline).collect()] in ([0.0], [])


def test_history_keeps_run_ids_and_earlier_runs(spark):
    folder = new_run_dir(spark, "history-test")

    def run(run_id, score):
        rows = spark.sql(f"""SELECT '{run_id}' run_id, TIMESTAMP'2026-04-01 00:00:00' run_ts, 't' table_name, '' column_name,
            'c' check_name, true passed, {score}D score, 'info' severity, '' detail, 1D table_score""")
        write_history(rows.select(*HISTORY_COLUMNS), folder)
        return {(r["run_id"], r["score"]) for r in read_history(spark, folder).collect()}
    assert run("00123", 0.5) == {("00123", 0.5)}
    assert run("7", 0.25) == {("00123", 0.5), ("7", 0.25)}
    assert run("7", 0.75) == {("00123", 0.5), ("7", 0.75)}
