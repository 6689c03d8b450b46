"""Rolling reports from day summaries against exact counts over all rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.jobs import warehouse
from keelson.plans.day_summaries import ActiveUserSummaries, AmountSummaries

DAY = dt.timedelta(days=1)


def exact_psi(baseline, current, bins=10):
    base = np.sort(baseline)
    edges = np.unique(np.quantile(base, np.linspace(0, 1, bins + 1)))[1:-1]
    shares = [np.maximum(np.bincount(np.searchsorted(edges, side, side="right"), minlength=len(edges) + 1) / len(side), 1e-6)
              for side in (current, base)]
    return float(((shares[0] - shares[1]) * np.log(shares[0] / shares[1])).sum())


def exact_ks(a, b):
    points = np.union1d(a, b)
    return float(np.abs(np.searchsorted(np.sort(a), points, "right") / len(a) - np.searchsorted(np.sort(b), points, "right") / len(b)).max())


def test_rolling_users_are_close_to_exact(spark, data_root):
    root = f"{data_root}/sf0.01"
    events = spark.read.parquet(f"{root}/web_events.parquet").select(F.col("event_ts").cast("date"), "user_id").distinct().collect()
    users = {}
    for date, user in events:
        users.setdefault(date, set()).update([user] if user is not None else [])
    found = {r["date"]: r for r in warehouse.rolling_active_users_job(spark, root).collect()}
    assert set(found) == set(users)
    for date, row in found.items():
        for span in (7, 28):
            exact = len(set().union(*(users.get(date - DAY * k, set()) for k in range(span))))
            assert row[f"active_{span}d"] == pytest.approx(exact, rel=0.03)


def test_a_new_day_needs_no_earlier_events(spark, out_dir):
    def events(rows):
        return spark.createDataFrame([(k, user, "click", dt.datetime(2026, 3, day), "s") for k, (day, user) in enumerate(rows)],
                                     "event_id BIGINT, user_id BIGINT, event_type STRING, event_ts TIMESTAMP_NTZ, session_id STRING")
    summaries = ActiveUserSummaries(spark, f"{out_dir}/users")
    assert summaries.rolling().isEmpty()
    for rows in ([(1, 1), (1, 2)], [(5, 2), (5, 3)], [(9, None)], [(5, 2), (1, 7)], [(20, 4)]):
        summaries.add(events(rows))
    found = {r["date"].day: (r["active_7d"], r["active_28d"]) for r in summaries.rolling().collect()}
    assert found == {1: (3, 3), 5: (4, 4), 9: (2, 4), 20: (1, 5)}


def test_rolling_drift_is_close_to_exact(spark, data_root):
    root = f"{data_root}/sf0.01"
    orders = (spark.read.parquet(f"{root}/shop_orders.parquet").where("amount IS NOT NULL")
              .select("order_id", F.col("order_ts").cast("date"), F.col("amount").cast("double")).distinct().collect())
    amounts = {}
    for _, date, amount in orders:
        amounts.setdefault(date, []).append(amount)
    found = {r["date"]: r for r in warehouse.rolling_amount_drift_job(spark, root).collect()}
    assert set(found) == {d for d in amounts if any(d - DAY * k in amounts for k in range(1, 8))}
    for date, row in found.items():
        baseline = sum((amounts.get(date - DAY * k, []) for k in range(1, 8)), [])
        assert (row["n_current"], row["n_baseline"]) == (len(amounts[date]), len(baseline))
        assert row["ks"] == pytest.approx(exact_ks(amounts[date], baseline), abs=0.02)
        assert row["psi"] == pytest.approx(exact_psi(baseline, amounts[date]), abs=0.1)
        assert row["passed"] == (row["psi"] <= 0.2)


def test_drift_of_few_and_equal_amounts(spark, out_dir):
    def orders(day, *amounts):
        return spark.createDataFrame([(day * 100 + k, 1, a, dt.datetime(2026, 3, day), "placed") for k, a in enumerate(amounts)],
                                     "order_id BIGINT, user_id BIGINT, amount DOUBLE, order_ts TIMESTAMP_NTZ, status STRING")
    summaries = AmountSummaries(spark, f"{out_dir}/amounts")
    summaries.add(orders(1, 5.0, 5.0, 5.0))
    summaries.add(orders(2, 5.0, None).union(orders(2, 5.0)))
    summaries.add(orders(3, 7.0, 9.0))
    summaries.add(orders(3, 7.0))
    summaries.add(orders(20, 1.0))
    rows = {r["date"].day: tuple(r)[1:] for r in summaries.drift().collect()}
    assert rows == {2: (1, 3, 0.0, 0.0, True), 3: (1, 4, 1.0, 0.0, True)}
    assert not any(math.isnan(r[3]) for r in rows.values())
