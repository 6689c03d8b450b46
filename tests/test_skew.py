"""Marts and joins where one user and one day hold a large share of the rows.

The tables are made up for the test: user 7 sends 40% of the events and
places 40% of the orders, one day carries a third of the orders, events and
orders repeat as identical copies, and some user ids are NULL or unknown.
Every result is checked against a plain Python computation over the same rows.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from keelson.operators import datatests, marts
from keelson.operators.joins import hot_keys, split_skew_join
from keelson.sources.loads import RAW_SCHEMAS

HOT_USER = 7
HOT_DAY = dt.date(2026, 3, 4)
STATUSES = ["completed", " Completed", "placed", "refunded", None]
TYPES = ["page_view", "add_to_cart", " Purchase", None]


def _made_up_rows(seed=11):
    rnd = random.Random(seed)
    users = [(u, dt.date(2026, 3, 1) + dt.timedelta(days=u % 6), "us", "free") for u in range(1, 41)]
    events, orders = [], []
    for i in range(3000):
        user = HOT_USER if rnd.random() < 0.4 else rnd.choice([None, 99, *range(1, 41)])
        ts = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 10))
        row = (i, user, rnd.choice(TYPES), ts, f"s{rnd.randrange(50)}")
        events.append(row)
        if rnd.random() < 0.05:
            events.append(row)
    for i in range(1500):
        user = HOT_USER if rnd.random() < 0.4 else rnd.choice([None, 99, *range(1, 41)])
        day = HOT_DAY if rnd.random() < 0.34 else dt.date(2026, 3, 1) + dt.timedelta(days=rnd.randrange(10))
        ts = dt.datetime.combine(day, dt.time(rnd.randrange(24), rnd.randrange(60)))
        row = (i, user, Decimal(rnd.randrange(1, 100000)) / 100, ts, rnd.choice(STATUSES))
        orders.append(row)
        if rnd.random() < 0.05:
            orders.append(row)
    return users, events, orders


@pytest.fixture(scope="module")
def skewed(spark):
    users, events, orders = _made_up_rows()
    frames = {
        "app_users": spark.createDataFrame(users, RAW_SCHEMAS["app_users"]),
        "web_events": spark.createDataFrame(events, RAW_SCHEMAS["web_events"]).repartition(6),
        "shop_orders": spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]).repartition(6),
    }
    return frames, (users, events, orders)


def _norm(value):
    return None if value is None else value.strip(" ").lower()


def test_hot_user_is_found(skewed):
    frames, _ = skewed
    assert hot_keys(frames["web_events"], "user_id", min_share=0.2) == [HOT_USER]


def test_daily_active_users_under_skew(skewed):
    frames, (_, events, _) = skewed
    want = defaultdict(set)
    for _, user, _, ts, _ in events:
        want[ts.date()]
        if user is not None:
            want[ts.date()].add(user)
    got = {r.date: r.dau for r in marts.daily_active_users(frames["web_events"]).collect()}
    assert got == {d: len(s) for d, s in want.items()}


def test_revenue_by_day_under_skew(skewed):
    frames, (_, _, orders) = skewed
    seen, want = set(), defaultdict(lambda: [Decimal("0"), 0])
    for order_id, _, amount, ts, status in orders:
        if _norm(status) == "completed" and order_id not in seen:
            seen.add(order_id)
            want[ts.date()][0] += amount
            want[ts.date()][1] += 1
    got = {r.date: (r.revenue, r.n_orders) for r in marts.revenue_by_day(frames["shop_orders"]).collect()}
    assert got == {d: (v[0], v[1]) for d, v in want.items()}


def test_dim_users_under_skew(skewed):
    frames, (users, events, orders) = skewed
    got = {r.user_id: r for r in marts.dim_users(frames["app_users"], frames["web_events"],
                                                 frames["shop_orders"]).collect()}
    assert set(got) == {u[0] for u in users}
    hot = got[HOT_USER]
    hot_events = [e for e in events if e[1] == HOT_USER]
    assert hot.n_events == len({e[0] for e in hot_events})
    assert (hot.first_event_ts, hot.last_event_ts) == (min(e[3] for e in hot_events), max(e[3] for e in hot_events))
    done = {o[0]: o[2] for o in orders if o[1] == HOT_USER and _norm(o[4]) == "completed"}
    assert (hot.n_completed_orders, hot.lifetime_revenue) == (len(done), sum(done.values()))


@pytest.mark.parametrize("hot", [None, []])
def test_events_before_signup_under_skew(skewed, hot):
    frames, (users, events, _) = skewed
    signup = {u[0]: u[1] for u in users}
    want = set()
    for event_id, user, _, ts, _ in events:
        first = signup.get(user)
        if first is None or ts.date() < first:
            want.add((event_id, user, ts.date(), first))
    got = datatests.events_before_signup(frames["app_users"], frames["web_events"], hot=hot).collect()
    rows = [(r.event_id, r.user_id, r.event_date, r.signup_date) for r in got]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_split_skew_join_keeps_every_row_once(skewed, spark):
    frames, (users, events, _) = skewed
    lookup = frames["app_users"].select("user_id", "signup_date")
    joined = split_skew_join(frames["web_events"], lookup, "user_id", "left", min_share=0.2)
    signup = {u[0]: u[1] for u in users}
    got = sorted((r.event_id, r.signup_date) for r in joined.select("event_id", "signup_date").collect())
    assert got == sorted((e[0], signup.get(e[1])) for e in events)
