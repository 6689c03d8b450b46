"""Warehouse marts: daily active users, revenue by day, user rollups, the user
dimension and a one-day control snapshot.

Rows sharing an ``event_id`` or ``order_id`` are identical copies; the marts
that count events or orders de-duplicate on that id first, a shuffle on a
near-unique key that spreads evenly. Aggregation always happens before the
join to users, so a heavy user never multiplies rows in a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.rows import combine_single_rows, ntz_literal
from keelson.operators.staging import stg_events, stg_orders, stg_users

COMPLETED = "completed"
REVENUE_TYPE = "decimal(14,2)"


def daily_active_users(events: DataFrame) -> DataFrame:
    """``(date, dau)``: exact distinct non-NULL users per calendar day.

    Spark plans the distinct count as two aggregations; the first one is keyed
    by ``(date, user_id)`` and combines map-side, so a user holding a large
    share of the events still contributes one row per partition and day.
    """
    return (stg_events(events)
            .groupBy(F.col("event_date").alias("date"))
            .agg(F.count_distinct("user_id").alias("dau")))


def approx_daily_active_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """``(date, approx_dau)`` from a HyperLogLog++ sketch per day.

    The sketch is a fixed-size buffer merged map-side, so no per-user state is
    shuffled. ``relative_sd`` 0.01 keeps days well inside a 5% error bound.
    """
    return (stg_events(events)
            .groupBy(F.col("event_date").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("approx_dau")))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Distinct completed orders ``(order_id, user_id, amount, order_date)``."""
    return (stg_orders(orders)
            .where(F.col("status") == COMPLETED)
            .select("order_id", "user_id", "amount", "order_date")
            .dropDuplicates(["order_id"]))


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """``(date, revenue, n_orders)`` over completed orders; refunds are ignored.

    The status filter runs before the de-duplicating shuffle, so only completed
    orders move.
    """
    return (completed_orders(orders)
            .groupBy(F.col("order_date").alias("date"))
            .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                 F.count(F.lit(1)).alias("n_orders")))


def user_event_rollup(events: DataFrame) -> DataFrame:
    """Per user: distinct events and first and last event time."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("event_id").alias("n_events"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts")))


def user_order_rollup(orders: DataFrame) -> DataFrame:
    """Per user: completed-order count and lifetime revenue (0.00 if none)."""
    distinct_orders = (stg_orders(orders)
                       .where(F.col("user_id").isNotNull())
                       .select("order_id", "user_id", "amount", "status")
                       .dropDuplicates(["order_id"]))
    done = F.col("status") == COMPLETED
    return (distinct_orders.groupBy("user_id")
            .agg(F.count_if(done).alias("n_completed_orders"),
                 F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0))
                 .cast(REVENUE_TYPE).alias("lifetime_revenue")))


def dim_users(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user of ``users`` with activity and revenue.

    A user exported more than once keeps one of its rows whole. The two
    rollups are aggregated on ``user_id`` before the left joins, so all three
    inputs arrive hash-partitioned on the join key and no row fans out.
    """
    base = stg_users(users).dropDuplicates(["user_id"])
    joined = (base.join(user_event_rollup(events), "user_id", "left")
              .join(user_order_rollup(orders), "user_id", "left"))
    return joined.select(
        "user_id", "signup_date", "country", "plan",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        "first_event_ts", "last_event_ts",
        F.coalesce("n_completed_orders", F.lit(0)).cast("bigint").alias("n_completed_orders"),
        F.coalesce("lifetime_revenue", F.lit(0)).cast(REVENUE_TYPE).alias("lifetime_revenue"),
    )


def day_snapshot(users: DataFrame, events: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Control totals for one day from raw rows, plus raw row counts.

    The day filter is a range on the raw timestamp, so it reaches the Parquet
    scan. An empty day yields zeros rather than no row.
    """
    start = dt.date.fromisoformat(day)
    lo, hi = ntz_literal(start.isoformat()), ntz_literal((start + dt.timedelta(days=1)).isoformat())
    in_day_events = events.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi))
    in_day_orders = orders.where((F.col("order_ts") >= lo) & (F.col("order_ts") < hi))
    done = (stg_orders(in_day_orders).where(F.col("status") == COMPLETED)
            .select("order_id", "amount").dropDuplicates(["order_id"]))
    return combine_single_rows(
        in_day_events.agg(F.count_distinct("user_id").alias("dau")),
        done.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                 F.count(F.lit(1)).alias("n_orders")),
        users.agg(F.count(F.lit(1)).alias("n_users")),
        events.agg(F.count(F.lit(1)).alias("n_events")),
        orders.agg(F.count(F.lit(1)).alias("n_orders_total")),
    ).select(F.lit(start).alias("date"), "dau", "revenue", "n_orders",
             "n_users", "n_events", "n_orders_total")


def signup_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """``(cohort_week, week_number, cohort_size, n_active, retention)``.

    Users form cohorts by the Monday of their signup week. Week 0 is a user's
    signup day and the six days after it. Events shrink to one row per user
    and day before they meet the users, so a heavy user joins few rows.
    """
    signups = (stg_users(users).groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
               .where("user_id IS NOT NULL AND signup_date IS NOT NULL")
               .withColumn("cohort_week", F.trunc("signup_date", "week")))
    active_days = stg_events(events).where("user_id IS NOT NULL").select("user_id", "event_date").distinct()
    week = F.floor(F.date_diff("event_date", "signup_date") / F.lit(7)).cast("int")
    active = (active_days.join(signups, "user_id").where("event_date >= signup_date")
              .groupBy("cohort_week", week.alias("week_number"))
              .agg(F.count_distinct("user_id").alias("n_active")))
    sizes = signups.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def segment_revenue(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """``(level, country, plan, n_users, n_active, n_buyers, n_orders, revenue)``
    for all users, by country, by plan and by both.

    A user whose rows disagree gets the smallest country and plan. Events and
    orders shrink to one row per user before the joins, and the four levels are
    grouped in one pass. Users without a country are a group of their own,
    which the grouping id tells from the subtotals.
    """
    known = (stg_users(users).where("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.min("country").alias("country"), F.min("plan").alias("plan")))
    active = events.where("user_id IS NOT NULL").select("user_id").distinct().withColumn("active", F.lit(1))
    level = F.grouping_id()
    return (known.join(active, "user_id", "left").join(user_order_rollup(orders), "user_id", "left")
            .groupingSets([[], ["country"], ["plan"], ["country", "plan"]], "country", "plan")
            .agg(level.alias("_level"), F.count("user_id").alias("n_users"), F.count("active").alias("n_active"),
                 F.count_if(F.col("n_completed_orders") > 0).alias("n_buyers"),
                 F.coalesce(F.sum("n_completed_orders"), F.lit(0)).alias("n_orders"),
                 F.coalesce(F.sum("lifetime_revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
            .select(F.element_at(F.array(*[F.lit(n) for n in ("country_plan", "country", "plan", "all")]), (F.col("_level") + 1).cast("int")).alias("level"),
                    "country", "plan", "n_users", "n_active", "n_buyers", "n_orders", "revenue"))


def visit_revenue(events: DataFrame, orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(user_id, started_at, ended_at, n_events, n_orders, revenue)``, one row per visit.

    A visit is a user's events that follow each other within ``gap_minutes``.
    A completed order belongs to the visit of its user's latest event before
    it, if that is no older than the gap.

    Events at the same moment are one point of time with a count, so copies and
    bursts shrink before the sort. Visits are cut by day first: a day's points
    are put in order by one task per user and day, and only the first and last
    point of each piece take part in joining pieces over midnight, so a user
    with a large share of all events is spread over as many tasks as there are
    days. Orders are points as well, which saves a join by time.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    clicks = (events.where("user_id IS NOT NULL").select("event_id", "user_id", "event_ts").dropDuplicates(["event_id"])
              .groupBy("user_id", F.col("event_ts").alias("at")).agg(F.count(F.lit(1)).alias("n_events")))
    bought = (stg_orders(orders).where((F.col("status") == COMPLETED) & F.col("user_id").isNotNull()).dropDuplicates(["order_id"])
              .groupBy("user_id", F.col("order_ts").alias("at")).agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("amount")))
    points = clicks.join(bought, ["user_id", "at"], "full").withColumn("day", F.to_date("at"))
    click = F.when(F.col("n_events").isNotNull(), F.col("at"))
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    over_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_clicks = (points.groupBy("user_id", "day").agg(F.max(click).alias("last"))
                   .select("user_id", "day", F.max("last").over(over_days).alias("last_before")))
    placed = (points.join(last_clicks, ["user_id", "day"])
              .withColumn("previous", F.coalesce(F.max(click).over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.col("last_before"))))
    follows = F.coalesce(F.col("at") <= F.col("previous") + gap, F.lit(False))
    placed = placed.withColumn("starts", F.when(click.isNotNull() & ~follows, F.col("at"))).where(click.isNotNull() | follows)
    first_starts = (placed.groupBy("user_id", "day").agg(F.max("starts").alias("latest"))
                    .select("user_id", "day", F.max("latest").over(over_days).alias("start_before")))
    started = F.coalesce(F.max("starts").over(in_day), F.col("start_before"))
    return (placed.join(first_starts, ["user_id", "day"]).withColumn("started_at", started)
            .groupBy("user_id", "started_at")
            .agg(F.max(click).alias("ended_at"), F.sum("n_events").alias("n_events"), F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))
