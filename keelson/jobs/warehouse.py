"""Warehouse jobs over ``app_users``, ``web_events`` and ``shop_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import fresh_dir, stable_dir
from keelson.operators import datatests, marts, staging
from keelson.plans.daily_marts import DailyMarts
from keelson.plans.day_summaries import ActiveUserSummaries, AmountSummaries
from keelson.plans.warehouse import warehouse_build as run_build
from keelson.sources.loads import full_refresh_load, write_table
from keelson.sources.messages import encode_events, encode_rows
from keelson.sources.tables import read_table

REPORT_DAY = "2026-03-11"
EXPECTED_DAU = (("2026-03-11", 1000), ("2026-04-15", 10))
EXPECTED_REVENUE = (("2026-03-11", "12345.67", 400), ("2026-04-15", "0.00", 0))


def _raw(spark: SparkSession, root: str):
    return (read_table(spark, root, "app_users"), read_table(spark, root, "web_events"),
            read_table(spark, root, "shop_orders"))


def stg_users_job(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_users(read_table(spark, root, "app_users"))


def stg_events_job(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_events(read_table(spark, root, "web_events"))


def stg_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(read_table(spark, root, "shop_orders"))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_active_users(read_table(spark, root, "web_events"))


def approx_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_daily_active_users(read_table(spark, root, "web_events"))


def revenue_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_by_day(read_table(spark, root, "shop_orders"))


def user_event_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.user_event_rollup(read_table(spark, root, "web_events"))


def user_order_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.user_order_rollup(read_table(spark, root, "shop_orders"))


def dim_users_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the user dimension and store it as a mart table; returns the table."""
    users, events, orders = _raw(spark, root)
    target = f"{out_dir or stable_dir(spark, 'marts', root)}/dim_users"
    return write_table(marts.dim_users(users, events, orders), target)


def signup_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each weekly signup cohort stay active, by week after signup."""
    return marts.signup_retention(read_table(spark, root, "app_users"), read_table(spark, root, "web_events"))


def segment_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Users, activity, orders and revenue by country and plan, with subtotals and a grand total."""
    return marts.segment_revenue(*_raw(spark, root))


def visit_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits rebuilt from the click stream, with the orders that came from each."""
    _, events, orders = _raw(spark, root)
    return marts.visit_revenue(events, orders)


def incremental_daily_marts_job(spark: SparkSession, root: str, out_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Bring the daily marts up to date in several batches; returns the mart."""
    daily = DailyMarts(spark, out_dir or fresh_dir(spark, "daily_marts"))
    daily.catch_up(read_table(spark, root, "web_events"), read_table(spark, root, "shop_orders"), batches)
    return daily.read()


def rolling_active_users_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Weekly and monthly active users of every day, from one stored summary per day."""
    summaries = ActiveUserSummaries(spark, out_dir or fresh_dir(spark, "active_users"))
    summaries.add(read_table(spark, root, "web_events"))
    return summaries.rolling()


def rolling_amount_drift_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each day's order amounts against the seven days before, from one stored summary per day."""
    summaries = AmountSummaries(spark, out_dir or fresh_dir(spark, "amounts"))
    summaries.add(read_table(spark, root, "shop_orders"))
    return summaries.drift()


def day_snapshot_job(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    users, events, orders = _raw(spark, root)
    return marts.day_snapshot(users, events, orders, day)


def test_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    users, events, orders = _raw(spark, root)
    return datatests.test_not_null({"app_users": users, "web_events": events, "shop_orders": orders})


def test_unique_job(spark: SparkSession, root: str) -> DataFrame:
    users, events, orders = _raw(spark, root)
    return datatests.test_unique({"app_users": (users, "user_id"), "web_events": (events, "event_id"),
                                  "shop_orders": (orders, "order_id")})


def test_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    users, events, orders = _raw(spark, root)
    return datatests.test_accepted_values([
        (users, "plan", datatests.PLANS),
        (events, "event_type", datatests.EVENT_TYPES),
        (orders, "status", datatests.ORDER_STATUSES)])


def test_accepted_range_job(spark: SparkSession, root: str) -> DataFrame:
    _, events, orders = _raw(spark, root)
    dau = marts.daily_active_users(events)
    revenue = marts.revenue_by_day(orders)
    return datatests.test_accepted_range([(dau, "dau"), (revenue, "revenue"), (revenue, "n_orders")])


def test_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    users, events, orders = _raw(spark, root)
    return datatests.test_relationships({"web_events": events, "shop_orders": orders}, users, "user_id")


def events_before_signup_job(spark: SparkSession, root: str) -> DataFrame:
    users, events, _ = _raw(spark, root)
    return datatests.events_before_signup(users, events)


def assert_dau_job(spark: SparkSession, root: str, expected=EXPECTED_DAU) -> DataFrame:
    return datatests.assert_dau(spark, marts.daily_active_users(read_table(spark, root, "web_events")), expected)


def assert_revenue_job(spark: SparkSession, root: str, expected=EXPECTED_REVENUE) -> DataFrame:
    return datatests.assert_revenue(spark, marts.revenue_by_day(read_table(spark, root, "shop_orders")), expected)


NEGATIVE_COMPLETED_ORDERS_SQL = """
SELECT o.order_id, o.user_id, o.amount, o.order_date, r.revenue AS day_revenue
FROM {stg_orders} o
JOIN {revenue_by_day} r ON r.date = o.order_date
WHERE o.status = :status AND o.amount < :min_amount
"""


def custom_sql_test_job(spark: SparkSession, root: str, sql: str = NEGATIVE_COMPLETED_ORDERS_SQL,
                        variables: dict | None = None) -> DataFrame:
    """A user-written SQL test over named models: completed orders below a
    minimum amount, with their day's recognised revenue. It passes when it
    returns no rows."""
    _, _, orders = _raw(spark, root)
    models = {"stg_orders": staging.stg_orders(orders), "revenue_by_day": marts.revenue_by_day(orders)}
    return datatests.custom_sql_test(spark, sql, models, variables or {"status": "completed", "min_amount": 0})


def raw_full_refresh_load_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    users, events, orders = _raw(spark, root)
    target = out_dir or stable_dir(spark, "raw", root)
    return full_refresh_load(spark, {"app_users": users, "web_events": events, "shop_orders": orders}, target)


def warehouse_build_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    users, events, orders = _raw(spark, root)
    target = out_dir or stable_dir(spark, "warehouse", root)
    return run_build(spark, {"app_users": users, "web_events": events, "shop_orders": orders}, target)


def encode_events_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish web events as keyed JSON messages into a folder sink; returns the
    written messages."""
    target = out_dir or fresh_dir(spark, "encoded_events")
    encode_events(read_table(spark, root, "web_events")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("key", F.col("value"))


def publish_raw_tables_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish users, events and orders as keyed JSON messages, one topic folder per table; returns all messages."""
    target = out_dir or fresh_dir(spark, "published_tables")
    for name in ("app_users", "web_events", "shop_orders"):
        table = read_table(spark, root, name)
        encode_rows(table, key=table.columns[0]).write.mode("overwrite").parquet(f"{target}/topic={name}")
    return spark.read.schema("key STRING, value STRING, topic STRING").parquet(target).select("topic", "key", "value")


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Tests compare each job with its statement.

STG_USERS_SQL = """
SELECT user_id, signup_date, lower(trim(country, ' ')) AS country, lower(trim(plan, ' ')) AS plan
FROM app_users
"""

STG_EVENTS_SQL = """
SELECT event_id, user_id, lower(trim(event_type, ' ')) AS event_type, event_ts,
       CAST(event_ts AS DATE) AS event_date, trim(session_id, ' ') AS session_id
FROM web_events
"""

STG_ORDERS_SQL = """
SELECT order_id, user_id, CAST(amount AS DECIMAL(12,2)) AS amount, order_ts,
       CAST(order_ts AS DATE) AS order_date, lower(trim(status, ' ')) AS status
FROM shop_orders
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_ts AS DATE) AS date, count(DISTINCT user_id) AS dau
FROM web_events GROUP BY 1
"""

REVENUE_BY_DAY_SQL = """
SELECT date, CAST(sum(amount) AS DECIMAL(14,2)) AS revenue, count(*) AS n_orders
FROM (SELECT DISTINCT order_id, CAST(order_ts AS DATE) AS date, amount
      FROM shop_orders WHERE lower(trim(status, ' ')) = 'completed')
GROUP BY date
"""

USER_EVENT_ROLLUP_SQL = """
SELECT user_id, count(DISTINCT event_id) AS n_events, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ORDER_ROLLUP_SQL = """
SELECT user_id, count(*) FILTER (WHERE st = 'completed') AS n_completed_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE st = 'completed'), 0) AS DECIMAL(14,2)) AS lifetime_revenue
FROM (SELECT DISTINCT order_id, user_id, amount, lower(trim(status, ' ')) AS st
      FROM shop_orders WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

DAY_SNAPSHOT_SQL = """
WITH done AS (
  SELECT DISTINCT order_id, amount FROM shop_orders
  WHERE CAST(order_ts AS DATE) = DATE '2026-03-11' AND lower(trim(status, ' ')) = 'completed')
SELECT DATE '2026-03-11' AS date,
  (SELECT count(DISTINCT user_id) FROM web_events WHERE CAST(event_ts AS DATE) = DATE '2026-03-11') AS dau,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(14,2)) FROM done) AS revenue,
  (SELECT count(*) FROM done) AS n_orders,
  (SELECT count(*) FROM app_users) AS n_users,
  (SELECT count(*) FROM web_events) AS n_events,
  (SELECT count(*) FROM shop_orders) AS n_orders_total
"""

TEST_NOT_NULL_SQL = """
SELECT 'app_users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_null FROM app_users
UNION ALL SELECT 'app_users', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM app_users
UNION ALL SELECT 'app_users', 'country', count(*) FILTER (WHERE country IS NULL) FROM app_users
UNION ALL SELECT 'app_users', 'plan', count(*) FILTER (WHERE plan IS NULL) FROM app_users
UNION ALL SELECT 'web_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM web_events
UNION ALL SELECT 'web_events', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM web_events
UNION ALL SELECT 'web_events', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM web_events
UNION ALL SELECT 'web_events', 'event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM web_events
UNION ALL SELECT 'web_events', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM web_events
UNION ALL SELECT 'shop_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_ts', count(*) FILTER (WHERE order_ts IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'status', count(*) FILTER (WHERE status IS NULL) FROM shop_orders
"""

TEST_UNIQUE_SQL = """
SELECT 'app_users' AS table_name, user_id AS key_value, count(*) AS n_rows
FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'web_events', event_id, count(*) FROM web_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', order_id, count(*) FROM shop_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

TEST_ACCEPTED_VALUES_SQL = """
SELECT 'raw' AS layer, 'plan' AS column_name, plan AS value, count(*) AS n_rows FROM app_users
WHERE plan IS NOT NULL AND plan NOT IN ('free', 'pro', 'enterprise') GROUP BY plan
UNION ALL SELECT 'staging', 'plan', lower(trim(plan, ' ')), count(*) FROM app_users
WHERE plan IS NOT NULL AND lower(trim(plan, ' ')) NOT IN ('free', 'pro', 'enterprise') GROUP BY 3
UNION ALL SELECT 'raw', 'event_type', event_type, count(*) FROM web_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'click', 'signup', 'purchase') GROUP BY event_type
UNION ALL SELECT 'staging', 'event_type', lower(trim(event_type, ' ')), count(*) FROM web_events
WHERE event_type IS NOT NULL AND lower(trim(event_type, ' ')) NOT IN ('page_view', 'click', 'signup', 'purchase') GROUP BY 3
UNION ALL SELECT 'raw', 'status', status, count(*) FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'completed', 'refunded') GROUP BY status
UNION ALL SELECT 'staging', 'status', lower(trim(status, ' ')), count(*) FROM shop_orders
WHERE status IS NOT NULL AND lower(trim(status, ' ')) NOT IN ('placed', 'completed', 'refunded') GROUP BY 3
"""

TEST_ACCEPTED_RANGE_SQL = f"""
WITH dau AS ({DAILY_ACTIVE_USERS_SQL}), rev AS ({REVENUE_BY_DAY_SQL})
SELECT 'dau' AS column_name, date, CAST(dau AS DECIMAL(22,2)) AS value FROM dau WHERE dau < 0
UNION ALL SELECT 'revenue', date, CAST(revenue AS DECIMAL(22,2)) FROM rev WHERE revenue < 0
UNION ALL SELECT 'n_orders', date, CAST(n_orders AS DECIMAL(22,2)) FROM rev WHERE n_orders < 0
"""

TEST_RELATIONSHIPS_SQL = """
SELECT 'web_events' AS table_name, user_id, count(*) AS n_rows FROM web_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL SELECT 'shop_orders', user_id, count(*) FROM shop_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

EVENTS_BEFORE_SIGNUP_SQL = """
WITH s AS (SELECT user_id, min(signup_date) AS signup_date FROM app_users GROUP BY user_id),
     ev AS (SELECT DISTINCT event_id, user_id, CAST(event_ts AS DATE) AS event_date FROM web_events)
SELECT ev.event_id, ev.user_id, ev.event_date, s.signup_date
FROM ev LEFT JOIN s ON ev.user_id = s.user_id
WHERE s.signup_date IS NULL OR ev.event_date < s.signup_date
"""

ASSERT_DAU_SQL = f"""
WITH expected(date, expected_dau) AS (VALUES (DATE '2026-03-11', 1000), (DATE '2026-04-15', 10)),
     dau AS ({DAILY_ACTIVE_USERS_SQL})
SELECT e.date, d.dau AS actual_dau, CAST(e.expected_dau AS BIGINT) AS expected_dau
FROM expected e LEFT JOIN dau d ON d.date = e.date
WHERE d.dau IS NULL OR d.dau <> e.expected_dau
"""

ASSERT_REVENUE_SQL = f"""
WITH expected(date, expected_revenue, expected_n_orders) AS (
       VALUES (DATE '2026-03-11', CAST(12345.67 AS DECIMAL(14,2)), 400),
              (DATE '2026-04-15', CAST(0.00 AS DECIMAL(14,2)), 0)),
     rev AS ({REVENUE_BY_DAY_SQL})
SELECT e.date, r.revenue AS actual_revenue, e.expected_revenue, r.n_orders AS actual_n_orders,
       CAST(e.expected_n_orders AS BIGINT) AS expected_n_orders
FROM expected e LEFT JOIN rev r ON r.date = e.date
WHERE r.n_orders IS NULL OR coalesce(abs(r.revenue - e.expected_revenue) > 0.01, true)
   OR r.n_orders <> e.expected_n_orders
"""

CUSTOM_SQL_TEST_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}), r AS ({REVENUE_BY_DAY_SQL})
SELECT o.order_id, o.user_id, o.amount, o.order_date, r.revenue AS day_revenue
FROM o JOIN r ON r.date = o.order_date
WHERE o.status = 'completed' AND o.amount < 0
"""

RAW_FULL_REFRESH_LOAD_SQL = """
WITH p AS (
  SELECT 'app_users' AS table_name, count(*) AS n_rows,
         count(*) FILTER (WHERE user_id IS NULL OR signup_date IS NULL OR country IS NULL OR plan IS NULL) AS null_rows,
         (SELECT count(*) FROM (SELECT user_id FROM app_users WHERE user_id IS NOT NULL
                                GROUP BY user_id HAVING count(*) > 1)) AS duplicate_keys
  FROM app_users
  UNION ALL
  SELECT 'web_events', count(*),
         count(*) FILTER (WHERE event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR event_ts IS NULL
                          OR session_id IS NULL),
         (SELECT count(*) FROM (SELECT event_id FROM web_events WHERE event_id IS NOT NULL
                                GROUP BY event_id HAVING count(*) > 1))
  FROM web_events
  UNION ALL
  SELECT 'shop_orders', count(*),
         count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL OR amount IS NULL OR order_ts IS NULL
                          OR status IS NULL),
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1))
  FROM shop_orders)
SELECT table_name, n_rows, null_rows, duplicate_keys,
       bool_and(null_rows = 0 AND duplicate_keys = 0) OVER () AS loaded
FROM p
"""

SIGNUP_RETENTION_SQL = """
WITH users AS (SELECT user_id, min(signup_date) AS signup FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT CAST(date_trunc('week', signup) AS DATE) AS cohort_week, count(*) AS cohort_size FROM users GROUP BY 1),
active AS (SELECT CAST(date_trunc('week', signup) AS DATE) AS cohort_week,
                  CAST((CAST(event_ts AS DATE) - signup) // 7 AS INTEGER) AS week_number,
                  count(DISTINCT user_id) AS n_active
           FROM web_events JOIN users USING (user_id) WHERE CAST(event_ts AS DATE) >= signup GROUP BY 1, 2)
SELECT cohort_week, week_number, cohort_size, n_active, n_active / cohort_size AS retention
FROM active JOIN sizes USING (cohort_week)
"""

INCREMENTAL_DAILY_MARTS_SQL = f"""
SELECT date, coalesce(dau, 0) AS dau, CASE WHEN n_orders IS NULL THEN 0 ELSE revenue END AS revenue,
       coalesce(n_orders, 0) AS n_orders
FROM ({DAILY_ACTIVE_USERS_SQL}) FULL JOIN ({REVENUE_BY_DAY_SQL}) USING (date)
"""

SEGMENT_REVENUE_SQL = f"""
WITH u AS (SELECT user_id, min(country) AS country, min(plan) AS plan FROM ({STG_USERS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id),
o AS ({USER_ORDER_ROLLUP_SQL}),
j AS (SELECT u.*, u.user_id IN (SELECT user_id FROM web_events WHERE user_id IS NOT NULL) AS active,
             coalesce(n_completed_orders, 0) AS n, coalesce(lifetime_revenue, 0) AS r FROM u LEFT JOIN o USING (user_id))
SELECT CASE grouping(country, plan) WHEN 0 THEN 'country_plan' WHEN 1 THEN 'country' WHEN 2 THEN 'plan' ELSE 'all' END AS level,
       country, plan, count(user_id) AS n_users, count(*) FILTER (WHERE active) AS n_active, count(*) FILTER (WHERE n > 0) AS n_buyers,
       coalesce(sum(n), 0) AS n_orders, CAST(coalesce(sum(r), 0) AS DECIMAL(22,2)) AS revenue
FROM j GROUP BY GROUPING SETS ((), (country), (plan), (country, plan))
"""

VISIT_REVENUE_SQL = """
WITH ev AS (SELECT user_id, event_ts FROM (SELECT DISTINCT event_id, user_id, event_ts FROM web_events) WHERE user_id IS NOT NULL),
cut AS (SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTES, true) AS fresh FROM ev),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM cut),
visits AS (SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_events FROM numbered GROUP BY user_id, visit),
done AS (SELECT DISTINCT order_id, user_id, amount, order_ts FROM shop_orders WHERE lower(trim(status, ' ')) = 'completed'),
latest AS (SELECT done.*, e.event_ts AS clicked FROM done ASOF JOIN ev e ON done.user_id = e.user_id AND done.order_ts >= e.event_ts)
SELECT v.*, count(l.order_id) AS n_orders, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(14,2)) AS revenue
FROM visits v LEFT JOIN latest l ON l.user_id = v.user_id AND l.clicked BETWEEN v.started_at AND v.ended_at
     AND l.order_ts <= l.clicked + INTERVAL 30 MINUTES
GROUP BY ALL
"""
