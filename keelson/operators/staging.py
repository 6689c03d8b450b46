"""Staging models: typed, normalised views over the raw warehouse tables.

Staging keeps every stored row (repeats included); it only casts, trims
spaces and lower-cases categories and adds calendar dates. The functions are
lazy projections, so Catalyst folds them into whatever reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import normalize_category, trim_spaces


def stg_users(users: DataFrame) -> DataFrame:
    """``(user_id, signup_date, country, plan)`` with country and plan normalised."""
    return users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("signup_date").cast("date").alias("signup_date"),
        normalize_category("country").alias("country"),
        normalize_category("plan").alias("plan"),
    )


def stg_events(events: DataFrame) -> DataFrame:
    """Web events with the type normalised, the session trimmed and the date added.

    ``event_date`` is the calendar date of the wall-clock timestamp as written.
    """
    return events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        normalize_category("event_type").alias("event_type"),
        F.col("event_ts").cast("timestamp_ntz").alias("event_ts"),
        F.col("event_ts").cast("timestamp_ntz").cast("date").alias("event_date"),
        trim_spaces("session_id").alias("session_id"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with amount as DECIMAL(12,2), status normalised and the date added."""
    return orders.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("amount").cast("decimal(12,2)").alias("amount"),
        F.col("order_ts").cast("timestamp_ntz").alias("order_ts"),
        F.col("order_ts").cast("timestamp_ntz").cast("date").alias("order_date"),
        normalize_category("status").alias("status"),
    )


#: The same views for a catalogue, which stores SQL text. ``{raw}`` is the schema of the raw tables.
STAGING_VIEWS = {
    "stg_users": "SELECT user_id, signup_date, lower(trim(country)) AS country, lower(trim(plan)) AS plan FROM {raw}.app_users",
    "stg_events": "SELECT event_id, user_id, lower(trim(event_type)) AS event_type, event_ts, CAST(event_ts AS DATE) AS event_date, "
                  "trim(session_id) AS session_id FROM {raw}.web_events",
    "stg_orders": "SELECT order_id, user_id, amount, order_ts, CAST(order_ts AS DATE) AS order_date, lower(trim(status)) AS status "
                  "FROM {raw}.shop_orders",
}
