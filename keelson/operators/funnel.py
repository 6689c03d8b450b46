"""Shopping funnels over stream sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.timefmt import utc_date
from keelson.session import reliable_checkpoint

VISIT = ["session_id", "date"]


def session_funnel(events: DataFrame) -> DataFrame:
    """``(date, n_visits, n_viewed, n_carted, n_purchased)`` per UTC day.

    A visit is one session on one day. It counts as purchased if some cart
    event lies between its first page view and its last purchase. Only that
    test needs single events: cart events meet their visit's two times in a
    join, which Spark splits for a session that holds many of them. No
    visit's events are ever gathered in one place.
    """
    seen = reliable_checkpoint(events.where(F.col("session_id").isNotNull()).select(
        "session_id", utc_date("event_time").alias("date"), "event_type", "event_time"))

    def time_of(event_type: str):
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    visits = seen.groupBy(*VISIT).agg(F.min(time_of("page_view")).alias("first_view"),
                                      F.max(time_of("add_to_cart")).alias("last_cart"),
                                      F.max(time_of("purchase")).alias("last_purchase"))
    carts = seen.where(F.col("event_type") == "add_to_cart").select(*VISIT, F.col("event_time").alias("cart_time"))
    purchased = (carts.join(visits.where("last_purchase >= first_view"), VISIT)
                 .where("cart_time BETWEEN first_view AND last_purchase")
                 .groupBy("date").agg(F.count_distinct("session_id").alias("n_purchased")))
    return (visits.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_visits"), F.count("first_view").alias("n_viewed"),
                 F.count_if(F.col("last_cart") >= F.col("first_view")).alias("n_carted"))
            .join(purchased, "date", "left")
            .select("date", "n_visits", "n_viewed", "n_carted", F.coalesce("n_purchased", F.lit(0)).alias("n_purchased")))
