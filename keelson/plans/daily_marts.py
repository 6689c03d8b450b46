"""Daily marts kept current from exported batches.

Each batch adds the users it saw per day and its completed orders to an
append-only store partitioned by day. Only the days that the batch touches
are then aggregated again, over all batches, and replaced in the mart. A
batch's progress is stored last, so a stopped run repeats at most its
unfinished batch, into the same folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.marts import REVENUE_TYPE, completed_orders
from keelson.operators.staging import stg_events
from keelson.session import path_exists

USERS_SCHEMA = "user_id BIGINT, batch INT, date DATE"
ORDERS_SCHEMA = "order_id BIGINT, amount DECIMAL(12,2), batch INT, date DATE"
MART_SCHEMA = f"dau BIGINT, revenue {REVENUE_TYPE}, n_orders BIGINT, date DATE"
PROGRESS_SCHEMA = "last_event_id BIGINT, last_order_id BIGINT, batch INT"


@dataclass
class DailyMarts:
    """Active users and recognised revenue per day below ``folder``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def progress(self) -> tuple[int, int | None, int | None]:
        """The last finished batch and the highest event and order id taken so far."""
        last = self._read("progress", PROGRESS_SCHEMA).agg(F.max("batch"), F.max("last_event_id"), F.max("last_order_id")).first()
        return (last[0] or 0), last[1], last[2]

    def apply(self, events: DataFrame, orders: DataFrame, last_event_id: int | None = None,
              last_order_id: int | None = None) -> None:
        """Take in one batch of raw rows and revise the days it touches."""
        batch = self.progress()[0] + 1
        users = stg_events(events).select("user_id", F.col("event_date").alias("date")).distinct()
        done = completed_orders(orders).select("order_id", "amount", F.col("order_date").alias("date"))
        for name, rows in (("users", users), ("orders", done)):
            rows.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(f"{self.folder}/{name}/batch={batch}")
        all_users, all_orders = self._read("users", USERS_SCHEMA), self._read("orders", ORDERS_SCHEMA)
        this_batch = F.col("batch") == batch
        touched = all_users.where(this_batch).select("date").union(all_orders.where(this_batch).select("date")).distinct()
        days = F.col("date").isin([r["date"] for r in touched.collect()])
        active = all_users.where(days).groupBy("date").agg(F.count_distinct("user_id").alias("dau"))
        revenue = (all_orders.where(days).dropDuplicates(["order_id"]).groupBy("date")
                   .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"), F.count(F.lit(1)).alias("n_orders")))
        no_orders = F.col("n_orders").isNull()
        (active.join(revenue, "date", "full")
         .select("date", F.coalesce("dau", F.lit(0)).alias("dau"),
                 F.when(no_orders, F.lit(0)).otherwise(F.col("revenue")).cast(REVENUE_TYPE).alias("revenue"),
                 F.coalesce("n_orders", F.lit(0)).alias("n_orders"))
         .repartition("date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
         .parquet(f"{self.folder}/daily"))
        (self.spark.createDataFrame([(last_event_id, last_order_id)], "last_event_id BIGINT, last_order_id BIGINT")
         .write.mode("overwrite").parquet(f"{self.folder}/progress/batch={batch}"))

    def catch_up(self, events: DataFrame, orders: DataFrame, batches: int = 1) -> None:
        """Take in all rows with ids above those taken so far, in ``batches`` steps by id."""
        _, event_id, order_id = self.progress()

        def steps(df: DataFrame, key: str, taken: int | None):
            fresh = df if taken is None else df.where(F.col(key) > taken)
            low, high = fresh.agg(F.min(key), F.max(key)).first()
            if high is None:
                return [(fresh, taken)] * batches
            ends = [low - 1 + (high - low + 1) * i // batches for i in range(batches + 1)]
            return [(fresh.where((F.col(key) > start) & (F.col(key) <= end)), end) for start, end in zip(ends, ends[1:])]

        for (some_events, last_event), (some_orders, last_order) in zip(steps(events, "event_id", event_id),
                                                                        steps(orders, "order_id", order_id)):
            self.apply(some_events, some_orders, last_event, last_order)

    def read(self) -> DataFrame:
        """``(date, dau, revenue, n_orders)`` as it stands."""
        return self._read("daily", MART_SCHEMA).select("date", "dau", "revenue", "n_orders")
