"""Rolling reports from one small stored summary per day.

Distinct users and the distribution of amounts over several days cannot be
added up from daily numbers. They can be merged from daily sketches, though:
summaries of fixed size with a known error. A new day is summarised from its
own rows, and no report reads the rows of earlier days again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.staging import stg_events, stg_orders
from keelson.session import path_exists

#: Logarithm of the number of registers: a standard error of 0.8%, in some 12 KB a day.
USER_REGISTERS = 14
#: Accuracy of the amount sketches: ranks are within about 0.3%, in some 25 KB a day.
AMOUNT_ACCURACY = 1000
#: A distribution is read from its sketch as so many values at equal steps of rank.
POINTS = 1000
EPSILON = 1e-6


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


@dataclass
class ActiveUserSummaries:
    """Which users were active on each day, as HyperLogLog sketches below ``folder``.

    Sketches of one day merge, and rows that are added again change nothing. So
    late events are simply added when they arrive.
    """

    spark: SparkSession
    folder: str

    def add(self, events: DataFrame) -> None:
        """Summarise ``events``, usually those of a new day."""
        (stg_events(events).groupBy(F.col("event_date").alias("date"))
         .agg(F.hll_sketch_agg("user_id", F.lit(USER_REGISTERS)).alias("users"))
         .write.mode("append").partitionBy("date").parquet(self.folder))

    def rolling(self, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
        """``date`` and ``active_<n>d``: about how many users were active on that date or the ``n - 1`` dates before."""
        days = (_stored(self.spark, self.folder, "users BINARY, date DATE").where("date IS NOT NULL")
                .groupBy("date").agg(F.hll_union_agg("users").alias("users")))
        reaches = days.select(F.col("date").alias("own"), "users", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("later"))
        merged = (reaches.select(F.date_add("own", F.col("later")).alias("date"), "later", "users").groupBy("date")
                  .agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("users")))).cast("double").alias(f"active_{n}d")
                         for n in spans]))
        return merged.join(days.select("date"), "date", "left_semi")


@dataclass
class AmountSummaries:
    """The distribution of order amounts on each day, as KLL sketches below ``folder``."""

    spark: SparkSession
    folder: str

    def add(self, orders: DataFrame) -> None:
        """Summarise the days in ``orders``, which must hold all orders of these days. A day added again is replaced."""
        once = stg_orders(orders).select("order_id", "order_date", F.col("amount").cast("double").alias("amount")).where("amount IS NOT NULL")
        (once.dropDuplicates(["order_id"]).groupBy(F.col("order_date").alias("date"))
         .agg(F.kll_sketch_agg_double("amount", F.lit(AMOUNT_ACCURACY)).alias("amounts"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.folder))

    def drift(self, baseline_days: int = 7, bins: int = 10, threshold: float = 0.2) -> DataFrame:
        """``(date, n_current, n_baseline, ks, psi, passed)``: each day against the ``baseline_days`` dates before it."""
        days = _stored(self.spark, self.folder, "amounts BINARY, date DATE").where("date IS NOT NULL")
        before = (days.select(F.explode(F.sequence(F.lit(1), F.lit(baseline_days))).alias("later"), F.col("date").alias("own"), "amounts")
                  .groupBy(F.date_add("own", F.col("later")).alias("date")).agg(F.kll_merge_agg_double("amounts").alias("baseline")))
        both = days.join(before, "date").select(
            "date", F.kll_sketch_get_n_double("amounts").alias("n_current"), F.kll_sketch_get_n_double("baseline").alias("n_baseline"),
            _values_at(F.col("amounts"), POINTS).alias("current"), _values_at(F.col("baseline"), POINTS).alias("baseline"),
            _inner_edges(F.col("baseline"), bins).alias("edges"))
        points = both.select("date", "edges", F.explode("current").alias("value"), F.lit(1).alias("current"), F.lit(0).alias("baseline")).union(
            both.select("date", "edges", F.explode("baseline").alias("value"), F.lit(0), F.lit(1)))
        return (both.select("date", "n_current", "n_baseline").join(_largest_gap(points), "date").join(_stability_index(points), "date")
                .withColumn("passed", F.col("psi") <= threshold))


def _values_at(sketch: Column, steps: int) -> Column:
    """The values in the middle of each of ``steps`` equal parts of the ranks."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((k + 0.5) / steps) for k in range(steps)]))


def _inner_edges(baseline: Column, bins: int) -> Column:
    """The distinct quantiles that part the baseline into bins, without the outermost."""
    edges = F.array_distinct(F.kll_sketch_get_quantile_double(baseline, F.array(*[F.lit(k / bins) for k in range(bins + 1)])))
    return F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))


def _largest_gap(points: DataFrame) -> DataFrame:
    """``date`` and ``ks``: the largest difference between both shares of points up to any value."""
    up_to = Window.partitionBy("date").orderBy("value")
    gap = F.abs(F.sum("current").over(up_to) - F.sum("baseline").over(up_to)) / POINTS
    return points.select("date", gap.alias("gap")).groupBy("date").agg(F.max("gap").alias("ks"))


def _stability_index(points: DataFrame) -> DataFrame:
    """``date`` and ``psi``. Every bin has an edge or an end of its own, so a bin without points is met as an empty one."""
    bins = points.select("date", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin")).distinct()
    found = (points.withColumn("bin", F.size(F.filter("edges", lambda e: e <= F.col("value")))).groupBy("date", "bin")
             .agg(F.sum("current").alias("current"), F.sum("baseline").alias("baseline")))
    a, e = (F.greatest(F.coalesce(side, F.lit(0)) / POINTS, F.lit(EPSILON)) for side in ("current", "baseline"))
    return bins.join(found, ["date", "bin"], "left").groupBy("date").agg(F.sum((a - e) * F.ln(a / e)).alias("psi"))
