"""Bucketed running totals give the same answers as a single ordered pass.

Large inputs are cut into many order-preserving buckets; these tests force
many buckets on small data and require identical results.
"""

import random

from pyspark.sql import functions as F

from keelson.operators import drift


def values(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = [(float(rng.choice([rng.gauss(100, 20), 42.0, 0.0, -0.0, 1e6])),) for _ in range(n)]
    return spark.createDataFrame(rows, "v double")


def test_running_totals_match_with_many_buckets(spark):
    x = drift.numeric_values(values(spark), "v")
    counts = x.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    single = sorted(tuple(r) for r in drift.running_totals(counts, "x", ["n"], bounds=[]).collect())
    bounds = drift.bucket_bounds(x, "x", 32)
    assert len(bounds) > 5
    many = sorted(tuple(r) for r in drift.running_totals(counts, "x", ["n"], bounds=bounds).collect())
    assert single == many


def test_edges_and_ks_match_with_many_buckets(spark):
    base = drift.numeric_values(values(spark, seed=1), "v")
    cur = drift.numeric_values(values(spark, seed=2), "v").withColumn("g", (F.rand(3) * 3).cast("int"))
    bounds = drift.bucket_bounds(base, "x", 32)
    assert drift.quantile_edges(base, 10, bounds=bounds) == drift.quantile_edges(base, 10, bounds=[])
    one = sorted(tuple(r) for r in drift.ks_by_group(cur, base, by=["g"], bounds=[]).collect())
    many = sorted(tuple(r) for r in drift.ks_by_group(cur, base, by=["g"], bounds=bounds).collect())
    assert one == many
