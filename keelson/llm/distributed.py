"""Small building blocks for work that must spread over all tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import new_run_dir, reliable_checkpoint

BROADCAST_ROWS = 50_000
ROWS_PER_BUCKET = 50_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Nothing needs the shuffle files behind the table once it is written, so
    Spark is told to delete them at once. Jobs of many steps then hold the
    shuffles of one step at a time.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "tables")
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` short rows.

    Beyond that it is returned as it is and Spark joins it by shuffling, with
    the same result. ``df`` is counted, so it should be checkpointed.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in the one-column table ``ids``.

    Up to a million ids are broadcast, so that the texts stay where they are.
    """
    return docs.join(broadcast_if_small(reliable_checkpoint(ids), 1_000_000), "doc_id", "left_anti").select(*docs.columns)


def running_total(df: DataFrame, by: list[str], value: Column, order: list[str], rows: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows with equal ``by``.

    Rows are ordered by a bucket number hashed from ``order``, then by
    ``order``. Each bucket is summed in a task of its own and then raised by
    the total of the buckets before it, so a group of any size is spread over
    many tasks. ``rows`` is the number of rows that the buckets are sized for.
    ``df`` is read twice, so it should be checkpointed.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    parts = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")).withColumn("_value", value)
    if buckets > 1:
        totals = parts.groupBy(*by, "_bucket").agg(F.sum("_value").alias("_total"))
        before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select(*[F.col(c).alias(f"_of_{c}") for c in by], F.col("_bucket").alias("_of_bucket"),
                               F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
        match = F.col("_bucket") == F.col("_of_bucket")
        for c in by:
            match = match & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        parts = parts.join(totals, match).drop("_of_bucket", *[f"_of_{c}" for c in by])
    else:
        parts = parts.withColumn("_before", F.lit(0))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn(name, F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_bucket", "_value", "_before"))
