"""Keyed tables written by streaming micro-batches.

Each micro-batch writes its rows to its own ``batches/batch_id=N`` folder with
overwrite, so replaying a batch after a failure rewrites the same folder and
changes nothing. Readers resolve keys over all batches: an upsert table keeps
the newest batch's row per key (last write wins); an insert-once table keeps
the oldest (first write wins).

A long-running stream can compact: ``compact`` writes the resolved table up
to batch N as ``snapshots/upto=N``, and readers then combine the newest
snapshot with the batches after it, so they no longer merge every batch
folder ever written. Compaction never deletes anything.

A table whose rows have a time is also split by day, so that reading or merging
the last hours opens only the files of these days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _day(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(86_400.0)).cast("int")


class BatchKeyedTable:
    """A keyed table made of per-batch Parquet folders and optional snapshots.

    ``time`` names a key column of epoch seconds by whose day (UTC) the files
    are split.
    """

    def __init__(self, path: str, keys: Sequence[str], keep: str = "last", time: str | None = None):
        if keep not in ("last", "first"):
            raise ValueError("keep must be 'last' or 'first'")
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.keep = keep
        self.time = time

    @property
    def batches_path(self) -> str:
        return f"{self.path}/batches"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.time is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            (rows.withColumn("day", _day(F.col(self.time))).repartition("day")
             .write.mode("overwrite").partitionBy("day").parquet(path))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, f"{self.batches_path}/batch_id={int(batch_id)}")

    def _latest_snapshot(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, DataFrame | None]:
        snaps = _read_or_none(spark, self.snapshots_path)
        if snaps is None:
            return None, None
        marks = snaps.select("upto").distinct()
        if before is not None:
            marks = marks.where(F.col("upto") < F.lit(int(before)))
        row = marks.agg(F.max("upto")).collect()[0][0]
        if row is None:
            return None, None
        return int(row), snaps.where(F.col("upto") == F.lit(row)).drop("upto")

    def _rows(self, spark: SparkSession, before: int | None = None, since: float | None = None) -> DataFrame | None:
        """Snapshot rows (tagged with their cut-off batch) plus later batch rows, from the time ``since`` on."""
        rows = self._all_rows(spark, before)
        if rows is None or self.time is None or "day" not in rows.columns:
            return rows
        if since is not None:
            rows = rows.where((F.col("day") >= _day(F.lit(float(since)))) & (F.col(self.time) >= F.lit(float(since))))
        return rows.drop("day")

    def _all_rows(self, spark: SparkSession, before: int | None) -> DataFrame | None:
        upto, snap = self._latest_snapshot(spark, before)
        batches = _read_or_none(spark, self.batches_path)
        if batches is not None:
            if upto is not None:
                batches = batches.where(F.col("batch_id") > F.lit(upto))
            if before is not None:
                batches = batches.where(F.col("batch_id") < F.lit(int(before)))
        if snap is None:
            return batches
        snap = snap.withColumn("batch_id", F.lit(upto))
        return snap if batches is None else snap.unionByName(batches)

    def batches_before(self, spark: SparkSession, batch_id: int, since: float | None = None) -> DataFrame | None:
        """Rows written by earlier batches only (a replayed batch never sees itself)."""
        return self._rows(spark, before=batch_id, since=since)

    def _resolve(self, raw: DataFrame) -> DataFrame:
        values = [c for c in raw.columns if c not in self.keys and c != "batch_id"]
        pick = F.max_by if self.keep == "last" else F.min_by
        latest = raw.groupBy(*self.keys).agg(pick(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession, schema: str | None = None, since: float | None = None) -> DataFrame:
        """One row per key: the newest (``last``) or oldest (``first``) write. ``since`` leaves out earlier times."""
        raw = self._rows(spark, since=since)
        if raw is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        return self._resolve(raw)

    def compact(self, spark: SparkSession) -> int | None:
        """Write the resolved table up to the newest batch as a snapshot; returns
        that batch id (None when nothing was written yet)."""
        raw = self._rows(spark)
        if raw is None:
            return None
        upto = raw.agg(F.max("batch_id")).collect()[0][0]
        resolved = self._resolve(raw.where(F.col("batch_id") <= F.lit(upto)))
        self._write(resolved, f"{self.snapshots_path}/upto={int(upto)}")
        return int(upto)
