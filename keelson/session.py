"""Session defaults and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "keelson", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local master, which shares its disk with all its tasks,
    may do without and gets a temporary folder for the session.
    """
    value = None
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.match(r"local(\[[^-]*\])?$", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="keelson-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and tables")
    return value.rstrip("/")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold while a query is started, and are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/keelson/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` in the shared folder and cut its lineage.

    When ``spark.checkpoint.dir`` is set on the session but the context has no
    checkpoint folder yet (the setting was made after start-up), the context
    is pointed below the shared folder first. A lost executor then rereads the
    checkpoint instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(spark)}/keelson/rdd-checkpoints")
    return df.checkpoint(eager=True)


def _located(spark: SparkSession, path: str):
    """The file system that ``path`` names, and the path in it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    files, target = _located(spark, path)
    return files.exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    files, target = _located(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears in one step; it may exist already."""
    files, target = _located(spark, path)
    files.mkdirs(target.getParent())
    files.createNewFile(target)
