"""Shared helpers for the ready-made jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from keelson.session import new_run_dir, shared_dir


def stable_dir(spark: SparkSession, job: str, root: str) -> str:
    """A folder for ``job`` over the tables in ``root`` that is the same on every
    rerun, so reruns replace rather than add."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/keelson/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
