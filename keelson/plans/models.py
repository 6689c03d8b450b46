"""Build and test models in the order in which they depend on each other.

Each model names its parents. Models that do not wait for each other are built
at the same time, each in a scheduler pool of its own, so that a small one is
not held up by the tasks of a large one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.rows import combine_single_rows
from keelson.session import reliable_checkpoint


@dataclass
class ModelTest:
    """A named test over a model: a condition that no row may meet, or a
    DataFrame of violations that must be empty."""

    name: str
    broken: Column | None = None
    violations: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Model:
    """A table or view with its parents and tests.

    With a ``path`` the model is a table: it is tested from a checkpoint and
    written there only if every test passes. Without one it is a view.
    """

    name: str
    build: Callable[[], DataFrame]
    tests: Sequence[ModelTest] = ()
    parents: tuple[str, ...] = ()
    path: str | None = None


def count_failures(df: DataFrame, tests: Sequence[ModelTest]) -> tuple[int, int]:
    """``(row_count, failing_tests)`` from one job. One pass over the rows counts
    them and settles all tests of single rows."""
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(t.broken).alias(t.name) for t in tests if t.broken is not None])
    others = [t.violations(df).agg(F.count(F.lit(1)).alias(t.name)) for t in tests if t.violations]
    counts = combine_single_rows(rows, *others).first().asDict()
    return counts["n_rows"], sum(counts[t.name] > 0 for t in tests)


def build_models(spark: SparkSession, models: Sequence[Model], at_once: int = 4) -> dict[str, tuple[str, int | None, int]]:
    """``(status, n_rows, failed_tests)`` of every model.

    A model with a failing test is 'failed', one with a parent that was not
    built is 'skipped', the others are 'built'. Parents come before their
    children in ``models``.
    """
    outcomes: dict[str, Future] = {}

    def run(model: Model) -> tuple[str, int | None, int]:
        if any(outcomes[parent].result()[0] != "built" for parent in model.parents):
            return "skipped", None, 0
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", model.name)
        candidate = reliable_checkpoint(model.build()) if model.path else model.build()
        rows, failed = count_failures(candidate, model.tests)
        if model.path and not failed:
            candidate.write.mode("overwrite").parquet(model.path)
        return "failed" if failed else "built", rows, failed

    with ThreadPoolExecutor(at_once) as threads:
        for model in models:
            outcomes[model.name] = threads.submit(run, model)
        return {name: outcome.result() for name, outcome in outcomes.items()}
