"""Distribution drift: exact empirical CDFs, baseline-quantile bins, the
population stability index (PSI) and the two-sample Kolmogorov-Smirnov
statistic, computed without sorting a sample in one task.

Running totals in value order are the core. Values are first counted per
distinct value (a map-side combined aggregate, so a value holding a third of
the rows is one row per partition). The distinct values are then cut into
order-preserving buckets at approximate quantiles, running sums are taken
inside each bucket, and the small table of bucket totals supplies each
bucket's offset. Only the bucket bounds and the handful of rank lookups that
define the PSI edges reach the driver; both have a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.rows import combine_single_rows

EPSILON = 1e-6
DEFAULT_BUCKETS = 64
VALUES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def buckets_for(n_rows: int, per_bucket: int = VALUES_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> int:
    """How many order-preserving buckets keep each running-total task near
    ``per_bucket`` values: 1 (no bounds needed) for small inputs."""
    return max(1, min(max_buckets, -(-int(n_rows) // per_bucket)))


def row_counts(*frames: DataFrame) -> list[int]:
    """Row counts of several frames from one job."""
    counts = combine_single_rows(*[f.agg(F.count(F.lit(1)).alias(f"_n{i}")) for i, f in enumerate(frames)])
    row = counts.first()
    return [int(row[f"_n{i}"]) for i in range(len(frames))]


def numeric_values(df: DataFrame, column: str, out: str = "x", keep: Sequence[str] = ()) -> DataFrame:
    """``column`` read as a double with NULL and NaN removed and -0.0 as 0.0.

    The NULL/NaN filter is applied to the column itself first, so for a
    double column it reaches the Parquet scan as a pushed filter.
    """
    v = F.col(column).try_cast("double")
    kept = df.where(v.isNotNull() & ~F.isnan(v))
    return kept.select(*keep, F.when(v == 0, F.lit(0.0)).otherwise(v).alias(out))


def with_bucket(df: DataFrame, value: str, bounds: Sequence[float], out: str = "_bucket") -> DataFrame:
    """Adds ``out``: the number of ``bounds`` (sorted) at most ``value``.

    Spark ML's Bucketizer does a binary search in the JVM, so thousands of
    bounds cost a dozen comparisons per row. ``value`` must not be NULL or NaN.
    """
    if not bounds:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf] + [float(b) for b in bounds] + [math.inf]
    tmp = f"{out}_d"
    cut = Bucketizer(splits=splits, inputCol=value, outputCol=tmp).transform(df)
    return cut.withColumn(out, F.col(tmp).cast("int")).drop(tmp)


def _bucket_of(value: Column, bounds: Sequence[float]) -> Column:
    """Number of ``bounds`` (sorted, few) at most ``value``, as a balanced tree
    of comparisons: about log2(len(bounds)) comparisons per row."""
    bounds = [float(b) for b in bounds]

    def pick(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(bounds[mid - 1]), pick(lo, mid - 1)).otherwise(pick(mid, hi))

    return pick(0, len(bounds))


def bucket_bounds(df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS,
                  relative_error: float = 0.001) -> list[float]:
    """Approximate quantile cut points used only to balance work; they never
    change a result."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.approxQuantile(value, probs, relative_error)))


def running_totals(counts: DataFrame, value: str, weights: Sequence[str], by: Sequence[str] = (),
                   bounds: Sequence[float] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact running sums of ``weights`` in ``value`` order within each ``by`` group.

    ``counts`` holds one row per ``(by..., value)``. Adds ``<w>_le`` (sum over
    rows with value at most this one) and ``<w>_total`` (group total). Without
    bounds (inputs small enough for one task per group) the sums are a plain
    running window.
    """
    by = list(by)
    if bounds is None:
        bounds = bucket_bounds(counts, value, buckets)
    if not bounds:
        running = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*by)
        return counts.select(
            *counts.columns,
            *[F.sum(w).over(running).alias(f"{w}_le") for w in weights],
            *[F.sum(w).over(whole).alias(f"{w}_total") for w in weights])
    keyed = with_bucket(counts, value, bounds)
    inside = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = keyed.select("*", *[F.sum(w).over(inside).alias(f"_loc_{w}") for w in weights])
    totals = keyed.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_tot_{w}").over(whole).alias(f"{w}_total") for w in weights])
    joined = local.join(offsets, [*by, "_bucket"])
    return joined.select(
        *counts.columns,
        *[(F.col(f"_loc_{w}") + F.col(f"_off_{w}")).alias(f"{w}_le") for w in weights],
        *[F.col(f"{w}_total") for w in weights])


def empirical_cdf(values: DataFrame, x: str = "x") -> DataFrame:
    """``(value, cdf)``: share of values at most each distinct value."""
    counts = values.groupBy(x).agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, x, ["n"], bounds=bucket_bounds(values, x, buckets_for(values.count())))
    return cum.select(F.col(x).alias("value"), (F.col("n_le") / F.col("n_total")).alias("cdf"))


@dataclass(frozen=True)
class Bins:
    """Baseline-quantile bins: ``edges`` run from -inf to +inf."""

    edges: tuple[float, ...]
    expected: tuple[int, ...]

    @property
    def inner(self) -> tuple[float, ...]:
        return self.edges[1:-1]

    @property
    def n_bins(self) -> int:
        return len(self.edges) - 1

    @property
    def baseline_total(self) -> int:
        return sum(self.expected)


def quantile_probabilities(bins: int) -> list[float]:
    """``k * (1 / bins)`` in double arithmetic, with the last one exactly 1."""
    step = 1.0 / bins
    return [k * step for k in range(bins)] + [1.0]


def quantile_edges(baseline: DataFrame, bins: int = 10, x: str = "x",
                   bounds: Sequence[float] | None = None, n: int | None = None) -> tuple[float, ...] | None:
    """Linearly interpolated baseline quantiles at ``k / bins``, de-duplicated,
    with the outer edges opened to -inf and +inf. None for an empty baseline.

    The order statistics at ranks floor(h) and ceil(h), h = (n - 1) q, are
    read from exact running totals; only those few rows are collected.
    """
    n = baseline.count() if n is None else n
    if n == 0:
        return None
    counts = baseline.groupBy(x).agg(F.count(F.lit(1)).alias("n"))
    if bounds is None:
        bounds = bucket_bounds(baseline, x, buckets_for(n))
    cum = running_totals(counts, x, ["n"], bounds=bounds)
    probs = quantile_probabilities(bins)
    hs = [(n - 1) * q for q in probs]
    ranks = sorted({math.floor(h) for h in hs} | {math.ceil(h) for h in hs})
    rank_arr = F.array(*[F.lit(r) for r in ranks])
    lo, hi = F.col("n_le") - F.col("n"), F.col("n_le")
    hits = cum.where(F.exists(rank_arr, lambda r: (lo <= r) & (r < hi))).select(x, "n", "n_le").collect()
    spans = sorted((int(r["n_le"]) - int(r["n"]), int(r["n_le"]), float(r[x])) for r in hits)

    def at(rank: int) -> float:
        for start, end, value in spans:
            if start <= rank < end:
                return value
        raise RuntimeError(f"rank {rank} not found")

    edges = []
    for h in hs:
        f, c = math.floor(h), math.ceil(h)
        xf, xc = at(f), at(c)
        edges.append(xf + (h - f) * (xc - xf))
    return (-math.inf, *sorted(set(edges))[1:-1], math.inf)


def assign_bin(value: Column, inner_edges: Sequence[float]) -> Column:
    """Bin number of ``value``: bins are left-closed, so a value on an edge goes up."""
    return _bucket_of(value, inner_edges).cast("int")


def baseline_bins(baseline: DataFrame, bins: int = 10, x: str = "x",
                  bounds: Sequence[float] | None = None, n: int | None = None) -> Bins | None:
    """Edges and per-bin baseline counts (at most ``bins`` numbers)."""
    edges = quantile_edges(baseline, bins, x, bounds, n)
    if edges is None:
        return None
    inner = edges[1:-1]
    rows = baseline.groupBy(assign_bin(F.col(x), inner).alias("bin")).count().collect()
    expected = [0] * (len(edges) - 1)
    for r in rows:
        expected[int(r["bin"])] = int(r["count"])
    return Bins(edges=edges, expected=tuple(expected))


def bin_counts(current: DataFrame, spec: Bins, by: Sequence[str] = (), x: str = "x") -> DataFrame:
    """``(by..., counts)``: per-group array of current counts per bin."""
    by = list(by)
    per_bin = current.groupBy(*by, assign_bin(F.col(x), spec.inner).alias("bin")).count()
    grouped = per_bin.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_m"),
        F.sum("count").alias("n_current"))
    slots = F.sequence(F.lit(0), F.lit(spec.n_bins - 1))
    return grouped.select(*by, "n_current",
                          F.transform(slots, lambda i: F.coalesce(F.col("_m")[i], F.lit(0)).cast("bigint"))
                          .alias("actual"))


def psi_expression(spec: Bins, actual: Column, n_current: Column) -> Column:
    """PSI of an ``actual`` count array against the baseline bins:
    sum over bins of ``(a - e) * ln(a / e)`` with both shares floored at 1e-6."""
    n_b = float(spec.baseline_total)
    expected = F.array(*[F.lit(e / n_b) for e in spec.expected])
    slots = F.sequence(F.lit(0), F.lit(spec.n_bins - 1))

    def term(i):
        e = F.greatest(expected[i], F.lit(EPSILON))
        a = F.greatest(actual[i] / n_current, F.lit(EPSILON))
        return (a - e) * F.log(a / e)

    return F.aggregate(F.transform(slots, term), F.lit(0.0), lambda acc, t: acc + t)


def psi_by_group(current: DataFrame, spec: Bins | None, by: Sequence[str] = (), x: str = "x") -> DataFrame:
    """``(by..., n_current, psi)`` for every group with at least one value."""
    by = list(by)
    if spec is None:
        return current.groupBy(*by).agg(F.count(F.lit(1)).alias("n_current")).withColumn("psi", F.lit(0.0))
    counts = bin_counts(current, spec, by, x)
    return counts.select(*by, "n_current", psi_expression(spec, F.col("actual"), F.col("n_current")).alias("psi"))


def ks_by_group(current: DataFrame, baseline: DataFrame, by: Sequence[str] = (), x: str = "x",
                buckets: int = DEFAULT_BUCKETS, bounds: Sequence[float] | None = None) -> DataFrame:
    """``(by..., ks)``: the largest gap between the baseline CDF and each group's
    CDF over every value found in either sample.

    Both CDFs are step functions, so the largest gap sits at a point of the
    group's sample, either at the point or just below it. The baseline CDF is
    therefore needed only at the group's points: one running total over all
    distinct values with baseline weights serves every group.
    """
    by = list(by)
    base_counts = baseline.groupBy(x).agg(F.count(F.lit(1)).alias("cb"))
    cur_counts = current.groupBy(*by, x).agg(F.count(F.lit(1)).alias("cc"))
    all_values = (base_counts.unionByName(cur_counts.select(x, F.lit(0).cast("bigint").alias("cb")))
                  .groupBy(x).agg(F.sum("cb").alias("cb")))
    if bounds is None:
        bounds = bucket_bounds(all_values, x, buckets_for(sum(row_counts(baseline, current))))
    base_cum = running_totals(all_values, x, ["cb"], bounds=bounds)
    cur_cum = running_totals(cur_counts, x, ["cc"], by=by, bounds=bounds)
    j = cur_cum.join(base_cum, x)
    nb, nc = F.col("cb_total").cast("double"), F.col("cc_total").cast("double")
    at_point = F.abs(F.try_divide("cb_le", nb) - F.try_divide("cc_le", nc))
    below = F.abs(F.try_divide(F.col("cb_le") - F.col("cb"), nb) - F.try_divide(F.col("cc_le") - F.col("cc"), nc))
    return j.groupBy(*by).agg(F.coalesce(F.max(F.greatest(at_point, below)), F.lit(0.0)).alias("ks"))


def drift_bins(baseline: DataFrame, current: DataFrame, bins: int = 10, x: str = "x") -> DataFrame:
    """``(bin, lower, upper, expected, actual)`` for each baseline-quantile bin."""
    spark = baseline.sparkSession
    spec = baseline_bins(baseline, bins, x)
    schema = "bin INT, lower DOUBLE, upper DOUBLE, expected BIGINT"
    if spec is None:
        return spark.createDataFrame([], schema + ", actual BIGINT")
    rows = [(i, spec.edges[i], spec.edges[i + 1], spec.expected[i]) for i in range(spec.n_bins)]
    frame = spark.createDataFrame(rows, schema)
    actual = current.groupBy(assign_bin(F.col(x), spec.inner).alias("bin")).agg(
        F.count(F.lit(1)).alias("actual"))
    return (frame.join(F.broadcast(actual), "bin", "left")
            .select("bin", "lower", "upper", "expected",
                    F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))


def drift_stats(baseline: DataFrame, current: DataFrame, bins: int = 10, by: Sequence[str] = (),
                x: str = "x", spec: Bins | None = None, n_baseline: int | None = None) -> DataFrame:
    """``(by..., n_current, psi, ks)`` for each group of ``current`` with values.

    One set of bucket bounds, taken over both samples, serves the baseline
    edges and the KS running totals. ``spec`` may carry baseline bins that
    were already computed for the same baseline. When the baseline is empty,
    psi and ks are 0.0 for every group.
    """
    by = list(by)
    if n_baseline is None and spec is not None:
        n_baseline = spec.baseline_total
    if n_baseline is None:
        n_baseline, n_current = row_counts(baseline, current)
    else:
        n_current = current.count()
    both = baseline.select(x).unionByName(current.select(x))
    bounds = bucket_bounds(both, x, buckets_for(n_baseline + n_current))
    if spec is None:
        spec = baseline_bins(baseline, bins, x, bounds, n_baseline)
    psi = psi_by_group(current, spec, by, x)
    if spec is None:
        return psi.withColumn("ks", F.lit(0.0))
    ks = ks_by_group(current, baseline, by, x, bounds=bounds)
    if by:
        return psi.join(ks, by, "left").select(*by, "n_current", "psi", F.coalesce("ks", F.lit(0.0)).alias("ks"))
    return combine_single_rows(psi.select("n_current", "psi"), ks.select("ks"))


def psi_from_counts(counts: DataFrame, expected: str = "expected", actual: str = "actual",
                    by: Sequence[str] = ()) -> DataFrame:
    """``(by..., psi)`` from a table of per-bin counts (one row per bin).

    Counts become shares of their totals, each floored at 1e-6 without
    renormalising; a bin empty on both sides adds 0. A side with a zero (or
    NULL) total gives 0.0.
    """
    by = list(by)
    totals = Window.partitionBy(*by)
    shares = counts.select(
        *by,
        F.try_divide(F.col(expected).cast("double"), F.sum(expected).over(totals)).alias("_e"),
        F.try_divide(F.col(actual).cast("double"), F.sum(actual).over(totals)).alias("_a"),
        (F.sum(expected).over(totals) > 0).alias("_e_ok"),
        (F.sum(actual).over(totals) > 0).alias("_a_ok"))
    e = F.greatest(F.col("_e"), F.lit(EPSILON))
    a = F.greatest(F.col("_a"), F.lit(EPSILON))
    return shares.groupBy(*by).agg(
        F.when(F.bool_and("_e_ok") & F.bool_and("_a_ok"), F.sum((a - e) * F.log(a / e)))
        .otherwise(F.lit(0.0)).alias("psi"))
