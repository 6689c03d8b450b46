"""Data-quality checks.

A check turns a table and a config into one result:
``(check_name, column_name, passed, score, severity, detail, metrics)``.
Most checks are aggregates: they contribute aggregate columns to a single
``df.agg`` that the suite runner shares across all checks of a table, then
derive their result from that one row. Checks that need their own plan (the
drift check) return a one-row DataFrame instead. No check collects table rows.

New check types are added with :func:`register_check`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEVERITY_WEIGHTS = {"info": 1, "warning": 2, "critical": 3}
DEFAULT_WEIGHT = 2


@dataclass(frozen=True)
class CheckSpec:
    """One configured check: its type, column, parameters and severity."""

    check: str
    column: str | None = None
    params: Mapping = field(default_factory=dict)
    severity: str | None = None


@dataclass
class CheckPlan:
    """How a check is computed.

    ``aggregates`` are named aggregate columns over the checked table;
    ``result`` maps a column accessor (alias -> Column over the aggregated row)
    to ``passed``, ``score``, ``detail`` and optional ``metrics`` columns.
    ``frame`` is used instead for checks with their own plan: a DataFrame
    with ``passed``, ``score``, ``detail`` and ``metrics``, of one row, or of
    one row per group with the context's ``by`` columns.
    """

    aggregates: dict[str, Column] = field(default_factory=dict)
    result: Callable[[Callable[[str], Column]], dict[str, Column]] | None = None
    frame: DataFrame | None = None


@dataclass(frozen=True)
class CheckContext:
    """What a check may need besides its table: the clock, named baselines and
    the columns that tell groups of rows apart, if each is checked on its own."""

    table: str
    now: str | Column | None = None
    baselines: Mapping[str, DataFrame] = field(default_factory=dict)
    cache: dict = field(default_factory=dict)
    by: tuple[str, ...] = ()


CheckFn = Callable[[DataFrame, CheckSpec, CheckContext], CheckPlan]

_REGISTRY: dict[str, tuple[CheckFn, str]] = {}


def register_check(name: str, fn: CheckFn, default_severity: str = "warning") -> None:
    """Add a check type. ``fn(df, spec, ctx)`` returns a :class:`CheckPlan`."""
    _REGISTRY[name] = (fn, default_severity)


def registered_checks() -> dict[str, tuple[CheckFn, str]]:
    return dict(_REGISTRY)


def lookup_check(name: str) -> tuple[CheckFn, str] | None:
    return _REGISTRY.get(name)


def metrics_map(**values: Column) -> Column:
    """A ``MAP<STRING, DOUBLE>`` of named numbers reported beside a result."""
    if not values:
        return F.create_map().cast("map<string,double>")
    parts = []
    for key, value in values.items():
        parts += [F.lit(key), value.cast("double")]
    return F.create_map(*parts)


def _fail_missing(column: str, table: str) -> CheckPlan:
    return CheckPlan(result=lambda a: {
        "passed": F.lit(False), "score": F.lit(0.0),
        "detail": F.lit(f"{table} has no column {column}")})


def has_column(df: DataFrame, column: str) -> bool:
    """Exact, case-sensitive column test."""
    return column in df.columns


def _fmt(value: float) -> str:
    return repr(float(value))


# ---------------------------------------------------------------- schema check

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
STRING_TYPES = (T.StringType, T.CharType, T.VarcharType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

LOGICAL_TYPES: dict[str, tuple] = {
    "int": INTEGER_TYPES, "integer": INTEGER_TYPES, "bigint": INTEGER_TYPES,
    "float": NUMERIC_TYPES, "double": NUMERIC_TYPES, "numeric": NUMERIC_TYPES, "decimal": NUMERIC_TYPES,
    "number": NUMERIC_TYPES + (T.BooleanType,),
    "str": STRING_TYPES, "string": STRING_TYPES, "text": STRING_TYPES, "varchar": STRING_TYPES,
    "object": STRING_TYPES,
    "bool": (T.BooleanType,), "boolean": (T.BooleanType,),
    "datetime": TIME_TYPES, "timestamp": TIME_TYPES, "date": TIME_TYPES,
}


def type_matches(declared: str | None, actual: T.DataType) -> bool:
    """Whether a Spark type satisfies a declared logical type; empty, 'any' and
    unknown names accept anything. Type names are case-insensitive."""
    name = (declared or "").strip().lower()
    accepted = LOGICAL_TYPES.get(name)
    if accepted is None:
        return True
    return isinstance(actual, accepted)


def schema_check(df: DataFrame, spec: CheckSpec, ctx: CheckContext) -> CheckPlan:
    """Share of expected columns present with a compatible type; reads no rows."""
    expected = spec.params.get("columns", {})
    if isinstance(expected, (list, tuple)):
        expected = {name: None for name in expected}
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing, mismatched = [], []
    for name, declared in expected.items():
        if name not in fields:
            missing.append(name)
        elif not type_matches(declared, fields[name]):
            mismatched.append(f"{name} ({fields[name].simpleString()} is not {declared})")
    total = len(expected)
    good = total - len(missing) - len(mismatched)
    score = 1.0 if total == 0 else good / total
    passed = good == total
    detail = f"{good}/{total} expected columns present with a compatible type"
    if missing:
        detail += f"; missing: {', '.join(missing)}"
    if mismatched:
        detail += f"; wrong type: {', '.join(mismatched)}"
    return CheckPlan(result=lambda a: {"passed": F.lit(passed), "score": F.lit(float(score)),
                                       "detail": F.lit(detail)})


# ------------------------------------------------------------------ null check

def null_check(df: DataFrame, spec: CheckSpec, ctx: CheckContext) -> CheckPlan:
    """Share of NULL (or NaN) values against ``threshold`` (default 0)."""
    col = spec.column
    if not has_column(df, col):
        return _fail_missing(col, ctx.table)
    threshold = float(spec.params.get("threshold", 0.0))
    c = F.col(col)
    missing = c.isNull()
    if isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)

    def result(a):
        n, bad = a("rows"), a("missing")
        fraction = F.when(n > 0, bad / n).otherwise(F.lit(0.0))
        return {"passed": fraction <= F.lit(threshold), "score": F.lit(1.0) - fraction,
                "detail": F.format_string(f"%d of %d rows NULL or NaN in '{col}' (fraction %.4f, threshold {_fmt(threshold)})",
                                          bad, n, fraction),
                "metrics": metrics_map(null_fraction=fraction, rows=n)}

    return CheckPlan(aggregates={"rows": F.count(F.lit(1)), "missing": F.count_if(missing)}, result=result)


# ----------------------------------------------------------------- range check

def range_check(df: DataFrame, spec: CheckSpec, ctx: CheckContext) -> CheckPlan:
    """Share of non-NULL numeric values inside inclusive ``[min, max]`` bounds
    against ``threshold`` (default 1.0). Values that are not numbers are left out."""
    col = spec.column
    if not has_column(df, col):
        return _fail_missing(col, ctx.table)
    lo, hi = spec.params.get("min"), spec.params.get("max")
    threshold = float(spec.params.get("threshold", 1.0))
    v = F.col(col).try_cast("double")
    v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (v >= F.lit(float(lo)))
    if hi is not None:
        inside = inside & (v <= F.lit(float(hi)))

    def result(a):
        n, good = a("values"), a("inside")
        share = F.when(n > 0, good / n).otherwise(F.lit(1.0))
        bounds = f"[{'-inf' if lo is None else _fmt(lo)}, {'inf' if hi is None else _fmt(hi)}]"
        return {"passed": share >= F.lit(threshold), "score": share,
                "detail": F.format_string(f"%d of %d values of '{col}' in {bounds} (share %.4f, threshold {_fmt(threshold)})",
                                          good, n, share),
                "metrics": metrics_map(in_range_share=share, values=n)}

    return CheckPlan(aggregates={"values": F.count(v), "inside": F.count_if(v.isNotNull() & inside)},
                     result=result)


# ------------------------------------------------------------- freshness check

def epoch_micros(col: str, data_type: T.DataType) -> Column:
    """Epoch microseconds of a time column; wall-clock values are read as UTC."""
    c = F.col(col)
    if isinstance(data_type, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    if isinstance(data_type, T.DateType):
        return F.unix_date(c).cast("long") * F.lit(86_400_000_000)
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c)
    return F.unix_micros(c.try_cast("timestamp"))


def utc_micros(text: str) -> int:
    """Epoch microseconds of an ISO date-time; no zone means UTC."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def freshness_check(df: DataFrame, spec: CheckSpec, ctx: CheckContext) -> CheckPlan:
    """Age of the newest timestamp against ``max_age_hours`` (default 24).

    The score is 1 up to the limit and falls linearly to 0 at twice the limit.
    ``now`` (from the params or the context) is required, so runs are
    reproducible; a column gives epoch microseconds per group. A future newest value has a negative age and passes.
    """
    col = spec.column
    if not has_column(df, col):
        return _fail_missing(col, ctx.table)
    now = spec.params.get("now") or ctx.now
    if now is None:
        raise ValueError("freshness_check needs 'now'")
    limit = float(spec.params.get("max_age_hours", 24))
    now_us = now if isinstance(now, Column) else F.lit(utc_micros(str(now)))
    newest = epoch_micros(col, df.schema[col].dataType)

    def result(a):
        latest = a("newest")
        age = (now_us - latest) / F.lit(3.6e9)
        score = (F.when(latest.isNull(), F.lit(0.0))
                 .when(age <= F.lit(limit), F.lit(1.0))
                 .when(age >= F.lit(2 * limit), F.lit(0.0))
                 .otherwise(F.lit(2.0) - age / F.lit(limit)))
        detail = F.when(latest.isNull(), F.lit(f"No non-NULL values in '{col}'.")).otherwise(
            F.format_string(f"newest '{col}' is %.2f h old (limit {_fmt(limit)} h)", age))
        return {"passed": F.coalesce(age <= F.lit(limit), F.lit(False)), "score": score,
                "detail": detail, "metrics": metrics_map(age_hours=age)}

    return CheckPlan(aggregates={"newest": F.max(newest)}, result=result)


# ----------------------------------------------------------------- drift check

def drift_check(df: DataFrame, spec: CheckSpec, ctx: CheckContext) -> CheckPlan:
    """Population stability index of a column against a baseline sample.

    Passes when PSI is at most ``threshold`` (default 0.2); the score is
    ``max(0, 1 - PSI)``. The KS statistic is reported but never decides. With
    no current or no baseline values the check passes with score 1 and no
    statistics. The baseline is a DataFrame: ``params['baseline']`` itself,
    or a name looked up in the context's baselines.
    """
    from keelson.operators.drift import baseline_bins, drift_stats, numeric_values

    col = spec.column
    spark = df.sparkSession
    if not has_column(df, col):
        failed = (F.lit(False).alias("passed"), F.lit(0.0).alias("score"), F.lit(f"{ctx.table} has no column {col}").alias("detail"),
                  metrics_map().alias("metrics"))
        groups = df.select(*ctx.by).distinct() if ctx.by else spark.range(1)
        return CheckPlan(frame=groups.select(*ctx.by, *failed))
    bins = int(spec.params.get("bins", 10))
    threshold = float(spec.params.get("threshold", 0.2))
    baseline = resolve_baseline(spec, ctx, col)
    current = numeric_values(df, col, keep=ctx.by)
    key = ("bins", _baseline_key(spec, col), bins)
    if key[1] is not None and key not in ctx.cache:
        ctx.cache[key] = baseline_bins(baseline, bins)
    cached = ctx.cache.get(key)
    if ctx.by and key[1] is None:
        cached = baseline_bins(baseline, bins)
    stats = drift_stats(baseline, current, bins, ctx.by, spec=cached)
    if ctx.by:
        n_b = None
    elif cached is not None:
        n_b = df.sparkSession.range(1).select(F.lit(cached.baseline_total).cast("bigint").alias("n_baseline"))
    else:
        n_b = baseline.agg(F.count(F.lit(1)).alias("n_baseline"))
    from keelson.functions.rows import combine_single_rows
    if ctx.by:
        row = (df.select(*ctx.by).distinct().join(stats, list(ctx.by), "left")
               .withColumn("n_baseline", F.lit(cached.baseline_total if cached else 0)))
    else:
        row = combine_single_rows(stats, n_b)
    skipped = (F.coalesce(F.col("n_current"), F.lit(0)) == 0) | (F.col("n_baseline") == 0)
    psi = F.when(~skipped, F.col("psi"))
    ks = F.when(~skipped, F.col("ks"))
    frame = row.select(
        *ctx.by, F.when(skipped, F.lit(True)).otherwise(F.col("psi") <= F.lit(threshold)).alias("passed"),
        F.when(skipped, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("psi"))).alias("score"),
        F.when(skipped, F.lit("nothing to compare: one sample is empty")).otherwise(
            F.format_string(f"stability index %.4f, limit {threshold:g}; largest CDF gap %.4f; {bins} bins over %d baseline and %d current values",
                            F.col("psi"), F.col("ks"), F.col("n_baseline"), F.col("n_current"))).alias("detail"),
        F.when(skipped, metrics_map()).otherwise(metrics_map(psi=psi, ks=ks)).alias("metrics"))
    return CheckPlan(frame=frame)


def _baseline_key(spec: CheckSpec, column: str):
    """A key naming the same baseline across checks of one run, or None."""
    source = spec.params.get("baseline_table")
    if isinstance(source, str) and not spec.params.get("baseline"):
        return (source, spec.params.get("baseline_column", column))
    return None


def resolve_baseline(spec: CheckSpec, ctx: CheckContext, column: str) -> DataFrame:
    """The baseline sample as a one-column ``x`` DataFrame of doubles.

    A non-empty inline list wins; otherwise a baseline DataFrame (given
    directly, or by name from the context) and its ``baseline_column``
    (default: the checked column), coerced to numbers with NULL and NaN dropped.
    """
    from keelson.operators.drift import numeric_values

    inline = spec.params.get("baseline")
    source = spec.params.get("baseline_table")
    bcol = spec.params.get("baseline_column", column)
    if isinstance(inline, (list, tuple)) and inline:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        frame, bcol = spark.createDataFrame([(float(v),) for v in inline], "x double"), "x"
    elif isinstance(inline, DataFrame):
        frame = inline
    elif isinstance(source, DataFrame):
        frame = source
    elif isinstance(source, str) and source in ctx.baselines:
        frame = ctx.baselines[source]
    else:
        raise ValueError(f"no baseline for drift check on '{column}'")
    if bcol not in frame.columns and len(frame.columns) == 1:
        bcol = frame.columns[0]
    return numeric_values(frame, bcol)


register_check("schema_check", schema_check, "critical")
register_check("null_check", null_check)
register_check("range_check", range_check)
register_check("freshness_check", freshness_check)
register_check("drift_check", drift_check)


def severity_weight(severity: Column) -> Column:
    """Weight of a severity: info 1, warning 2, critical 3, anything else 2."""
    expr = F.lit(DEFAULT_WEIGHT)
    for name, weight in SEVERITY_WEIGHTS.items():
        expr = F.when(severity == F.lit(name), F.lit(weight)).otherwise(expr)
    return expr


def normalized_severity(severity: Column) -> Column:
    """Known severities stay (exact case); anything else becomes 'warning'."""
    return F.when(severity.isin(list(SEVERITY_WEIGHTS)), severity).otherwise(F.lit("warning"))


def clamp_score(score: Column) -> Column:
    """Score clamped to [0, 1] with -0.0 as 0.0; NULL stays NULL."""
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), score))
    return F.when(score.isNull(), F.lit(None).cast("double")).otherwise(clamped + F.lit(0.0))


def checks_from_config(checks: Sequence[Mapping]) -> list[CheckSpec]:
    """CheckSpecs from plain dicts such as ``{"type": "null_check", "column": "amount"}``."""
    specs = []
    for item in checks:
        item = dict(item)
        kind = item.pop("type", None) or item.pop("check", None)
        column = item.pop("column", None)
        severity = item.pop("severity", None)
        specs.append(CheckSpec(kind, column, item, severity))
    return specs
