"""Time conversions between epoch seconds, instants and wall-clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_epoch_micros(col: str) -> Column:
    """Microseconds since the epoch of a wall-clock UTC ``TIMESTAMP_NTZ`` column,
    independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, `{col}`)")


def epoch_seconds_decimal(micros: Column) -> Column:
    """Epoch seconds with microsecond precision as an exact decimal."""
    return (micros.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(24,6)")


def window_start_micros(micros: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``micros`` (floor)."""
    w = width_seconds * 1_000_000
    return F.floor(micros / F.lit(w)).cast("long") * F.lit(w)


def clock_label(epoch_seconds: Column) -> Column:
    """UTC 24-hour ``HH:MM:SS`` label of an epoch-seconds value, computed
    arithmetically so the session time zone plays no part."""
    sod = F.pmod(F.floor(epoch_seconds).cast("long"), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))


def utc_date(column: str) -> Column:
    """Calendar date in UTC of an instant, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))
