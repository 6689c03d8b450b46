"""Helpers for small derived frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put several one-row frames with distinct columns side by side.

    The frames are stacked by name and folded with ``max``. Each column is set
    in exactly one of them, so the fold picks its value. No join is planned.
    """
    if not frames:
        raise ValueError("nothing to combine")
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def ntz_literal(value: str):
    """A ``TIMESTAMP_NTZ`` literal from ``'YYYY-MM-DD[ HH:MM:SS]'`` text, free of
    any session or Python time zone."""
    text = value if " " in value or "T" in value else f"{value} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ'{text.replace('T', ' ')}'")


def utc_literal(value: str):
    """A ``TIMESTAMP`` (instant) literal read as UTC."""
    text = value.replace("T", " ").rstrip("Z")
    return F.expr(f"to_utc_timestamp(TIMESTAMP_NTZ'{text}', 'UTC')").cast("timestamp")
