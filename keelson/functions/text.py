"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def normalize_category(col: Column | str) -> Column:
    """Category as staged: spaces trimmed, then lower-cased. NULL stays NULL."""
    return F.lower(trim_spaces(col))
