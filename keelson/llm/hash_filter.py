"""A bitmap of fixed size that tells which hashes cannot be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def build_filter(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the one 64-bit column of ``hashes``.

    Bits are combined on the executors, so at most ``BITS`` of them reach the
    driver whatever the size of the table. A fuller bitmap only lets more
    hashes pass; it never rejects one that is in the table.
    """
    value = F.col(hashes.columns[0])
    bit = F.explode(F.array(F.pmod(value, F.lit(BITS)), F.pmod(F.shiftrightunsigned(value, 32), F.lit(BITS))))
    words = (hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(BITS // 32, dtype="<u4")
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return np.packbits(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The positions of the unsigned ``hashes`` that may be in the table."""
    flags = np.unpackbits(bitmap).view(bool)
    signed = hashes.view(np.int64)
    kept = np.flatnonzero(flags[signed % BITS])
    return kept[flags[(hashes[kept] >> np.uint64(32)).astype(np.int64) % BITS]]
