"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys holding at least ``min_share`` of the non-NULL rows of ``df``.

    One aggregation gives the count of every key and, as its rollup row, the
    total. At most ``1 / min_share`` keys can qualify and they are among the
    most frequent keys, so only the total and that many top keys reach the
    driver, a proven bound. Only the key column is read.
    """
    keyed = df.select(key).where(F.col(key).isNotNull())
    limit = int(1 / min_share) + 1
    counted = keyed.rollup(key).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_total"))
    rows = counted.orderBy(F.desc("_total"), F.desc("count")).limit(limit + 1).collect()
    if not rows or rows[0]["_total"] != 1 or rows[0]["count"] == 0:
        return []
    total = rows[0]["count"]
    return [r[key] for r in rows[1:] if r["count"] >= min_share * total]


def split_skew_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                    hot: list | None = None, min_share: float = 0.01) -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key) without a straggler task.

    Rows of hot keys join a broadcast copy of just those lookup rows (at most
    ``1 / min_share`` of them). The remaining rows take an ordinary join, where
    Spark broadcasts the lookup only if its measured size is under the
    broadcast threshold and otherwise shuffles both sides. The two halves are
    unioned; every row of ``big`` lands in exactly one of them. Rows with a NULL
    key match nothing: a left join appends them as they are, so they never
    meet in one task. ``how`` is 'left' or 'inner'.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if hot is None:
        hot = hot_keys(big, key, min_share)
    keyed = big.where(F.col(key).isNotNull())
    if hot:
        is_hot = F.col(key).isin(hot)
        joined = (keyed.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, how)
                  .unionByName(keyed.where(~is_hot).join(lookup.where(~is_hot), key, how)))
    else:
        joined = keyed.join(lookup, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(big.where(F.col(key).isNull()), allowMissingColumns=True)
