"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import reliable_checkpoint


def _to_least_neighbour(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least, "node").select("node", "other", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """Label nodes with the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``. The result has ``node``
    and ``component``, one row per node that can reach a smaller one; nodes
    without a row are the smallest of their component. Nulls and self-links are ignored, repeated
    links count once.

    Each round hangs the larger neighbours of a node below its least
    neighbour, then the smaller ones, until the links form one star per
    component. The rounds grow with the logarithm of the longest path. A
    node's neighbours are never gathered: rounds are minimum aggregates, which
    Spark combines before the shuffle, and joins, which it splits when skewed.
    Every round is checkpointed, so a lost executor costs one round.
    """
    stars = reliable_checkpoint(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        both = stars.select("node", F.col("root").alias("other")).union(
            stars.select(F.col("root").alias("node"), F.col("node").alias("other")))
        least = reliable_checkpoint(
            both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("least")))
        wide = reliable_checkpoint(
            _to_least_neighbour(both.where("other > node"), least)
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = reliable_checkpoint(wide.groupBy("node").agg(F.min("other").alias("least")))
        narrow = reliable_checkpoint(
            _to_least_neighbour(wide, least).select(F.col("other").alias("node"), F.col("least").alias("root"))
            .where("node <> root").union(least.select("node", F.col("least").alias("root"))).distinct())
        settled = narrow.join(stars, ["node", "root"], "left_anti").isEmpty() and narrow.count() == stars.count()
        stars = narrow
        if settled:
            return stars.select("node", F.col("root").alias("component"))
