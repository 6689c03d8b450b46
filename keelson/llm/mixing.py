"""Mix sources to target weights by repeating documents.

Each source gets a share of the mix. The share divided by the source's size is
its repetition rate: every document is taken ``floor(rate)`` times and once
more with the remaining fraction as probability, drawn from a hash of its id.
Documents fall into lots by that hash. How many lots of a source get the extra
copy is set by their real sizes, so small sources come near their targets too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.distributed import broadcast_if_small
from keelson.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: So many lots are told apart. A source misses its target by about half a lot: one document, or one part in 8,192.
LOTS = 4096


def word_count(text):
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources take ``weights`` in turn, by code point, null last. The targets
    share out the total size by weight. A target stops at its cap of
    ``max_repeats`` times the source's size, and the excess goes to the other
    sources by weight until no target is above its cap.

    With the sources in order of cap per weight, those that stop come first.
    The others share what is left at one level per unit of weight; it is the
    level of the first source whose cap reaches it. The windows hold one row
    per source, not per document.
    """
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last()))
    by_room = Window.orderBy("room", "place")
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier_caps = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (sizes
            .withColumn("place", place)
            .withColumn("weight", F.element_at(in_turn, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everyone) - earlier_caps) / F.sum("weight").over(rest))
            .withColumn("shared", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "place", "level"))).over(everyone)["level"])
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("shared"), F.col("cap"))).alias("target")))


def _lot(id_column: str, seed: int):
    """The lot of a document, 0 to ``LOTS - 1``, drawn from its id."""
    return F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(LOTS)).cast("int")


def _rates(docs: DataFrame, weights: tuple[float, ...], max_repeats: float, seed: int) -> DataFrame:
    """``of_source``, ``source_size``, ``target``, ``whole`` and ``lots``, one row per source.

    Each document of the source is taken ``whole`` times, and those in the
    first ``lots`` lots once more. The number of lots is the one whose words
    come nearest to what is missing to the target.
    """
    sizes = reliable_checkpoint(docs.groupBy("source", _lot("doc_id", seed).alias("lot")).agg(F.sum(word_count(F.col("text"))).alias("words")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = reliable_checkpoint(targets.withColumn("whole", F.floor(rate).cast("int"))).withColumnRenamed("source", "of_source")
    up_to = sizes.select("source", (F.col("lot") + 1).alias("lots"), F.sum("words").over(Window.partitionBy("source").orderBy("lot")).alias("words"))
    choices = up_to.union(sizes.select("source", F.lit(0), F.lit(0)).distinct())
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    return (choices.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("of_source")))
            .groupBy("of_source", "source_size", "target", "whole").agg(F.min_by("lots", F.struct(F.abs(F.col("words") - missing), "lots")).alias("lots")))


def _with_copies(rows: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Add the columns of ``rates`` and ``copies`` to rows with ``id``, ``source`` and other columns."""
    return (rows.join(broadcast_if_small(reliable_checkpoint(rates)), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.col("whole") + (_lot("id", seed) < F.col("lots")).cast("int")))


def repetition(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3, seed: int = 42) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` (both of its source) and ``copies``. Reruns
    give the same copies. Rows that repeat an id share its draw. Sources
    without words have target 0 and their documents are taken 0 times. Null is
    a source of its own.
    """
    sized = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return (_with_copies(sized, _rates(docs, weights, max_repeats, seed), seed)
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3, seed: int = 42) -> DataFrame:
    """The mixed corpus: every row of ``docs``, all columns kept, as often as ``repetition`` decides."""
    rows = docs.select(F.col("doc_id").alias("id"), "source", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (_with_copies(rows, _rates(docs, weights, max_repeats, seed), seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))
