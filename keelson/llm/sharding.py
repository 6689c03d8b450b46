"""Deal documents into shards of near-equal size that keep linked documents together.

Documents with equal texts are linked. Balanced label propagation starts from
shards drawn by hash. Round by round, linked documents move to the shard where
most of their neighbours started, as long as its quota of bytes lasts; those
turned away try their next neighbours' shard. What the rounds leave, and the
documents without links, then even out the sizes one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.distributed import broadcast_if_small, running_total
from keelson.session import reliable_checkpoint

ROW_OVERHEAD = 16
#: Where nothing else fits, groups may take a shard above its equal part by one in so many bytes.
EVEN_TO = 100
#: A text that exceeds a shard is cut into groups along so many grains per shard.
GRAINS = 8
TEXT = ["text_hash", "text_crc32", "size"]
GROUP = [*TEXT, "portion"]


def _per_shard(df: DataFrame, value: str, n_shards: int) -> list[int]:
    """The sum of ``value`` on every shard: ``n_shards`` numbers."""
    loads = [0] * n_shards
    for row in df.groupBy("shard").agg(F.sum(value).alias("load")).collect():
        loads[row["shard"]] = row["load"]
    return loads


def _lookup(shard: Column, values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard + 1)


def linked_pieces(rows: DataFrame, capacity: int) -> DataFrame:
    """The texts of several rows in pieces, one for each ``grain`` of ``rows`` that holds the text.

    Pieces with one ``portion`` number form a group that moves as one. A text
    has a single group unless it exceeds ``capacity``; then each group is as
    large as a shard can take, so that the text ends on few shards.
    """
    of_text = Window.partitionBy(*TEXT)
    before = F.coalesce(F.sum("bytes").over(of_text.orderBy("grain").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = (rows.groupBy(*TEXT, "grain").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
              .withColumn("copies", F.sum("n").over(of_text)).where("copies > 1"))
    width = F.greatest(F.lit(1), capacity - F.max("bytes").over(of_text))
    portion = F.when(F.sum("bytes").over(of_text) > capacity, F.floor(before / width)).otherwise(0)
    return pieces.select(*TEXT, "grain", "bytes", portion.cast("long").alias("portion"))


def linked_groups(pieces: DataFrame, n_shards: int) -> DataFrame:
    """One row per group: its ``bytes`` and ``labels``, the shards where its rows start, most of them first."""
    starts = pieces.groupBy(*GROUP, (F.col("grain") % n_shards).alias("start")).agg(F.sum("bytes").alias("bytes"))
    label = F.struct(-F.col("bytes"), F.xxhash64(*GROUP, "start").alias("draw"), F.col("start").alias("shard"))
    return (starts.groupBy(*GROUP).agg(F.sum("bytes").alias("bytes"), F.array_sort(F.collect_list(label)).alias("labels"))
            .select(*GROUP, "bytes", F.col("labels.shard").alias("labels"), _size_class("bytes").alias("class"), F.lit(None).cast("int").alias("shard")))


def _ahead(movers: DataFrame, rows: int) -> DataFrame:
    """Add ``ahead``: the bytes that want the same shard and go first, larger groups before smaller ones."""
    larger = Window.partitionBy("wish").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    classes = movers.groupBy("wish", "class").agg(F.sum("bytes").alias("sum")).select(
        "wish", "class", F.coalesce(F.sum("sum").over(larger), F.lit(0)).alias("larger"))
    # At most one row per shard and power of four.
    return (running_total(movers, ["wish", "class"], F.col("bytes"), GROUP, rows, "among")
            .join(F.broadcast(classes), ["wish", "class"]).withColumn("ahead", F.col("larger") + F.col("among")))


def propagate(groups: DataFrame, capacity: int, n_shards: int, rounds: int) -> DataFrame:
    """Give groups of linked documents a ``shard``, each group one.

    In each round, every group without a shard wants the first of its labels
    that has room for all of it, or any shard with room, drawn by hash, if none
    of its neighbours' has. A shard admits groups until its quota is used up;
    the others try again in the next round. Once nobody is admitted, quotas
    grow by one part in ``EVEN_TO``. Ends after ``rounds`` rounds, when all
    groups have a shard, or when the larger quotas admit nobody. Groups that are
    left have a null ``shard``.
    """
    count, quota = groups.count(), capacity
    waiting = count
    for number in range(rounds):
        if not waiting:
            break
        room = [quota - load for load in _per_shard(groups.where("shard is not null"), "bytes", n_shards)]
        has_room = lambda shard: _lookup(shard, room) >= F.col("bytes")
        others = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), has_room)
        drawn = F.get(others, F.pmod(F.xxhash64(*GROUP, F.lit(number)), F.greatest(F.size(others), F.lit(1))).cast("int"))
        wish = F.coalesce(F.get(F.filter("labels", has_room), F.lit(0)), drawn)
        movers = _ahead(groups.where("shard is null").withColumn("wish", wish).where("wish is not null"), count)
        admitted = movers.where(F.col("ahead") + F.col("bytes") <= _lookup(F.col("wish"), room)).select(*GROUP, "wish")
        groups = reliable_checkpoint(groups.join(admitted, GROUP, "left").withColumn("shard", F.coalesce("shard", "wish")).drop("wish"))
        before, waiting = waiting, groups.where("shard is null").count()
        if waiting == before:
            if quota > capacity:
                break
            quota += capacity // EVEN_TO
    return groups


def _fill(loads: list[int], amount: int) -> list[float]:
    """How much each shard takes of ``amount`` so that the lowest loads rise to one level."""
    ordered, below = sorted(loads), 0
    for n, load in enumerate(ordered, 1):
        below += load
        level = (amount + below) / n
        if n == len(ordered) or level <= ordered[n]:
            break
    return [max(0.0, level - load) for load in loads]


def _in_classes(df: DataFrame, order: list[str], rows: int) -> DataFrame:
    """Add what ``even_out`` needs to ``df``, which has a ``class``."""
    return reliable_checkpoint(running_total(df, ["class"], F.col("size"), order, rows, "ahead"))


def _size_class(size: str) -> Column:
    return F.floor(F.log2(size) / 2).cast("int")


def even_out(free: DataFrame, loads: list[int], n_shards: int) -> Column:
    """A ``shard`` for each row of ``free``, so that all shards end near the same load.

    ``free`` has ``size``, its ``class`` (a power of four) and ``ahead``, the
    size of the rows before it in its class. Classes are dealt from large to
    small documents, and each class fills the shards that are lowest by then,
    so the smallest documents settle what the larger ones left uneven.
    """
    amounts = {r["class"]: r["amount"] for r in free.groupBy("class").agg(F.sum("size").alias("amount")).collect()}
    middle, shard = F.col("ahead") + F.col("size") / 2, F.lit(0)
    for size_class in sorted(amounts, reverse=True):
        ends, end = [], 0.0
        for part in _fill(loads, amounts[size_class])[:-1]:
            end += part
            ends.append(end)
        place = sum(((middle >= F.lit(e)).cast("int") for e in ends), F.lit(0))
        shard = F.when(F.col("class") == size_class, place).otherwise(shard)
        dealt = _per_shard(free.where(F.col("class") == size_class).withColumn("shard", place), "size", n_shards)
        loads = [a + b for a, b in zip(loads, dealt)]
    return shard


def assign_shards(docs: DataFrame, n_shards: int = 40, rounds: int = 12, seed: int = 42) -> DataFrame:
    """Assign every row of ``docs`` to one of ``n_shards`` shards of near-equal size.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A row's
    size is the UTF-8 length of its text plus a fixed overhead; null counts as
    an empty text. Returns one row per row: ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, which numbers the rows of a shard
    from 0 without gaps. Equal texts share a shard if one has room for them all
    within ``rounds`` rounds of propagation. Rows that repeat an id, and rows
    with a null id, are rows like any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = reliable_checkpoint(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_shards * GRAINS)).cast("int").alias("grain")))
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    capacity = -(-total["bytes"] // n_shards)

    pieces = reliable_checkpoint(linked_pieces(rows, capacity))
    groups = propagate(reliable_checkpoint(linked_groups(pieces, n_shards)), capacity, n_shards, rounds).where("shard is not null")
    placed = reliable_checkpoint(pieces.join(groups.select(*GROUP, "shard"), GROUP).select(*TEXT, "grain", "bytes", "shard"))

    dealt = reliable_checkpoint(
        rows.join(broadcast_if_small(placed.drop("bytes")), [*TEXT, "grain"], "left")
        .withColumn("class", _size_class("size")))
    free = _in_classes(dealt.where("shard is null").drop("shard"), ["doc_id", "text_hash"], total["rows"])
    columns = ["doc_id", "size", "text_crc32", "text_hash", "shard"]
    evened = free.withColumn("shard", even_out(free, _per_shard(placed, "bytes", n_shards), n_shards)).select(*columns)
    everywhere = reliable_checkpoint(dealt.where("shard is not null").select(*columns).union(evened))
    return (running_total(everywhere, ["shard"], F.lit(1), ["doc_id", "text_hash"], total["rows"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))
