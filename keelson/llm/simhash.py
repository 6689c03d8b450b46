"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ
in few bits. All pairs within ``d`` bits are found by hashing balls: every
fingerprint emits each variant that differs from it in at most half of ``d``
bits. Two fingerprints within ``d`` bits always have a variant in common, and
two that have one are never further apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelson.llm.components import connected_components
from keelson.session import reliable_checkpoint

HASH_SEED = 42
BITS = 64
#: Variants that a task holds at once, and fingerprints per group that the grouping aims at.
VARIANTS_AT_ONCE = 2_000_000
GROUP_TARGET = 1_000

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text as an unsigned integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle_words, len(words)):]
    counts, total = np.zeros((8, 256), dtype=np.int64), len(ends)
    lanes = np.arange(8) * 256
    for at in range(0, total, 1 << 16):
        hashes = np.fromiter((xxh64_intdigest(flat[s:e - 1], HASH_SEED)
                              for s, e in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])), np.uint64)
        lane_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + lanes
        counts += np.bincount(lane_bytes.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BYTE_BITS * 2 > total).ravel()
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprint_column(text, shingle_words: int):
    """A column with the fingerprint of ``text`` as a signed 64-bit integer.

    Texts are lower-cased over A-Z and cut into words at ASCII white space. A
    bit is set if more than half of the shingles' XXH64 values have it, with
    repeats. A text with fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.large_binary())), np.uint64)
        return pa.array(values.view(np.int64))
    return of_batch(text)


@lru_cache(maxsize=64)
def _masks(bits: int, most: int) -> np.ndarray:
    """Every way to flip at most ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)],
                    dtype=np.uint64)


def _meetings(values: np.ndarray, owners: np.ndarray, spare: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of owners that emit a common variant of their lowest ``bits`` bits.

    ``spare`` holds how many bits each may still flip. A set with too many
    variants to hold is halved by its next bit, where flipping costs one.
    Owners of one variant are paired in a chain.
    """
    if len(values) < 2:
        return
    levels, members = np.unique(spare, return_counts=True)
    needed = sum(int(n) * sum(comb(bits, k) for k in range(s + 1)) for s, n in zip(levels.tolist(), members))
    if needed > VARIANTS_AT_ONCE and bits > 0:
        bit = np.uint64(1 << (bits - 1))
        for wanted in (np.uint64(0), bit):
            left = spare - ((values & bit) != wanted)
            keep = left >= 0
            yield from _meetings(values[keep], owners[keep], left[keep], bits - 1)
        return
    low = np.uint64((1 << bits) - 1)
    variants, emitters = [], []
    for s in levels.tolist():
        chosen, masks = spare == s, _masks(bits, min(s, bits))
        variants.append(((values[chosen] & low)[:, None] ^ masks).ravel())
        emitters.append(np.repeat(owners[chosen], len(masks)))
    variants, emitters = np.concatenate(variants), np.concatenate(emitters)
    order = np.argsort(variants)
    variants, emitters = variants[order], emitters[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    yield emitters[same], emitters[same + 1]


def _join(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets given by ``label`` along links; a set is named by its least member."""
    while True:
        a, b = label[left], label[right]
        if (a == b).all():
            return label
        following = label.copy()
        np.minimum.at(following, np.maximum(a, b), np.minimum(a, b))
        while (following[following] != following).any():
            following = following[following]
        label = following


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has distinct ``fingerprint`` values with a ``node`` id
    each. Variants are shuffled by their leading bits: a fingerprint travels
    once to each group that any of its variants falls into, and the group's
    task spells the variants out, joins equal ones and verifies the distance.
    Instead of all pairs a group returns a spanning forest of its links, so a
    group of thousands of near copies gives thousands of rows, not millions.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: two balls of half its radius meet in the middle")
    radius = max_distance // 2
    lead = min(24, max(1, (fingerprints.count() // GROUP_TARGET).bit_length()))
    flips = [int(m) for m in _masks(lead, min(radius, lead))]

    def link(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        nodes = group["node"].to_numpy()
        order = np.argsort(nodes)
        values, nodes = values[order], nodes[order]
        prefix = np.uint64(group["prefix"][0].as_py())
        apart = np.bitwise_count((values >> np.uint64(BITS - lead)) ^ prefix).astype(np.int64)
        label = np.arange(len(nodes))
        for a, b in _meetings(values, np.arange(len(values)), radius - apart, BITS - lead):
            close = np.bitwise_count(values[a] ^ values[b]) <= max_distance
            label = _join(label, a[close], b[close])
        linked = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})

    top = F.shiftrightunsigned("fingerprint", BITS - lead)
    return (fingerprints
            .select("node", "fingerprint", F.explode(F.array([top.bitwiseXOR(F.lit(m)) for m in flips])).alias("prefix"))
            .groupBy("prefix").applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by small bit distances.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest ``doc_id`` reachable over links of at
    most ``max_distance`` bits, the document itself included. Null and empty
    texts have fingerprint 0 and are linked like any other. Rows with a null
    ``doc_id`` keep their fingerprint and get the component of their
    fingerprint, or null if no row with an id belongs to it.
    """
    prints = reliable_checkpoint(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = reliable_checkpoint(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = fingerprint_links(distinct, max_distance)
    merged = connected_components(links)
    components = reliable_checkpoint(distinct.join(merged, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def fingerprint_hex(column):
    """A signed 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
