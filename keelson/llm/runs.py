"""Find passages that repeat themselves over and over within one text, and cut them down to one copy.

A run is a stretch of words with a period: words that far apart are the same.
Suffixes of a text are joined into classes by decreasing length of their common
beginning, as Kruskal's algorithm joins nodes by decreasing weight. A class is
an ordered set of positions. Where two positions become neighbours in a class
and lie no further apart than their common beginning is long, the text between
them is repeated at once: they are the seed of a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_blocks import WHITESPACE, SpanHasher, text_blocks, word_spans

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def least_common_beginning(min_length: int, min_copies: int) -> int:
    """The least number of words that the first two copies of any reported run have in common."""
    return min(max(min_length - period, (min_copies - 1) * period) for period in range(1, min_length + 1))


def _texts_with_repeats(hashes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """The numbers of the texts in which some ``width`` consecutive words occur twice."""
    whole = np.flatnonzero(text[width - 1:] == text[:len(text) - width + 1]) if len(text) >= width else np.zeros(0, np.int64)
    stretch = text[whole].astype(np.uint64)
    for offset in range(width):
        stretch = stretch * np.uint64(0x9E3779B97F4A7C15) + hashes[whole + offset]
    order = np.argsort(stretch)
    same = stretch[order[1:]] == stretch[order[:-1]]
    return np.unique(text[whole[order[1:][same]]])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each has in common with the one before it (0 for the first).

    Ranks by the first 1, 2, 4, ... words give the order, and then the common
    beginnings, from the longest ranks down. No suffix may begin another.
    """
    size, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max(initial=0) + 1 < size:
        later = np.zeros(size, dtype=np.int64)
        later[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(size + 1) + later, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1])
    common = np.zeros(size, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], -1)
        here, before = (np.minimum(side + common[1:], size) for side in (order[1:], order[:-1]))
        common[1:] += (1 << level) * ((padded[here] == padded[before]) & (here < size) & (before < size))
    return order, common


def find_runs(words: np.ndarray, min_length: int = 24, min_copies: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start, then period.

    A run has its smallest period, at least ``min_length`` words and at least
    ``min_copies`` periods, and no neighbouring word continues it. ``words``
    are numbers; the last must occur nowhere else.
    """
    order, common = sorted_suffixes(words)
    joins = np.flatnonzero(common >= least_common_beginning(min_length, min_copies))
    joins = joins[np.argsort(-common[joins], kind="stable")]
    known, found, classes = words.tolist(), [], {}

    def seed(first: int, second: int, shared: int) -> None:
        period = second - first
        if (period + shared >= max(min_length, min_copies * period)
                and (first == 0 or known[first - 1] != known[second - 1])):
            found.append((first, period + shared, period))

    for a, b, shared in zip(order[joins - 1].tolist(), order[joins].tolist(), common[joins].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        places = [bisect_left(large, position) for position in small]
        for k, (position, place) in enumerate(zip(small, places)):
            if place and (k == 0 or places[k - 1] < place):
                seed(large[place - 1], position, shared)
            if place < len(large) and (k + 1 == len(small) or places[k + 1] > place):
                seed(position, large[place], shared)
        for k, (position, place) in enumerate(zip(small, places)):
            large.insert(place + k, position)
            classes[position] = large
        classes[a] = classes[b] = large
    return sorted(found, key=lambda run: (run[0], run[2]))


def _numbered(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words, and a last one of its own."""
    numbers: dict[bytes, int] = {}
    return np.array([*(numbers.setdefault(word, len(numbers)) for word in words), -1], dtype=np.int64)


def collapse_runs(docs: DataFrame, min_length: int = 24, min_copies: int = 3) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space. Returns one row per row: ``doc_id``,
    ``runs`` (an array of ``start``, ``length`` and ``period`` in words, by
    start, then period) and ``collapsed``, the words that are left, joined by
    single spaces. A word goes if any run has it after its first period. A null
    text counts as empty and has no runs. Rows that repeat an id are
    independent of each other.
    """
    width = least_common_beginning(min_length, min_copies)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch["text"]):
                starts, ends, text = word_spans(data, bounds, WHITESPACE)
                candidates = set(_texts_with_repeats(SpanHasher(data)(starts, ends), text, width).tolist())
                runs, collapsed = [], []
                for number, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    words, found = data[begin:end].tobytes().split(), []
                    if number in candidates:
                        found = find_runs(_numbered(words), min_length, min_copies)
                        kept = np.ones(len(words), dtype=bool)
                        for start, length, period in found:
                            kept[start + period:start + length] = False
                        words = [word for word, keep in zip(words, kept.tolist()) if keep]
                    runs.append([dict(zip(RUN.names, run)) for run in found])
                    collapsed.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(runs)), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
