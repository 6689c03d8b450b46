"""Find benchmark passages in training documents, also with some words replaced.

Spaced seeds are masks over consecutive words that ignore some positions. Two
texts that agree under a mask get the same hash, so a replaced word does not
hide a match if a mask skips it. Hits are then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keelson.llm.distributed import drop_ids
from keelson.session import reliable_checkpoint
from keelson.llm.hash_filter import build_filter, may_contain
from keelson.llm.text_blocks import PUNCTUATION, SpanHasher, mix, text_blocks, word_spans

#: A leak is this many consecutive words that agree with a benchmark item in all but a few places.
WINDOW, REPLACED = 13, 2
#: Word positions that each mask compares. Every window with two replaced words has a hit under one of them.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
#: Words kept around a hit: all windows that contain the whole mask.
BEFORE, CONTEXT = WINDOW - SPAN, 2 * WINDOW - SPAN


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, the hash of each word (never 0) and the number of its text."""
    for first, data, bounds in text_blocks(pc.utf8_lower(texts)):
        starts, ends, text = word_spans(data, bounds, PUNCTUATION)
        yield first, SpanHasher(data)(starts, ends) | np.uint64(1), text


def _whole_lengths(benchmark: DataFrame) -> list[int]:
    """The numbers of words of items that are too short for a window, at most ``WINDOW - 1`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, text in _words(batch["text"]):
                sizes = np.unique(np.bincount(text)) if len(words) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(sizes[(sizes > 0) & (sizes < WINDOW)])], names=["length"])
    return sorted(row["length"] for row in benchmark.select("text").mapInArrow(count, "length long").distinct().collect())


def _short_passages(words: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``length`` words of one text start, the hash of them all, and the words, filled up with zeros."""
    whole = np.flatnonzero(text[length - 1:] == text[:max(0, len(text) - length + 1)])
    around = np.zeros((len(whole), CONTEXT), dtype=np.uint64)
    hashes = np.full(len(whole), length + 100, dtype=np.uint64)
    for offset in range(length):
        around[:, offset] = words[whole + offset]
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[whole + offset]
    return whole, mix(hashes), around


def _seeds(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block and mask: rows, mask hashes, and a view of the words around each hit (0: none)."""
    for first, words, text in _words(texts):
        if len(words) < SPAN:
            continue
        # Between two texts stand as many zeros as a context can reach, so no context sees another text.
        place = np.arange(len(words)) + BEFORE + (text - text[0]) * CONTEXT
        padded = np.zeros(place[-1] + CONTEXT + 1, dtype=np.uint64)
        padded[place] = words
        around = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)
        whole = np.flatnonzero(text[SPAN - 1:] == text[:len(text) - SPAN + 1])
        for number, mask in enumerate(MASKS):
            hashes = np.full(len(whole), number + 1, dtype=np.uint64)
            for offset in mask:
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[whole + offset]
            yield first + text[whole], mix(hashes), around[place[whole] - BEFORE]


def _short_seeds(texts: pa.Array, lengths: list[int], whole_texts: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same for passages of some ``lengths``, or only for those that are ``whole_texts``."""
    for first, words, text in _words(texts) if lengths else ():
        size = np.bincount(text)
        for length in lengths:
            start, hashes, around = _short_passages(words, text, length)
            kept = np.flatnonzero(size[text[start]] == length) if whole_texts else slice(None)
            yield first + text[start[kept]], hashes[kept], around[kept]


def _seed_table(texts: DataFrame, key: str, lengths: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """``seed``, ``key`` and ``words`` for each mask position whose hash passes the filter ``bits``,
    and for passages of the ``lengths`` of short items. Without a filter these are whole texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, hashes, words in chain(_seeds(batch["text"]), _short_seeds(batch["text"], lengths, bits is None)):
                if bits is not None:
                    kept = may_contain(bits, hashes)
                    rows, hashes, words = rows[kept], hashes[kept], words[kept]
                flat = pa.array(np.ascontiguousarray(words).ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch[key].take(pa.array(rows)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * CONTEXT), flat)],
                    names=["seed", key, "words"])
    return texts.select(F.col(key).cast("long"), "text").mapInArrow(cut, f"seed long, {key} long, words array<long>")


@F.arrow_udf(IntegerType())
def _agreement(words: pa.Array, item_words: pa.Array) -> pa.Array:
    """In how many words both contexts agree, in the best window or as a whole; 0 if they share no passage."""
    ours, theirs = (side.flatten().to_numpy().reshape(-1, CONTEXT) for side in (words, item_words))
    points = np.where((ours == 0) | (theirs == 0), -WINDOW, ours == theirs)
    best = np.lib.stride_tricks.sliding_window_view(points, WINDOW, axis=1).sum(axis=2).max(axis=1)
    whole = np.where((ours == theirs).all(axis=1), (ours != 0).sum(axis=1), 0)
    return pa.array(np.where(best >= WINDOW - REPLACED, best, whole), pa.int32())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain part of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. A document leaks an item if 13 consecutive words of both agree in
    at least 11 places, or if it contains all words of a shorter item in a row;
    case and punctuation do not count. Returns one row per leaking document and
    item: ``doc_id``, ``item_id`` and ``agreeing_words``, the most in one
    window. Items that share a passage are all returned. Null texts and texts
    without words match nothing.
    """
    lengths = _whole_lengths(benchmark)
    items = reliable_checkpoint(_seed_table(benchmark, "item_id", lengths).withColumnRenamed("words", "item_words"))
    # Passages are compared once, however many items share them; the items come back afterwards.
    known = items.select("seed", "item_words").distinct()
    hits = _seed_table(docs, "doc_id", lengths, build_filter(known.select("seed"))).join(known, "seed")
    leaked = (hits.withColumn("agreeing_words", _agreement("words", "item_words")).where("agreeing_words > 0")
              .groupBy("doc_id", "seed", "item_words").agg(F.max("agreeing_words").alias("agreeing_words")))
    return leaked.join(items, ["seed", "item_words"]).groupBy("doc_id", "item_id").agg(F.max("agreeing_words").alias("agreeing_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that leak no benchmark item. Rows with a null id are kept."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id").where("doc_id is not null").distinct()
    return drop_ids(docs, leaks)
