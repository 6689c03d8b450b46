"""Remove passages that repeat earlier ones anywhere in the corpus, byte for byte.

A rolling hash picks triggers in the text, and triggers cut it into phrases.
As a trigger depends on nothing but the bytes around it, repeated passages are
cut into equal phrases wherever they stand. Equal phrases are settled once, in
the dictionary of distinct phrases. Where distinct phrases surround the same
trigger, as at the edges of a repeated passage, they are cut into pieces of a
few suffixes and, where these differ too, into single suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.distributed import broadcast_if_small, running_total, stored
from keelson.llm.hash_filter import build_filter, may_contain
from keelson.llm.text_blocks import SpanHasher, mix, text_blocks
from keelson.session import reliable_checkpoint

TRIGGER_BYTES = 36
#: Numbers of suffixes in the pieces that differing phrases are cut into, one step after the other.
PIECE_SUFFIXES = (8, 1)

#: A start is counted from here on for the second text of an id, from twice that for the third.
NEXT_TEXT = 1 << 32

PHRASE_SCHEMA = "trigger long, phrase long, doc_id long, start long, suffixes int, lead int"


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``nth``, which numbers the different texts of one id from 0 in the order of their hashes."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    several = hashed.groupBy("doc_id").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least <> most")
    texts = reliable_checkpoint(hashed.select("doc_id", "hash").join(
        broadcast_if_small(reliable_checkpoint(several.select("doc_id"))), "doc_id", "left_semi").distinct())
    later = running_total(texts, ["doc_id"], F.lit(1), ["hash"], texts.count(), "nth").where("nth > 0")
    return (hashed.join(broadcast_if_small(reliable_checkpoint(later)), ["doc_id", "hash"], "left")
            .select("doc_id", "text", F.coalesce("nth", F.lit(0)).cast("long").alias("nth")))


def _phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into phrases: text number, start, number of suffixes, bytes before the trigger, trigger hash and phrase hash.

    Each string of ``length`` bytes, a suffix cut at that length, belongs to
    the trigger with the least hash inside it. A phrase is the run of suffixes
    that share a trigger, with all their bytes.
    """
    size, span = len(data), length - TRIGGER_BYTES + 1
    starts = np.arange(size)
    whole = np.flatnonzero(starts + length <= np.repeat(bounds[1:], np.diff(bounds)))
    if not len(whole):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hasher = SpanHasher(data)
    grams = hasher(starts[:size - TRIGGER_BYTES + 1], starts[:size - TRIGGER_BYTES + 1] + TRIGGER_BYTES)
    place_bits = np.uint64(int(size).bit_length())
    ranked = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    ranked[:len(grams)] = (grams >> place_bits << place_bits) | starts[:len(grams)].astype(np.uint64)
    tiles = ranked.reshape(-1, span)
    forward = np.minimum.accumulate(tiles, axis=1).ravel()
    backward = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[whole], forward[whole + span - 1])
    trigger = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    last = np.append(first[1:], len(whole)) - 1
    begin, end = whole[first], whole[last] + length
    text = np.searchsorted(bounds, begin, side="right") - 1
    content = mix(hasher(begin, end) + (end - begin).astype(np.uint64))
    return text, begin - bounds[text], last - first + 1, trigger[first] - begin, grams[trigger[first]], content


def _phrase_table(docs: DataFrame, length: int) -> DataFrame:
    """All phrases of ``docs``, which are numbered.

    ``trigger`` and ``phrase`` are hashes. The phrase holds ``suffixes``
    suffixes from byte ``start`` of the text on, and ``lead`` bytes before its
    trigger.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch["text"]):
                text, start, suffixes, lead, trigger, content = _phrases(data, bounds, length)
                start = start + batch["nth"].to_numpy()[first + text] * NEXT_TEXT
                yield _phrase_batch(trigger, content, batch["doc_id"].take(pa.array(first + text)), start, suffixes, lead)
    return docs.mapInArrow(cut, PHRASE_SCHEMA)


def _phrase_batch(trigger: np.ndarray, phrase: np.ndarray, doc_id: pa.Array, start: np.ndarray, *sizes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), doc_id, pa.array(start.astype(np.int64)),
         *(pa.array(s.astype(np.int32)) for s in sizes)],
        names=["trigger", "phrase", "doc_id", "start", "suffixes", "lead"])


def _pieces(docs: DataFrame, phrases: DataFrame, length: int, width: int) -> DataFrame:
    """Cut phrases into pieces of up to ``width`` suffixes, which are phrases themselves.

    Pieces are cut at multiples of ``width`` bytes before the trigger, so equal
    suffixes lie in pieces at equal distances. The bytes that all suffixes at
    such a distance share become the trigger of the piece: pieces that differ
    there have no suffix in common.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["phrases"]
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            trigger, start, suffixes, lead = (np.asarray(part) for part in lists.flatten().flatten())
            base = start // NEXT_TEXT * NEXT_TEXT
            start = start - base
            for first, data, bounds in text_blocks(batch["text"]):
                own = np.flatnonzero((owner >= first) & (owner < first + len(bounds) - 1))
                least = lead[own] - suffixes[own] + 1
                count = lead[own] // width - least // width + 1
                each, least = np.repeat(own, count), np.repeat(least, count)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                near = (lead[each] // width - nth) * width
                far = np.minimum(lead[each], near + width - 1)
                size = far - np.maximum(least, near) + 1
                at = start[each] + lead[each] - far
                text = bounds[owner[each] - first]
                begin, shared = text + at, text + start[each] + lead[each] - near
                hasher = SpanHasher(data)
                yield _phrase_batch(mix(hasher(shared, shared + length - width + 1) ^ trigger[each].view(np.uint64)),
                                    mix(hasher(begin, begin + size - 1 + length) + size.astype(np.uint64)),
                                    batch["doc_id"].take(pa.array(owner[each])), base[each] + at, size, far)
    wanted = phrases.groupBy("doc_id", _nth()).agg(F.collect_list(F.struct("trigger", "start", "suffixes", "lead")).alias("phrases"))
    return _with_texts(docs, wanted).select("doc_id", "text", "phrases").mapInArrow(cut, PHRASE_SCHEMA)


def _nth() -> Column:
    return F.shiftright("start", 32).alias("nth")


def _with_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``wanted`` to the texts of its documents. Others are mostly filtered out before the shuffle."""
    wanted = stored(wanted)
    bitmap = build_filter(wanted.select(F.xxhash64("doc_id")))

    @F.arrow_udf("boolean")
    def may_be_wanted(hashes: pa.Array) -> pa.Array:
        flags = np.zeros(len(hashes), dtype=bool)
        flags[may_contain(bitmap, hashes.to_numpy().view(np.uint64))] = True
        return pa.array(flags)
    return docs.where(may_be_wanted(F.xxhash64("doc_id"))).join(wanted, ["doc_id", "nth"])


def _later(phrases: DataFrame) -> DataFrame:
    """The phrases that also occur at an earlier place."""
    place = F.struct("doc_id", "start")
    first = stored(phrases.groupBy("trigger", "phrase").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last").drop("last"))
    return phrases.join(first, ["trigger", "phrase"]).where(place != F.col("first")).select("doc_id", "start", "suffixes")


def _differing(phrases: DataFrame) -> DataFrame:
    """The first of each group of equal phrases, where another phrase has the same trigger."""
    dictionary = stored(phrases.groupBy("trigger", "phrase").agg(F.min(F.struct("doc_id", "start", "suffixes", "lead")).alias("at"))
                        .select("trigger", "at.*"))
    shared = stored(dictionary.groupBy("trigger").count().where("count > 1").select("trigger"))
    return dictionary.join(shared, "trigger")


def _repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier in the corpus.

    ``docs`` is numbered. Returns ``doc_id``, ``start`` (raised by ``NEXT_TEXT``
    for each text of the same id before it) and ``suffixes``: that many strings
    from ``start`` on are repeats. Strings never reach over the end of a text.
    """
    phrases = _phrase_table(docs, length)
    common = stored(phrases.groupBy("trigger").count().where("count > 1").select("trigger"))
    phrases = stored(phrases.join(common, "trigger"))
    found = stored(_later(phrases))
    for width in PIECE_SUFFIXES:
        phrases = stored(_pieces(docs, _differing(phrases), length, width))
        found = found.union(stored(_later(phrases)))
    return found


def _covered(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """Merge the bytes of repeated strings into maximal runs."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["start"] + s["suffixes"] - 1 + length) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per row: ``doc_id``,
    ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept``, the remaining bytes, which is null
    where nothing was removed. Null counts as an empty text. Repeats are judged
    on the texts as they came. Earlier means a smaller ``doc_id``, or an earlier
    byte of the same text. Rows that repeat an id and text do not repeat each
    other; different texts under one id follow each other in the order of their
    hashes. Rows with a null id stay whole and count as earlier than none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"].to_pylist()):
                runs = _covered(spans, length)
                ends = [0, *(end for _, end in runs)]
                rest = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(text)]))
                rows.append((len(text) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), rest))
            removed, runs, digests, rests = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["nth"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(rests, pa.binary())], names=["doc_id", "nth", "removed", "runs", "digest", "kept"])

    texts = _numbered(docs)
    at = F.struct(F.col("start").bitwiseAND(NEXT_TEXT - 1).alias("start"), "suffixes")
    wanted = _repeated_passages(texts.where("doc_id is not null"), length).groupBy("doc_id", _nth()).agg(F.collect_list(at).alias("spans"))
    changed = (_with_texts(texts, wanted).select("doc_id", "nth", "text", "spans").mapInArrow(
        cut, "doc_id long, nth long, removed long, runs long, digest string, kept binary").dropDuplicates(["doc_id", "nth"]))
    whole = texts.select("doc_id", "nth", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    return whole.join(changed, ["doc_id", "nth"], "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"), F.coalesce("runs", F.lit(0)).alias("n_spans"),
        F.coalesce("digest", "sha").alias("kept_sha256"), "kept")
