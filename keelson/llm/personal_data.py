"""Find and mask personal data, and the words that give it away.

E-mail and IP addresses, payment cards and phone numbers have a form of their
own. Other words reveal them by company: if a word is found almost only in texts
with one address, whoever reads the word knows the address. How much a word tells is
estimated from the whole corpus, and words above a threshold are masked too,
wherever they stand: a text without the address is where they give it away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.distributed import broadcast_if_small
from keelson.llm.hash_filter import build_filter, may_contain
from keelson.llm.text_blocks import LOWER, PUNCTUATION, SpanHasher, text_blocks, word_spans
from keelson.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of an entity that tell one context from another.
NEARBY = 8
#: A word is masked if it tells at least this share of what the entity itself tells, seen in so many different contexts.
DISCLOSURE, LEAST_CONTEXTS = 0.8, 3
#: A task adds up its counts of so many terms before it hands them on.
HELD_TERMS = 1 << 18

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[A-Za-z0-9\u0080-\U0010FFFF]+")
_DIGITS = str.maketrans("", "", " ().+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outwards from each ``@``, so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of all addresses and numbers, in order; ends are exclusive."""
    found = [(start, end, 0) for start, end in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = match[0].translate(_DIGITS)
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda e: (e[0], e[2], e[1]))


def _hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


_ENTITIES = pa.list_(pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.int64()), ("context", pa.int64())]))


def _with_context(text: str, entity: tuple[int, int, int]) -> dict:
    start, end, kind = entity
    words = _WORD.findall(text[max(0, start - 40 * NEARBY):start])[-NEARBY:] + _WORD.findall(text[end:end + 40 * NEARBY])[:NEARBY]
    return {"start": start, "end": end, "kind": kind, "value": _hash(text[start:end].lower()), "context": _hash(" ".join(words).lower())}


def _entity_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``entities`` of every document: place, kind, and hashes of the value and of the words around it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, maybe in zip(batch["text"], pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()):
                text = text.as_py() if maybe else ""
                rows.append([_with_context(text, entity) for entity in find_entities(text)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, _ENTITIES)], names=["doc_id", "entities"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, entities array<struct<start: int, end: int, kind: int, value: long, context: long>>")


def _add_up(values: np.ndarray, counts: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and their counts, after each value in ``more`` counted once more."""
    found, place = np.unique(np.concatenate([values, *more]), return_inverse=True)
    total = np.bincount(place[len(values):], minlength=len(found))
    total[place[:len(values)]] += counts
    return found, total


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` occurs."""
    bitmap = build_filter(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                data = LOWER[data]
                starts, ends, text = word_spans(data, bounds, PUNCTUATION)
                hashes = SpanHasher(data)(starts, ends)
                kept = may_contain(bitmap, hashes)
                waiting.append(np.unique(np.stack([text[kept], hashes[kept].view(np.int64)]), axis=1)[1])
                if sum(map(len, waiting)) >= HELD_TERMS:
                    values, counts = _add_up(values, counts, waiting)
                    waiting = []
                    if len(values) >= HELD_TERMS:
                        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["term", "documents"])
                        values, counts = values[:0], counts[:0]
        values, counts = _add_up(values, counts, waiting)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["term", "documents"])
    return (docs.select("text").mapInArrow(scan, "term long, documents long")
            .groupBy("term").agg(F.sum("documents").alias("documents")).join(terms, "term"))


def _outside(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the words from ``starts`` to ``ends`` share no character with an entity of ``text``."""
    entities = np.array([e[:2] for e in find_entities(text)], dtype=np.int64).reshape(-1, 2)
    reach = np.concatenate([[0], np.maximum.accumulate(entities[:, 1])])
    return reach[np.searchsorted(entities[:, 0], ends)] <= starts


def _free_words(texts: pa.Array, bitmap: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, hash, start and end, in code points, of the words outside of entities, or only of those that pass the filter."""
    for first, data, bounds in text_blocks(texts):
        starts, ends, text = word_spans(data, bounds, PUNCTUATION)
        hashes = SpanHasher(LOWER[data])(starts, ends)
        kept = np.arange(len(hashes)) if bitmap is None else may_contain(bitmap, hashes)
        if not len(kept):
            continue
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        text, hashes = text[kept], hashes[kept]
        starts, ends = (points[side[kept]] - points[bounds[text]] for side in (starts, ends))
        rows, begin = np.unique(text, return_index=True)
        free = np.concatenate([_outside(texts[first + int(row)].as_py(), starts[a:b], ends[a:b])
                               for row, a, b in zip(rows, begin, [*begin[1:], len(text)])])
        yield first + text[free], hashes[free].view(np.int64), starts[free], ends[free]


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of every occurrence of ``terms`` outside of entities, in code points."""
    bitmap = build_filter(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, hashes, starts, ends in _free_words(batch["text"], bitmap):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(hashes), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                    names=["doc_id", "term", "start", "end"])
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, term long, start int, end int")
    return found.join(broadcast_if_small(terms), "term").drop("term")


def _terms_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``term``, once each, for all words outside of entities in the documents ``ids``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, hashes, _, _ in _free_words(batch["text"]):
                rows, hashes = np.unique(np.stack([rows, hashes]), axis=1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), pa.array(hashes)], names=["doc_id", "term"])
    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(ids, 1_000_000), "doc_id", "left_semi")
    return wanted.mapInArrow(scan, "doc_id long, term long")


def disclosing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``value`` and ``term`` where seeing the term tells which entity is in the text.

    What a term tells about an entity is their pointwise mutual information
    over documents; what the entity itself tells is its own information. The
    term discloses the entity from a share of ``DISCLOSURE`` on, if the two
    meet in documents with at least ``LEAST_CONTEXTS`` different contexts of
    the entity. Copies of one passage are one context. Entities with fewer
    contexts cannot have such terms, so only the texts of the others are read
    word by word.
    """
    each = (entities.select("doc_id", F.explode("entities").alias("e")).groupBy("doc_id", F.col("e.value").alias("value"))
            .agg(F.min("e.context").alias("context")))
    values = reliable_checkpoint(each.groupBy("value").agg(F.count("*").alias("with_value"), F.count_distinct("context").alias("contexts"))
                                 .where(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts"))
    mentions = reliable_checkpoint(each.join(broadcast_if_small(values.select("value")), "value"))
    together = reliable_checkpoint(
        mentions.join(_terms_of(docs, reliable_checkpoint(mentions.select("doc_id").distinct())), "doc_id")
        .groupBy("value", "term", "context").agg(F.count("*").alias("together"))
        .groupBy("value", "term").agg(F.count("*").alias("contexts"), F.sum("together").alias("together"))
        .where(F.col("contexts") >= LEAST_CONTEXTS))
    with_term = _documents_with(docs, together.select("term").distinct())
    total = F.lit(float(entities.count()))
    told = F.ln(F.col("together") * total / (F.col("with_value") * F.col("documents")))
    return (together.join(values, "value").join(with_term, "term")
            .where(told >= DISCLOSURE * F.ln(total / F.col("with_value"))).where(F.col("with_value") < total).select("value", "term"))


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``; null counts as an empty text.
    Returns one row per row: ``doc_id``, ``entities`` (addresses and numbers)
    and ``spans`` (these and every word that discloses one of any document),
    both arrays of ``start``, ``kind`` (a number into ``KINDS``) and ``end`` in
    code points, in this order. Rows that repeat an id share the words found for it.
    """
    entities = reliable_checkpoint(_entity_table(docs))
    disclosing = reliable_checkpoint(disclosing_terms(docs, entities).select("term").distinct())
    terms = (_places(docs, disclosing)
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms")))
    base = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["end"].alias("end")))
    return (entities.select("doc_id", base.alias("entities")).join(terms, "doc_id", "left")
            .select("doc_id", "entities", F.when(F.col("terms").isNull(), F.col("entities"))
                    .otherwise(F.array_sort(F.concat("entities", "terms"))).alias("spans")))


def spans_text(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked_column(text, spans):
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    @F.arrow_udf("string")
    def of_batch(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        masked = []
        for original, found in zip(texts.to_pylist(), all_spans.to_pylist()):
            parts, done = [], 0
            for span in found or []:
                if span["start"] >= done:
                    parts += [original[done:span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                done = max(done, span["end"])
            masked.append(None if original is None else "".join(parts) + original[done:])
        return pa.array(masked, pa.string())
    return of_batch(text, spans)
