"""Exact duplicates, white space aside, by recipes of content-defined chunks.

A text is cut where its own bytes say so, so equal texts are cut alike. Each
chunk is named by its SHA-256, and a document by the ordered list of its chunk
names, its recipe. Only recipes are shuffled and compared, never texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.distributed import broadcast_if_small, drop_ids
from keelson.llm.text_blocks import WHITESPACE
from keelson.session import reliable_checkpoint

#: Chunks are 4 KB long on average and at least 1 KB, but for the last of a text.
CUT_ONE_IN, LEAST_CHUNK = 3072, 1024
_DROPPED = bytes(np.flatnonzero(WHITESPACE).astype(np.uint8))


def chunks(text: bytes) -> list[bytes]:
    """Cut ``text`` after each 8-byte run whose hash is small, but not within ``LEAST_CHUNK`` bytes."""
    if len(text) <= LEAST_CHUNK:
        return [text] if text else []
    runs = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
    cuts = np.flatnonzero(runs * np.uint64(0x9E3779B97F4A7C15) < np.uint64((1 << 64) // CUT_ONE_IN)) + 8
    found, start = [], 0
    at = np.searchsorted(cuts, LEAST_CHUNK)
    while at < len(cuts):
        found.append(text[start:cuts[at]])
        start = int(cuts[at])
        at = np.searchsorted(cuts, start + LEAST_CHUNK)
    return [*found, text[start:]] if start < len(text) else found


def recipe_column(text):
    """``recipe``, the SHA-256 of each chunk in order, and ``text_sha256``, both of the text without white space."""
    @F.arrow_udf("recipe array<binary>, text_sha256 string")
    def of_batch(texts: pa.Array) -> pa.Array:
        recipes, digests = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            text = (text or b"").translate(None, _DROPPED)
            recipes.append([hashlib.sha256(chunk).digest() for chunk in chunks(text)])
            digests.append(hashlib.sha256(text).hexdigest())
        return pa.StructArray.from_arrays([pa.array(recipes, pa.list_(pa.binary())), pa.array(digests, pa.string())],
                                          names=["recipe", "text_sha256"])
    return of_batch(text)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and null
    counts as an empty text. Of equal texts the longest original stays, then
    the one with the smallest id. Returns one row per row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat
    the kept id are all marked as kept, and so are rows with a null id that
    have no equal. Only groups of two or more are joined
    back, by a key of fixed size.
    """
    prints = reliable_checkpoint(docs.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), recipe_column(F.col("text")).alias("print"))
        .select("doc_id", "n_chars", "print.*"))
    groups = (prints.groupBy("recipe").agg(
        F.count("*").alias("size"), F.min("text_sha256").alias("text_sha256"),
        F.max(F.struct("n_chars", F.bitwise_not("doc_id"))).alias("longest")).where("size > 1")
        .select("text_sha256", "size", F.bitwise_not(F.col("longest.col2")).alias("longest_id")))
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("longest_id"))
    return (prints.join(broadcast_if_small(reliable_checkpoint(groups)), "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``exact_duplicates`` keeps; rows with a null id stay."""
    return drop_ids(docs, exact_duplicates(docs).where("not kept and doc_id is not null").select("doc_id"))
