"""Write documents as flat files of token ids, ready to be memory-mapped by a training job.

A segment is written by one task. It consists of three flat little-endian
arrays: the token ids of all its documents, a 64-bit offset where each document
begins and one where the last ends, and the 64-bit document ids. Segments
follow each other in the order of document ids. The ``segments`` table beside
them lists each with its number of tokens, and the prefix sums of these
numbers are the places where segments begin in the whole corpus.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A Python worker remembers the token ids of up to twice so many words, and only of words shorter than this.
KNOWN_WORDS, LONG_WORD = 400_000, 48
#: Signs that often follow a word, and are encoded apart from its last letter.
SENTENCE_SIGNS, LETTERS = b".,;:!?)", frozenset(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Tokens that a reader hands on at a time.
READ_TOKENS = 1 << 21
#: Stands for a null document id in the files.
NO_ID = -(1 << 63)

SEGMENT_SCHEMA = "segment int, name string, width int, n_documents long, n_tokens long"


class Encoder(dict):
    """Texts to the bytes of their token ids.

    A tokenizer that drops white space encodes each word on its own, and most
    also part a word from the full stop or comma behind it. The token
    ids of a word are then kept here, so that frequent words are encoded once.
    When the store is full, it becomes the older one, from which words return
    when they are met again; those left in the one before are forgotten.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._older: dict[bytes, bytes] = {}
        self.width = 2 if self._tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4

    def _encode(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.pop(word, None)
        if ids is None:
            bare = word.rstrip(SENTENCE_SIGNS)
            apart = len(bare) < len(word) and bare[-1:] and bare[-1] in LETTERS
            ids = self[bare] + self[word[len(bare):]] if apart else self._encode(word)
        if len(word) < LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if self._by_word else self._encode(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, by_word: bool) -> Encoder:
    return Encoder(tokenizer_json, by_word)


def _files(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, by_word: bool = False) -> None:
    """Encode ``docs`` into the new ``folder``, which all executors must reach.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``; a null or empty text has no other token.
    Documents are ordered by id, null first, then by text, so repeated ids keep
    a fixed order too. ``tokenizer_json`` is the content of a tokenizer file.
    Ids take two bytes each if the vocabulary allows it, otherwise four. Set
    ``by_word`` only for tokenizers that drop white space and join no letter with
    punctuation after it: they give the same ids when each word is encoded on
    its own, which is much faster.

    A task that is run again writes files of a new name. The ``segments`` table
    lists only those of tasks that ended well, and appears last.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, by_word)
        end = np.array([end_id], dtype=f"<u{encoder.width}").tobytes()
        files, path = _files(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        n_documents = n_bytes = 0
        streams: list[pa.NativeFile] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if not streams:
                files.create_dir(path, recursive=True)
                streams = [files.open_output_stream(f"{path}/{name}.{part}", buffer_size=1 << 20) for part in ("tokens", "offsets", "ids")]
                streams[1].write(np.zeros(1, "<i8").tobytes())
            ends = []
            for text in batch["text"].cast(pa.large_binary()):
                encoded = encoder.encode(text.as_py() or b"") + end
                streams[0].write(encoded)
                n_bytes += len(encoded)
                ends.append(n_bytes // encoder.width)
            streams[1].write(np.array(ends, "<i8").tobytes())
            streams[2].write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            n_documents += batch.num_rows
        for stream in streams:
            stream.close()
        if streams:
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
                "width": pa.array([encoder.width], pa.int32()), "n_documents": [n_documents], "n_tokens": [n_bytes // encoder.width]})

    # The number of tasks is fixed: encoding takes so long that small shuffles must not be merged into one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SEGMENT_SCHEMA).write.parquet(f"{folder}/segments"))


def token_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of ``folder``, each with ``base``: the number of tokens in all segments before it."""
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")
            .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the number of tokens of all documents before it. ``token_ids``
    are little-endian unsigned 32-bit integers. Local files are memory-mapped.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for batch in batches:
            for segment in batch.to_pylist():
                def part(kind: str) -> pa.NativeFile:
                    name = f"{path}/{segment['name']}.{kind}"
                    return pa.memory_map(name) if isinstance(files, LocalFileSystem) else files.open_input_file(name)
                with part("tokens") as tokens, part("offsets") as offsets, part("ids") as ids:
                    offset, doc_id = (np.frombuffer(f.read_at(f.size(), 0), "<i8") for f in (offsets, ids))
                    width, first = segment["width"], 0
                    while first < len(doc_id):
                        last = max(first + 1, int(np.searchsorted(offset, offset[first] + READ_TOKENS, side="right")) - 1)
                        begin, end = int(offset[first]), int(offset[last])
                        wide = np.frombuffer(tokens.read_at((end - begin) * width, begin * width), f"<u{width}").astype("<u4")
                        bounds = (offset[first:last + 1] - begin) * 4
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_id[first:last], mask=doc_id[first:last] == NO_ID), pa.array(offset[first:last] + segment["base"]),
                             pa.array(np.diff(offset[first:last + 1])),
                             pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(bounds), pa.py_buffer(wide)])
                             .cast(pa.binary())],
                            names=["doc_id", "start", "n_tokens", "token_ids"])
                        first = last
    segments = token_segments(spark, folder)
    return segments.repartition(max(1, segments.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
