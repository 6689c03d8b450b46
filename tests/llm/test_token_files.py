import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm.queries import token_ids
from keelson.llm.token_files import read_token_files, token_segments, write_token_files


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


# Made up for the test: apostrophes, marks that combine, special tokens, scripts and spaces of all kinds.
TEXTS = ["It's THE dog's  2nd\tbone…", "é ÉCLAIR ́x", "a<|endoftext|>b <|STARTOFTEXT|>", "日本語　テキスト x", None, "", "Σας ΟΔΟΣ ß ﬁ",
         "x" * 500, "\x1c\x85 a", "end. end, (end)... end.) ... é. don't. 's. U.S. a.b, x,̸ ."]


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_what_the_tokenizer_gives(spark, out_dir, name, by_word):
    docs = spark.createDataFrame([(50 - k, t, 1) for k, t in enumerate(TEXTS)] + [(None, "no id", 1), (50, "again", 1)],
                                 "doc_id long, text string, start int")
    write_token_files(docs, out_dir, tokenizer(name), end_id=2, by_word=by_word)
    rows = read_token_files(spark, out_dir).orderBy("start").collect()
    plain, start = Tokenizer.from_str(tokenizer(name)), 0
    ordered = [(None, "no id"), *((50 - k, TEXTS[k]) for k in range(len(TEXTS) - 1, 0, -1)), (50, TEXTS[0]), (50, "again")]
    assert len(rows) == len(ordered)
    for row, (doc_id, text) in zip(rows, ordered):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    segments = token_segments(spark, out_dir).orderBy("segment").collect()
    assert len(segments) > 1 and [s["base"] for s in segments] == np.cumsum([0, *(s["n_tokens"] for s in segments)])[:-1].tolist()


def test_checksums_of_given_documents(spark, data_root):
    root, plain, start = f"{data_root}/odd", Tokenizer.from_str(tokenizer("word_bpe_49k.json")), 0
    docs = sorted(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    for row, (doc_id, text) in zip(token_ids(spark, root).orderBy("start").collect(), docs, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark, documents, out_dir):
    write_token_files(documents([]), out_dir, tokenizer("word_bpe_49k.json"), end_id=2, by_word=True)
    assert read_token_files(spark, out_dir).isEmpty()
