import hashlib
import random

import numpy as np

from keelson.llm.exact_dedup import chunks, drop_exact_duplicates, exact_duplicates
from keelson.llm.repeats import remove_repeats
from keelson.llm.simhash import near_duplicates


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(words))


def brute_force_components(prints, most):
    label = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if int(prints[a] ^ prints[b]).bit_count() <= most:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_match_all_pairs(documents):
    base = [prose(i) for i in range(12)]
    edited = [text.replace(" ", f" {k} ", 1 + k) for k in range(6) for text in base]
    rows = near_duplicates(documents([*base, *edited, None, ""])).orderBy("doc_id").collect()
    prints = np.array([r["fingerprint"] for r in rows]).view(np.uint64).tolist()
    assert [r["component_id"] for r in rows] == brute_force_components(prints, 4)
    assert len({r["component_id"] for r in rows}) < len(rows)


def without_repeats(texts):
    """Per text: bytes, removed bytes, removed runs and the digest of the rest, by a test of every window."""
    seen, wanted = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        runs = sum(b > a for a, b in zip(b"\0" + gone, gone))
        wanted.append((len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return wanted


def removal(rows):
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows]


def test_repeats_match_every_window(documents):
    shared = prose(1, 40)
    texts = [prose(2) + shared, shared + prose(3), prose(4) + shared[50:] + "é" * 200, None, "ab" * 300, shared, ""]
    assert removal(remove_repeats(documents(texts)).orderBy("doc_id").collect()) == without_repeats(texts)


def test_repeats_of_different_texts_under_one_id(spark):
    shared = prose(11, 60)
    rows = [(1, shared + prose(12)), (2, prose(13)), (2, prose(14) + shared), (2, prose(14) + shared), (3, prose(13)), (None, shared)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = without_repeats([rows[0][1], rows[1][1], rows[2][1], rows[4][1]])
    whole = without_repeats([shared])
    assert sorted(removal(found)) == sorted([*wanted[:3], wanted[2], wanted[3], *whole])


def test_exact_duplicates_ignore_white_space(documents):
    text = prose(5, 3_000)
    docs = documents([text, text.replace(" ", "  "), text + "!", "", None, " \n"])
    rows = exact_duplicates(docs).orderBy("doc_id").collect()
    assert [r["keep_id"] for r in rows] == [1, 1, 2, 5, 5, 5]
    assert [r["group_size"] for r in rows] == [2, 2, 1, 3, 3, 3]
    assert {r["doc_id"] for r in drop_exact_duplicates(docs).collect()} == {1, 2, 5}


def test_a_row_without_an_id_is_kept(spark):
    docs = spark.createDataFrame([(None, "alone"), (1, "two"), (2, "two")], "doc_id long, text string")
    assert {(r["doc_id"], r["kept"]) for r in exact_duplicates(docs).collect()} == {(None, True), (1, True), (2, False)}


def test_chunks_join_to_the_text():
    text = prose(6, 5_000).encode()
    assert b"".join(chunks(text)) == text and len(chunks(text)) > 3
    assert set(chunks(text)) & set(chunks(b"new start " + text))


def test_odd_tables(odd_documents):
    rows = odd_documents.count()
    assert near_duplicates(odd_documents).count() == rows
    assert exact_duplicates(odd_documents).count() == rows
    assert remove_repeats(odd_documents).count() == rows
