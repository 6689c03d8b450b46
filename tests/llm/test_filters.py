import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import queries
from keelson.llm.decontamination import benchmark_leaks, decontaminate
from keelson.llm.personal_data import KINDS, find_entities, masked_column, personal_data
from keelson.llm.quality import _isotonic, quality_column
from keelson.llm.toxicity import ToxicityModel, fit_toxicity, toxic_sentences, toxicity_column

VOCABULARY = "river stone window garden paper silver morning yellow quiet people market winter simple letter music".split()


def words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


def test_leaks_are_found_with_replaced_words(spark, documents):
    item = words(1, 20)
    replaced = [w if i % 6 else "other" for i, w in enumerate(item)]
    scattered = [w if i % 3 else "other" for i, w in enumerate(item)]
    texts = [" ".join([*words(k, 50), *part, *words(k + 9, 50)]) for k, part in enumerate((item, replaced, scattered, item[:9]), 2)]
    benchmark = spark.createDataFrame([(7, " ".join(item).upper() + "."), (8, None), (9, "too short"), (10, "")], "item_id long, text string")
    docs = documents([*texts, None, ""])
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()} == {(0, 7), (1, 7)}
    assert {r["doc_id"] for r in decontaminate(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontaminate(docs, benchmark).columns == docs.columns


def test_short_and_shared_items_are_found(spark, documents):
    long, short = " ".join(words(3, 30)), "Which river? The garden."
    benchmark = spark.createDataFrame([(1, long), (2, long), (3, f"new start {long}"), (4, short), (5, short), (6, "Silver"), (7, "! ?")],
                                      "item_id long, text string")
    texts = [f"a b {long} c", "so which river the GARDEN is", "which river the", short, "silverware", "silver", f"x {short[:-1]}s"]
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents(texts), benchmark).collect()}
    silver = {(0, 6)} if "silver" in long else set()
    assert found == {(0, 1), (0, 2), (0, 3), (1, 4), (1, 5), (3, 4), (3, 5), (5, 6)} | silver


def test_leaks_match_every_window(spark, documents):
    items = [words(k, 5 + 7 * k) for k in range(5)]
    texts = [[*words(k + 50, 30), *[w if (i + k) % (3 + k % 9) else "other" for i, w in enumerate(items[k % 5])], *words(k + 90, 30)] for k in range(40)]

    def leaks(text, item):
        if len(item) < 13:
            return any(text[k:k + len(item)] == item for k in range(len(text)))
        return any(sum(a == b for a, b in zip(text[i:i + 13], item[j:j + 13])) >= 11 for i in range(len(text) - 12) for j in range(len(item) - 12))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents([" ".join(t) for t in texts]), benchmark).collect()}
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if leaks(text, item)}


# Made up for the test: addresses and numbers that belong to nobody.
@pytest.mark.parametrize("text, found", [
    ("a@b.c_d@e.f", ["email:0:5", "email:5:11"]), ("x@@y.z a@b", []), ("1.2.3.4.5.6.7.8 1.2.3.256", ["ip:0:7", "ip:8:15"]),
    ("4111 1111-1111 1111", ["card:0:19"]), ("4111 1111 1111 1112", []), ("é +1 (974) 555-3436", ["phone:2:19"]), ("+12345678 ", [])])
def test_entities(text, found):
    assert [f"{KINDS[kind]}:{start}:{end}" for start, end, kind in find_entities(text)] == found


def test_words_that_disclose_an_address_are_masked(documents):
    told = [f"{' '.join(words(k, 12))} captain {' '.join(words(k + 50, 2))} jo@sea.example.org" for k in range(5)]
    docs = documents([*told, *(" ".join(words(k, 30)) for k in range(100, 140)), None])
    found = docs.join(personal_data(docs), "doc_id")
    masked = [r["m"] for r in found.select("doc_id", masked_column(F.col("text"), F.col("spans")).alias("m")).orderBy("doc_id").collect()]
    assert all("[TERM]" in m and "captain" not in m and m.endswith("[EMAIL]") for m in masked[:5])
    assert not any("[" in m for m in masked[5:45]) and masked[45] is None


def test_disclosing_words_are_masked_away_from_their_address(documents):
    # Made up for the test: the address belongs to nobody.
    told = [f"{' '.join(words(k, 12))} captain {' '.join(words(k + 50, 2))} jo@sea.example.org" for k in range(12)]
    alone = ["Grüße, Captain! " + " ".join(words(77, 30)), f"captain {' '.join(words(78, 30))} captain@sky.example.org"]
    docs = documents([*told, *alone, *(" ".join(words(k, 30)) for k in range(100, 400))])
    found = {r["doc_id"]: [(s["start"], KINDS[s["kind"]], s["end"]) for s in r["spans"]] for r in personal_data(docs).collect()}
    assert found[12] == [(7, "term", 14)]
    at = len(alone[1]) - len("captain@sky.example.org")
    assert found[13] == [(0, "term", 7), (at, "email", len(alone[1]))]
    assert not any(found[k] for k in range(14, 314))


def test_words_disclose_an_address_from_anywhere_in_the_text(documents):
    # Made up for the test: the address belongs to nobody.
    told = [f"Captain! {' '.join(words(k, 60 + k))} jo@sea.example.org" for k in range(5)]
    docs = documents([*told, *(" ".join(words(k, 90)) for k in range(100, 160))])
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if KINDS[s["kind"]] == "term"] for r in personal_data(docs).collect()}
    assert all(found[k] == ([(0, 7)] if k < 5 else []) for k in range(65))


def test_toxicity_is_learnt_and_located(spark, documents):
    # Made up for the test: "grumblefish" plays the insult.
    texts = [" ".join(words(k, 20)) + ". " + ("You grumblefish. " if k % 4 == 0 else "") + " ".join(words(k + 999, 20)) for k in range(400)]
    docs = documents([*texts, None, ""])
    labels = docs.select("doc_id", F.coalesce(F.col("text").contains("grumble"), F.lit(False)).cast("int").alias("toxic"))
    model = fit_toxicity(docs, labels)
    scores = [r["s"] for r in docs.select("doc_id", toxicity_column(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [*(k % 4 == 0 for k in range(400)), False, False]
    assert {r["sentence"].strip() for r in toxic_sentences(docs, model).collect()} == {"You grumblefish"}


def test_any_number_of_words_can_be_evidence(spark, documents):
    # Made up for the test: 600 invented insults, each in about 25 toxic documents.
    insults = ["".join(letters) for letters in itertools.islice(itertools.product("zxqvwkjg", repeat=4), 600)]
    texts = [" ".join(words(k, 12)) + "".join(f". You {insults[(k * 4 + i * 151) % 600]}" for i in range(8 if k % 2 else 0)) + ". You are kind." for k in range(4_500)]
    docs = documents(texts)
    model = fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    single = documents([f"{' '.join(words(k, 12))}. You {insult}." for k, insult in enumerate(insults)])
    assert len(model.terms) > 500
    assert single.where(toxicity_column(F.col("text"), model) > 0.2).count() > 500


def test_equal_scores_share_one_probability():
    steps, heights = _isotonic(np.array([1.0, 1.0, 1.0, 1.0, 2.0]), np.array([0, 1, 0, 1, 1]), np.ones(5))
    assert (steps.tolist(), heights.tolist()) == ([1.0, 2.0], [0.5, 1.0])


def test_without_labels_nothing_is_toxic_or_bad(documents):
    docs = documents(["a b", None])
    row = docs.select(toxicity_column(F.col("text"), ToxicityModel((), (), 0.0)), quality_column(F.col("text"), None)).first()
    assert tuple(row) == (0.0, 0.5)


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for scored, target, least in ((queries.toxicity_scores, "toxic", 0.97), (queries.quality_scores, "quality", 0.97)):
        held = scored(spark, root).where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(target)).cast("double"))).first()[0] >= least


def test_odd_tables(spark, odd_documents):
    rows = odd_documents.count()
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert decontaminate(odd_documents, benchmark).count() == rows
    assert personal_data(odd_documents).count() == rows
    assert odd_documents.where(toxicity_column(F.col("text"), fit_toxicity(odd_documents, labels)) < 0.5).count() == rows
