from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm.chat import render_conversations
from keelson.llm.components import connected_components
from keelson.llm.mixing import mix_sources, repetition
from keelson.llm.sharding import assign_shards


def shared_out(sizes, weights, most):
    """Targets by raising all sources together and stopping full ones."""
    targets, open_sources, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_sources:
        part = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if targets[s] + part * weights[s] >= most * sizes[s]}
        for s in full or open_sources:
            step = (most * sizes[s] - targets[s]) if full else part * weights[s]
            targets[s] += step
            left -= step
        open_sources -= full if full else open_sources
    return targets


def test_mix_reaches_its_targets(spark):
    rows = [(k, "w " * (5 + k % 7), source) for source, n in (("a", 30), ("b", 2_000), (None, 900), ("é", 1_500)) for k in range(n)]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    found = repetition(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken = Counter(), Counter()
    for row in found:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
    wanted = shared_out(dict(sizes), {"a": 5, "b": 2, "é": 1, None: 5}, 3)
    for row in found:
        assert abs(row["target"] - wanted[row["source"]]) < 1e-6 and row["copies"] <= 3
    assert all(abs(taken[s] - wanted[s]) <= 0.1 * wanted[s] for s in sizes)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_source_is_within_a_document_of_its_target(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    found = repetition(docs).join(docs.select("doc_id", "source"), "doc_id").distinct().groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("largest"))
    assert found.count() > 3 and found.where("abs(taken - target) > largest").isEmpty()


def test_shards_are_even_and_keep_equal_texts_together(documents):
    texts = [f"{k} " * (10 + k * 37 % 400) for k in range(600)]
    rows = assign_shards(documents([*texts, *texts[:50], None, ""]), n_shards=8).collect()
    loads, slots, shards = Counter(), {}, {}
    for row in rows:
        loads[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        shards.setdefault(row["doc_id"] % 600 if row["doc_id"] < 650 else "none", set()).add(row["shard"])
    assert len(loads) == 8 and max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


@pytest.mark.parametrize("groups, copies, single", [(1_200, 5, 14_000), (3_000, 2, 0)])
def test_many_small_groups_stay_whole(spark, groups, copies, single):
    rows = spark.range(groups * copies + single).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") < groups * copies, F.col("id") % groups).otherwise(F.col("id")).alias("text_id"))
    docs = rows.select("doc_id", F.repeat(F.concat("text_id", F.lit(" ")), (20 + F.col("text_id") % 50).cast("int")).alias("text"))
    dealt = assign_shards(docs, n_shards=40).join(rows, "doc_id")
    split = dealt.groupBy("text_id").agg(F.count_distinct("shard").alias("shards")).where("shards > 1")
    assert split.count() == 0
    loads = [r["load"] for r in dealt.groupBy("shard").agg(F.sum("size").alias("load")).collect()]
    assert len(loads) == 40 and max(loads) < 1.05 * min(loads)
    apart = assign_shards(docs, n_shards=40, rounds=0).join(rows, "doc_id").groupBy("text_id").agg(F.count_distinct("shard").alias("shards"))
    assert apart.where("shards > 1").count() > groups / 2


def test_a_text_larger_than_a_shard_ends_on_few_shards(spark):
    rows = spark.range(6_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("copied " * 20)).otherwise(
        F.concat(F.lit("single " * 19), F.lpad(F.col("id").cast("string"), 7, "0"))).alias("text"))
    dealt = assign_shards(rows, n_shards=40).join(rows, "doc_id")
    loads = [r["load"] for r in dealt.groupBy("shard").agg(F.sum("size").alias("load")).collect()]
    assert len(loads) == 40 and max(loads) < 1.02 * min(loads)
    # A third of all bytes needs 14 shards; what the last group leaves is dealt out singly.
    main = dealt.where(F.col("doc_id") % 3 == 0).groupBy("shard").count().where("count > 100")
    assert 12 <= main.count() <= 17


def test_one_text_in_all_rows_still_fills_all_shards(documents):
    loads = Counter(r["shard"] for r in assign_shards(documents(["same text"] * 400), n_shards=8).collect())
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) <= 2


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_only_maximal_conversations_are_rendered(spark):
    # Made up for the test: one chat logged after each turn, a copy, and a chat that parts from it.
    turns = ["hi", "hello", "bye", "see you"]
    chats = {1: turns[:2], 2: turns, 3: turns, 4: ["hi", "no"], 5: [None]}
    rows = [(chat, k, "user" if k % 2 == 0 else "assistant", t) for chat, said in chats.items() for k, t in enumerate(said)]
    table = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["part"]): r["rendered"] for r in render_conversations(table, turns_per_part=3).collect()}
    assert set(found) == {(2, 0), (2, 1), (4, 0), (5, 0)}
    assert found[4, 0] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nno\n<|end|>\n"
    assert render_conversations(table.where("false")).isEmpty()


def test_pipeline_keeps_document_columns_and_clean_documents(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    result = corpus_pipeline.run(spark, root)
    assert result.select("shard", "slot").distinct().count() == result.count() > 0


def test_odd_tables(odd_documents):
    rows = odd_documents.count()
    assert repetition(odd_documents).count() == rows
    assert assign_shards(odd_documents).where(F.col("shard").between(0, 39)).count() == rows
