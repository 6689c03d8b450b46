"""The text operators with production settings over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (chat, decontamination, exact_dedup, mixing, personal_data, quality, repeats, runs, sharding, simhash,
                         token_files, toxicity, whitening)
from keelson.llm.labels import held_out
from keelson.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark passages, with the item of each."""
    return decontamination.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix weighted 5, 2, 1 by source."""
    mix = mixing.repetition(_table(spark, root, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near-equal bytes that keep equal texts together."""
    dealt = sharding.assign_shards(_table(spark, root, "documents"), n_shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out ones."""
    docs = _table(spark, root, "documents")
    model = quality.fit_quality(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, white space aside, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes or more, and what is left of it."""
    return repeats.remove_repeats(_table(spark, root, "documents"), length=100).drop("kept")


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as training text."""
    return chat.render_conversations(_table(spark, root, "conversations"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Addresses, card and phone numbers of every document, and the words that disclose them."""
    found = personal_data.personal_data(_table(spark, root, "documents"))

    def count(kind: int):
        return F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("entities")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in token files written for training.

    ``tokenizer`` is the path of a tokenizer file that drops white space; by
    default it is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    folder = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, content, end_id=2, by_word=True)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 32) -> DataFrame:
    """Every embedding on up to 32 principal components of variance one, one row per component."""
    vectors = whitening.usable_vectors(_table(spark, root, "embeddings"), "embedding")
    model = whitening.fit_whitening(vectors, components=components)
    error = whitening.identity_error(vectors, model)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    return (whitening.whiten(vectors, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every document, the one with the most copies of its period, and checksums of all runs and of what is left."""
    def more_copies(a, b):
        ahead = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(ahead > 0, -1).when(ahead < 0, 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
            F.signum(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = F.col("most")
    return (runs.collapse_runs(docs).withColumn("most", F.get(F.array_sort("runs", more_copies), F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"),
                    most["period"].alias("period"), F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
