"""Turn raw documents into sharded training data.

Five stages, each on all that the one before kept: toxic documents go, one
document of each group of near duplicates stays, documents that contain
benchmark passages go, the sources are mixed to their weights, and the mix is
dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import decontaminate
from keelson.llm.distributed import drop_ids
from keelson.llm.mixing import mix_sources
from keelson.llm.sharding import assign_shards
from keelson.llm.simhash import near_duplicates
from keelson.llm.toxicity import fit_toxicity, toxicity_column
from keelson.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model scores below one half."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_column(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = near_duplicates(docs, shingle_words=4, max_distance=4)
    return drop_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark passage."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources weigh 5, 2, 1 in turn; at most three copies each."""
    return mix_sources(docs, weights=(5, 2, 1), max_repeats=3)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every row of the mix, forty shards of near-equal bytes."""
    return assign_shards(docs, n_shards=40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's result is written as Parquet in the shared folder and read
    again, so a lost executor never costs more than one stage.
    """
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
