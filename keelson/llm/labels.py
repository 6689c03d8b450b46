"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id):
    """The document's fold, 0 to 4: CRC-32 of the id written as text, modulo 5."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


def held_out(doc_id):
    """True for the fold that no model learns from, so that it can measure accuracy."""
    return fold(doc_id) == 0


def labelled_documents(docs: DataFrame, labels: DataFrame, target: str, max_per_class: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``weight`` of at most ``max_per_class`` documents per class.

    Labels of held-out documents, null ids and null labels are left out; an id
    labelled twice counts as the higher label. The sample is the same on every
    run. ``weight`` is how many labelled documents each sampled one stands for.
    The sample is bounded, so it is broadcast and the documents are not
    shuffled.
    """
    known = (labels.select("doc_id", F.col(target).cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    classes = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
               .withColumn("weight", F.lit(max(1.0, sizes.get(label, 0) / max_per_class))) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(classes[0].union(classes[1])), "doc_id")
