"""Toxicity scores learnt from document labels by multiple-instance learning.

Labels say that a document is toxic, not where. The model scores each sentence
and takes a document as toxic if at least one of its sentences is (noisy-or),
so fitting the document labels also teaches it which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labels import labelled_documents
from keelson.llm.text_blocks import LOWER, PUNCTUATION, SpanHasher, text_blocks, word_spans

#: The sample that a model learns from. It also bounds the number of words that can be evidence.
MAX_PER_CLASS = 4_000
#: How far a word's document share must differ between the classes, in standard errors.
LEAST_Z = 4.0
L1 = 0.5

SENTENCE_ENDS = np.zeros(256, dtype=bool)
SENTENCE_ENDS[list(b".!?\n")] = True


#: Beginnings of words that are terms of their own, in bytes: they stand for all inflections of a stem.
STEMS = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the words and stems that count as evidence, in ascending order, their
    weights, and the log-odds that a sentence with evidence starts from."""

    terms: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block and term length: first row, bytes, bounds, and each term's hash, start and text number."""
    for first, data, bounds in text_blocks(texts):
        data = LOWER[data]
        starts, ends, text = word_spans(data, bounds, PUNCTUATION)
        hasher = SpanHasher(data)
        yield first, data, bounds, hasher(starts, ends), starts, text
        for length in STEMS:
            longer = np.flatnonzero(ends - starts > length)
            stems = hasher(starts[longer], starts[longer] + length) ^ np.uint64(length)
            yield first, data, bounds, stems, starts[longer], text[longer]


def _evidence(texts: pa.Array, terms: tuple[int, ...]) -> Iterator[pd.DataFrame]:
    """Each distinct term of each sentence: row, the sentence's byte span in its text, term number."""
    known = np.array(terms, dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    known = known[order]
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[known & np.uint64(0xFFFF)] = True
    for first, data, bounds, hashes, starts, text in _terms(texts):
        hit = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(known, hashes[hit]), len(known) - 1)
        found = known[place] == hashes[hit]
        hit, place = hit[found], place[found]
        if len(hit):
            breaks = np.flatnonzero(SENTENCE_ENDS[data])
            after = np.searchsorted(breaks, starts[hit])
            begin = np.maximum(np.concatenate([[0], breaks + 1])[after], bounds[text[hit]])
            end = np.minimum(np.append(breaks, len(data))[after], bounds[text[hit] + 1])
            yield pd.DataFrame({"row": first + text[hit], "begin": begin - bounds[text[hit]],
                                "end": end - bounds[text[hit]], "term": order[place]}).drop_duplicates()


def _sentence_scores(texts: pa.Array, model: ToxicityModel) -> pd.DataFrame:
    """Score of each sentence that holds evidence; all other sentences score 0."""
    found = list(_evidence(texts, model.terms)) if model.terms else []
    if not found:
        return pd.DataFrame({"row": [], "begin": [], "end": [], "score": []}).astype({"row": int, "begin": int, "end": int})
    found = pd.concat(found)
    found["logit"] = np.array(model.weights)[found["term"]]
    scored = found.groupby(["row", "begin", "end"], as_index=False)["logit"].sum()
    return scored.assign(score=1 / (1 + np.exp(-model.bias - scored["logit"])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``max_per_class`` toxic and as many clean labelled documents.

    Held-out documents (see ``labels.held_out``) are never used. Candidate
    words and stems are those that occur in clearly more toxic than clean
    documents; the fit then keeps a weight only for what the others leave
    unexplained. With
    no labels of either class the model has no terms and scores everything 0.
    """
    sample = labelled_documents(docs, labels, "toxic", max_per_class)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel((), (), 0.0)

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy()
            for first, _, _, hashes, _, text in _terms(batch["text"]):
                once = pd.DataFrame({"text": text, "term": hashes.view(np.int64)}).drop_duplicates()
                once["label"] = label[first + once["text"]]
                counts = once.groupby("term")["label"].agg(["sum", "size"]).reset_index()
                yield pa.RecordBatch.from_arrays([pa.array(counts[c].to_numpy(dtype=np.int64)) for c in ("term", "sum", "size")],
                                                 names=["term", "toxic", "docs"])

    pooled = (F.col("docs") + 1) / (toxic + clean + 2)
    z = ((F.col("toxic") / toxic - (F.col("docs") - F.col("toxic")) / clean)
         / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean)))
    terms = sorted(r["term"] for r in (
        sample.mapInArrow(vocabulary, "term long, toxic long, docs long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
        .where(z >= LEAST_Z).select("term").collect()))
    if not terms:
        return ToxicityModel((), (), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch["doc_id"].to_numpy(), batch["label"].to_numpy()
            for found in _evidence(batch["text"], tuple(terms)):
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": ids[found["row"]], "label": label[found["row"]], "begin": found["begin"].to_numpy(),
                    "term": found["term"].to_numpy()}), preserve_index=False)

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        weights, bias = _fit_noisy_or(found.sort_values(["doc_id", "begin", "term"]), len(terms))
        return pd.DataFrame({"weights": [weights], "bias": [bias]})

    # The sample is bounded, so one task can fit it; the driver only receives the weights.
    fitted = (sample.mapInArrow(features, "doc_id long, label int, begin long, term long")
              .withColumn("sample", F.lit(0)).groupBy("sample").applyInPandas(fit, "weights array<double>, bias double").first())
    kept = [k for k, weight in enumerate(fitted["weights"]) if weight] if fitted else []
    return ToxicityModel(tuple(terms[k] for k in kept), tuple(fitted["weights"][k] for k in kept), fitted["bias"] if fitted else 0.0)


def _fit_noisy_or(found: pd.DataFrame, n_terms: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Proximal gradient descent on the noisy-or likelihood with an L1 penalty."""
    sentence = found.groupby(["doc_id", "begin"], sort=True).ngroup().to_numpy()
    first = np.unique(sentence, return_index=True)[1]
    doc, term = pd.factorize(found["doc_id"])[0][first], found["term"].to_numpy()
    label = found["label"].to_numpy()[np.unique(pd.factorize(found["doc_id"])[0], return_index=True)[1]]
    weights, bias = np.zeros(n_terms), -1.0
    scale, bias_scale = np.full(n_terms, 1e-6), 1e-6
    for _ in range(steps):
        score = 1 / (1 + np.exp(-bias - np.bincount(sentence, weights[term], minlength=len(first))))
        none = np.exp(np.bincount(doc, np.log1p(-np.minimum(score, 1 - 1e-12)), minlength=len(label)))
        slope = score * np.where(label == 1, -none / np.maximum(1 - none, 1e-12), 1.0)[doc]
        by_term, by_bias = np.bincount(term, slope[sentence], minlength=n_terms), slope.sum()
        scale, bias_scale = scale + by_term ** 2, bias_scale + by_bias ** 2
        rate = 1 / np.sqrt(scale)
        moved = weights - rate * by_term
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * L1, 0)
        bias = float(np.clip(bias - by_bias / np.sqrt(bias_scale), -8, -1))
    return weights, bias


def toxicity_column(text, model: ToxicityModel):
    """The probability, 0 to 1, that at least one sentence of ``text`` is toxic.

    Sentences without any evidence score 0, so long clean texts do not add up
    to a suspicion. Null and empty texts score 0.
    """
    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        scored = _sentence_scores(texts, model)
        clean = np.bincount(scored["row"], np.log1p(-np.minimum(scored["score"], 1 - 1e-12)), minlength=len(texts))
        return pa.array(-np.expm1(clean))
    return of_batch(text)


def toxic_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The offending sentences: ``doc_id``, ``sentence`` and ``score``, for scores from ``threshold`` on."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            scored = _sentence_scores(batch["text"], model)
            scored = scored[scored["score"] >= threshold]
            sentences = [texts[r].as_py()[b:e].decode() for r, b, e in zip(scored["row"], scored["begin"], scored["end"])]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(scored["row"], pa.int64())), pa.array(sentences, pa.string()),
                pa.array(scored["score"], pa.float64())], names=["doc_id", "sentence", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(locate, "doc_id long, sentence string, score double")
