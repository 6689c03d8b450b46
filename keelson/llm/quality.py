"""Quality scores from document statistics by kernel ridge regression.

Random Fourier features turn the statistics into a space where a linear fit
approximates a Gaussian kernel. The normal equations are sums over documents,
so each partition adds up its own, and an isotonic fit turns the scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labels import fold, labelled_documents
from keelson.llm.text_blocks import LOWER, PUNCTUATION, WHITESPACE, SpanHasher, text_blocks, word_spans
from keelson.session import reliable_checkpoint

#: The sample that a model learns from. Its partition sums are added on the driver.
MAX_PER_CLASS, PARTITIONS = 20_000, 8
FEATURES, WIDTH, RIDGE, SEED = 384, 3.0, 1.0, 7
CALIBRATION_FOLD = 4


def _shares(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, character classes, word lengths, repetition, lines."""
    rows = []
    for _, data, bounds in text_blocks(texts):
        n = len(bounds) - 1
        size = np.diff(bounds)
        starts, ends, text = word_spans(data, bounds, WHITESPACE)
        length = ends - starts
        words = np.bincount(text, minlength=n)
        hashes = SpanHasher(LOWER[data])(starts, ends)
        same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        distinct = np.unique(hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        upper = (data >= 0x41) & (data <= 0x5A)
        letters = _shares(~PUNCTUATION[data], bounds)
        symbols = _shares(PUNCTUATION[data] & ~WHITESPACE[data], bounds)
        ending = _shares((data == 0x2E) | (data == 0x2C), bounds)
        per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(words, 1)
        mean = np.bincount(text, length, minlength=n) * per_word
        rows.append(np.stack([
            np.log1p(words), mean, np.sqrt(np.maximum(np.bincount(text, length ** 2, minlength=n) * per_word - mean ** 2, 0)),
            _shares(upper, bounds) / np.maximum(letters, 1), np.sqrt((symbols - ending) * per_byte), ending * per_word,
            np.sqrt(_shares((data >= 0x30) & (data <= 0x39), bounds) * per_byte),
            np.sqrt(np.bincount(text[1:], same, minlength=n) * per_word), np.bincount(text[distinct], minlength=n) * per_word,
            np.bincount(text, length <= 3, minlength=n) * per_word, np.log1p(_shares(data == 0x0A, bounds)),
            np.log1p(words / (1 + _shares(data == 0x0A, bounds)))], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 12))


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, weights of the random features, and the calibration steps."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    probabilities: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return _features((statistics - self.mean) / self.deviation) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.probabilities)


def _features(scaled: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, and a constant."""
    draw = np.random.default_rng(SEED)
    directions = draw.normal(0, 1 / WIDTH, (scaled.shape[1], FEATURES))
    waves = np.cos(np.clip(scaled, -8, 8) @ directions + draw.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(scaled), 1))])


def _isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the rising function closest to the labels: equal scores are pooled, and neighbours that fall."""
    blocks: list[list[float]] = []
    levels, place = np.unique(score, return_inverse=True)
    heights, weights = np.bincount(place, label * weight), np.bincount(place, weight)
    for s, y, w in zip(levels.tolist(), heights.tolist(), weights.tolist()):
        blocks.append([y, w, s * w])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> QualityModel | None:
    """Learn from at most ``max_per_class`` labelled documents per class; ``None`` if a class has none.

    Held-out documents are never used. One of the other four folds calibrates,
    the rest are fitted.
    """
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        found = document_statistics(texts)
        return pa.array(list(found), pa.list_(pa.float64()))

    sample = reliable_checkpoint(
        labelled_documents(docs, labels, "quality", max_per_class)
        .select(statistics(F.col("text")).alias("x"), "label", "weight", (fold(F.col("doc_id")) == CALIBRATION_FOLD).alias("calibrates"))
        .repartition(PARTITIONS))
    if sample.select("label").distinct().count() < 2:
        return None
    width = len(sample.first()["x"])
    moments = sample.agg(*[f(F.col("x")[k]).alias(f"{f.__name__}{k}") for f in (F.avg, F.stddev_pop) for k in range(width)]).first()
    mean, deviation = np.array(moments[:width]), np.maximum(np.array(moments[width:]), 1e-6)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, width)
            z, w = _features((x - mean) / deviation), batch["weight"].to_numpy()
            total += (z * w[:, None]).T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["total"])

    fitted = sample.where("not calibrates").select("x", "label", "weight")
    total = sum(np.array(row["total"]) for row in fitted.mapInArrow(normal_equations, "total array<double>").toLocalIterator())
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model = QualityModel(mean, deviation, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    held = sample.where("calibrates").select("x", "label", "weight").toPandas()
    if held["label"].nunique() < 2:
        return model
    steps, probabilities = _isotonic(model.raw(np.stack(held["x"])), held["label"].to_numpy(), held["weight"].to_numpy())
    return QualityModel(mean, deviation, weights, steps, probabilities)


def quality_column(text, model: QualityModel | None):
    """The probability, 0 to 1, that ``text`` is of good quality; 0.5 without a model. Null counts as empty."""
    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), 0.5) if model is None else model.score(document_statistics(texts)))
    return of_batch(text)
