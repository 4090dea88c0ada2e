"""Toxicity scores from a logistic model over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: each weight has its own learning rate, and the
L1 term keeps a weight at exactly zero until the evidence outgrows it. What remains is
a short list of weights that travels with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bullion.llm import vectors

BITS = 20
INTERCEPT = 0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature number of each word, pair of neighbours, and pair with one word between, in texts of any length."""
    found = vectors.words(*vectors.text_bytes(column), vectors.NOT_ALPHANUMERIC)
    text, gram = [found.text], [found.hash]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        near = found.text[:-gap] == found.text[gap:]
        text.append(found.text[:-gap][near])
        gram.append(vectors.mixed(found.hash[:-gap] * np.uint64(salt) + found.hash[gap:])[near])
    number = (np.concatenate(gram) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate(text), np.maximum(number, INTERCEPT + 1)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights after some passes over rows of distinct feature numbers."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray | float) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for row, label in zip(rows, labels):
            free = np.where(row == INTERCEPT, 0.0, l1)
            w = weights(z[row], n[row], free)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[row] + gradient**2) - np.sqrt(n[row])) / alpha
            z[row] += gradient - rate * w
            n[row] += gradient**2
    free = np.full(1 << BITS, l1)
    free[INTERCEPT] = 0
    return weights(z, n, free)


def distinct_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text, each once: how many, and their numbers text by text."""
    text, feature = features(column)
    pairs = np.unique(text << BITS | feature)
    return np.bincount(pairs >> BITS, minlength=len(column)), (pairs & ((1 << BITS) - 1)).astype(np.int32)


def fit(sample: DataFrame, passes: int = 4, support: int = 10, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0) -> dict[int, float]:
    """Weights by feature number, from (doc_id, text, label).

    The learner sees one row after the other, so one task reads the sample, which the caller
    bounds. Features of fewer than `support` texts get no weight. Without rows there are no
    weights, and every text scores one half.
    """

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, features, labels = [np.zeros(0, int)], [np.zeros(0, np.int32)], [np.zeros(0)]
        for batch in vectors.slices(batches):
            size, feature = distinct_features(batch.column("text"))
            sizes.append(size)
            features.append(feature)
            labels.append(batch.column("label").to_numpy())
        feature, size = np.concatenate(features), np.concatenate(sizes)
        common = np.bincount(feature, minlength=1 << BITS) >= support
        kept = np.concatenate([[0], np.cumsum(common[feature])])[np.cumsum(size)[:-1]]
        rows = [np.concatenate([[INTERCEPT], row]) for row in np.split(feature[common[feature]], kept)] if len(size) else []
        weights = ftrl(rows, np.concatenate(labels), passes, alpha, beta, l1, l2)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])

    fitted = sample.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(fit_rows, "feature long, weight double")
    return {x["feature"]: x["weight"] for x in fitted.collect()}  # at most 2^20 features


def score(documents: DataFrame, weights: dict[int, float]) -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text is toxic. Null counts as an empty text."""
    table = np.zeros(1 << BITS, np.float32)
    table[list(weights)] = list(weights.values())
    table[INTERCEPT] = 0
    number, value, start = np.flatnonzero(table).astype(np.int32), table[table != 0], weights.get(INTERCEPT, 0.0)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS, np.float32)
        table[number] = value
        for batch in vectors.slices(batches):
            text, feature = features(batch.column("text"))
            known = table[feature] != 0
            pairs = np.unique(text[known] << BITS | feature[known])  # a feature counts once
            total = start + np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score_batches, "doc_id long, score double")
