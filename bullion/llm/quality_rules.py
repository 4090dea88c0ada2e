"""Text quality from a sparse ensemble of rules over text statistics.

The branches of a small random forest give candidate rules, each a conjunction of
thresholds. A lasso logistic regression weighs them and drops most. The rest becomes
one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bullion.llm import vectors

Rule = tuple[tuple[int, str, float], ...]

STATISTICS = ["words", "word_length", "upper", "digits", "symbols", "stops", "bars", "breaks", "distinct_words", "distinct_lines"]

#: Fitting passes over the bounded sample many times, and each pass costs a task for every partition.
FIT_PARTITIONS = 8

#: Kind of each byte: 0 other, 1 upper case, 2 digit, 3 symbol, 4 stop or comma, 5 bar, 6 line end.
_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91], _KINDS[48:58] = 1, 2
_KINDS[[ord(c) for c in "!#$%&*+/<=>@[]^_{}~\\"]] = 3
_KINDS[[ord(c) for c in ".,;:?"]] = 4
_KINDS[ord("|")], _KINDS[10] = 5, 6


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Statistics of whole texts, each about 0 to 1 but for words (log) and word_length. An empty text has zeros."""
    data, offsets = vectors.text_bytes(column)
    texts = len(offsets) - 1
    kinds = _KINDS[data]
    count = {k: np.diff(np.searchsorted(np.flatnonzero(kinds == k), offsets)) for k in range(1, 7)}
    found = vectors.words(data, offsets, vectors.WHITE_SPACE)
    lines = vectors.words(data, offsets, vectors.LINE_END)
    words = np.bincount(found.text, minlength=texts)

    def distinct(x: vectors.Words) -> np.ndarray:
        """Share of distinct words within blocks of 256, so that long texts compare with short ones."""
        total = np.bincount(x.text, minlength=texts)
        place = np.arange(len(x.text)) - (np.cumsum(total) - total)[x.text]
        block = np.cumsum(np.concatenate([[0], np.diff(x.text) != 0]) | (place % 256 == 0)) if len(place) else place
        key = np.sort((block.astype(np.uint64) << np.uint64(40)) | (x.hash >> np.uint64(24)))
        first = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        return np.bincount(x.text[first], minlength=texts) / np.maximum(total, 1)

    size, each = np.maximum(np.diff(offsets), 1), np.maximum(words, 1)
    return {
        "words": np.log1p(words),
        "word_length": np.bincount(found.text, found.end - found.start, texts) / each,
        "upper": count[1] / size,
        "digits": count[2] / size,
        "symbols": count[3] / each,
        "stops": count[4] / each,
        "bars": count[5] / each,
        "breaks": count[6] / each,
        "distinct_words": distinct(found),
        "distinct_lines": distinct(lines),
    }


def with_statistics(documents: DataFrame, *kept: str) -> DataFrame:
    """The kept columns and the statistics of each row's whole `text`; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            found = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(found[s], pa.float64()) for s in STATISTICS)], names=[*kept, *STATISTICS])

    inputs = documents.select(*dict.fromkeys([*kept, "text"]))
    schema = StructType([*inputs.select(*kept).schema, *(StructField(s, DoubleType()) for s in STATISTICS)])
    return inputs.mapInArrow(measure, schema)


def branch_rules(forest: str) -> list[Rule]:
    """Every branch of the printed trees, from each root to each inner or last test, as a conjunction."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in forest.splitlines():
        indent = len(line) - len(line.lstrip())
        path = [step for step in path if step[0] < indent]
        if test := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path.append((indent, (int(test[1]), test[2], float(test[3]))))
            rules[tuple(step for _, step in path)] = None
    return list(rules)


def holds(rule: Rule) -> Column:
    """1 where all tests of a rule hold, else 0."""
    tests = [F.col(STATISTICS[k]) <= at if sign == "<=" else F.col(STATISTICS[k]) > at for k, sign, at in rule]
    return reduce(Column.__and__, tests).cast("double")


def fit(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> Column:
    """The probability of label 1 as a column over the statistics, from a bounded sample of (text, label).

    With no rows it is one half; with one label only, the share of that label, smoothed.
    """
    rows = with_statistics(sample, "label").repartition(FIT_PARTITIONS).persist()
    counts = {x["label"]: x["count"] for x in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        rows.unpersist()
        return F.lit((counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2))
    inputs = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(inputs)
    rules = branch_rules(forest.toDebugString)
    held = rows.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    rows.unpersist()
    terms = [float(w) * holds(rule) for rule, w in zip(rules, model.coefficients.toArray()) if w]
    total = reduce(Column.__add__, terms, F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-total))


def score(documents: DataFrame, quality: Column) -> DataFrame:
    """(doc_id, score) for every row, by the column that `fit` returned."""
    return with_statistics(documents, "doc_id").select("doc_id", quality.alias("score"))


def keep_good(documents: DataFrame, quality: Column, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose probability of label 1 is at least `least`."""
    measured = with_statistics(documents.select(F.struct("*").alias("document"), "text"), "document")
    return measured.where(quality >= least).select("document.*")
