"""Classifiers by held-out accuracy, and their behaviour on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bullion.llm import labels, quality_rules, queries, toxicity


def accuracy(spark, scores, label):
    known = queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "labels")
    held = scores.where("held_out").join(known, "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_toxicity(spark):
    assert accuracy(spark, queries.score_toxicity(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")), "toxic") > 0.93


def test_held_out_quality(spark):
    assert accuracy(spark, queries.score_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")), "quality") > 0.97


def test_odd_rows_are_scored(documents, no_documents):
    marks = documents.select("doc_id", F.lit(1).alias("toxic")).distinct()
    for rows, known in ((documents, marks), (documents, marks.limit(0)), (no_documents, marks)):
        sample = labels.labelled_sample(rows, known, "toxic", 100)
        for scores in (toxicity.score(rows, toxicity.fit(sample)), quality_rules.score(rows, quality_rules.fit(sample))):
            assert scores.where("score between 0 and 1").count() == rows.count()
    kept = quality_rules.keep_good(documents, F.lit(1.0))
    assert kept.columns == documents.columns and kept.count() == documents.count()
