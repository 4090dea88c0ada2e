"""The merged price history against a dense least-squares solution."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from bullion.operators.harmonize import harmonize, source_prices
from bullion.operators.refine import build_silver, normalize_history


def solved(rows):
    """{date: price} by the shortest weighted solution over all dates and sources."""
    days, names = sorted({r[0] for r in rows}), sorted({r[2] for r in rows})
    size = np.array([sum(r[2] == s for r in rows) for s in names])
    by_source = np.array([[float(r[2] == s) for s in names] for r in rows])
    by_day = np.array([[float(r[0] == d) for d in days] for r in rows])
    y = np.log([r[1] for r in rows])
    off = lambda v: v - by_day @ np.linalg.lstsq(by_day, v, rcond=None)[0]
    # In units of 1 / sqrt(size), the shortest solution has weighted deviations that sum to zero in each linked set.
    scaled = np.linalg.lstsq(off(by_source / np.sqrt(size)).round(12), off(y), rcond=1e-10)[0]
    level = np.linalg.lstsq(by_day, y - by_source @ (scaled / np.sqrt(size)), rcond=None)[0]
    return dict(zip(days, np.exp(level)))


def compare(spark, rows):
    got = {r["event_date"]: r for r in harmonize(spark.createDataFrame(rows, "event_date date, gold_price double, source string")).collect()}
    want = solved(rows)
    assert got.keys() == want.keys()
    for day, row in got.items():
        assert row["gold_price"] == pytest.approx(want[day], rel=1e-9)
        here = [r for r in rows if r[0] == day]
        assert (row["n_prices"], row["n_sources"]) == (len(here), len({r[2] for r in here}))
    return got


def test_equals_dense_least_squares_with_separate_sets_of_sources(spark):
    random, start = np.random.default_rng(5), date(2024, 1, 1)
    spans = {"a": (0, 12), "b": (8, 20), "c": (15, 25), "x": (40, 50), "y": (45, 52), "alone": (70, 73)}
    rows = [(start + timedelta(k), float(2000 + 5 * k) * (1 + i / 50) * float(random.uniform(0.99, 1.01)), s) for i, (s, (a, b)) in enumerate(spans.items()) for k in range(a, b)]
    rows += rows[3:6]
    one = compare(spark, rows)
    ten = harmonize(spark.createDataFrame([(d, 10 * p, s) for d, p, s in rows], "event_date date, gold_price double, source string"))
    assert all(r["gold_price"] == pytest.approx(10 * one[r["event_date"]]["gold_price"], rel=1e-9) for r in ten.collect())


def test_one_source_and_no_rows(spark):
    compare(spark, [(date(2024, 1, 1), 5.0, "a"), (date(2024, 1, 1), 7.0, "a"), (date(2024, 1, 2), 6.0, "a")])
    assert harmonize(spark.createDataFrame([], "event_date date, gold_price double, source string")).count() == 0
