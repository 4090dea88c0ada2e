"""Operators built for scale give the same answer as a brute-force version."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bullion.operators import refine
from bullion.operators.robust import sigma_clipped_monthly_stats
from bullion.operators.silver_checks import sample_rows
from bullion.operators.ticks import spike_alerts, top_k_per_group
from bullion.operators.topic_audit import partition_offset_summary

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["USD", "EUR", "EGP"]), st.integers(1, 40), st.integers(1, 6)),
        min_size=1,
        max_size=60,
        unique_by=lambda t: (t[0], t[1]),
    ),
    st.integers(1, 4),
)
def test_bucketed_top_k_is_exact(spark, rows, k):
    df = spark.createDataFrame([(c, float(p), n) for c, p, n in rows], "currency string, price double, n_ticks long")
    got = top_k_per_group(df, "currency", [F.col("n_ticks").desc(), F.col("price").asc()], k, buckets=4, bucket_by="price")
    got = sorted((r.currency, r.rank, r.price) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["currency", "price", "n_ticks"]).astype({"price": float})
    pdf = pdf.sort_values(["currency", "n_ticks", "price"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("currency").cumcount() + 1
    want = sorted((r.currency, r.rank, r.price) for r in pdf[pdf["rank"] <= k].itertuples())
    assert got == want


def _in_utc(rows):
    def utc(q):
        return q.astimezone(timezone.utc) if q.tzinfo else q.replace(tzinfo=timezone.utc)

    return sorted((c, utc(q), p, pp) for c, q, p, pp in rows)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["USD", "EUR"]), st.integers(0, 5 * 24 * 60), st.integers(90, 110)),
        min_size=1,
        max_size=50,
        unique_by=lambda t: t,
    )
)
def test_spike_alerts_across_day_buckets_match_a_plain_lag(spark, rows):
    ticks = [(c, BASE + timedelta(minutes=m), float(p)) for c, m, p in rows]
    df = spark.createDataFrame(ticks, "currency string, quoted_at timestamp, price double")
    got = sorted(
        (r.currency, r.quoted_at, r.price, r.prev_price) for r in spike_alerts(df, 0.05).collect()
    )
    want = []
    for cur in {"USD", "EUR"}:
        seq = sorted((q, p) for c, q, p in ticks if c == cur)
        for (q0, p0), (q1, p1) in zip(seq, seq[1:]):
            if abs(p1 / p0 - 1) > 0.05:
                want.append((cur, q1, p1, p0))
    assert _in_utc(got) == _in_utc(want)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 100)),
        min_size=1,
        max_size=60,
    )
)
def test_offset_ranges_do_not_change_the_partition_audit(spark, rows):
    records = [(o, p, BASE + timedelta(seconds=s), "t", b"{}") for p, o, s in rows]
    # Copies of one record are whole equal rows: keep the first time seen for each key.
    first = {}
    for o, p, ts, t, v in records:
        first.setdefault((p, o), (o, p, ts, t, v))
    records = list(first.values()) + list(first.values())[:5]
    df = spark.createDataFrame(records, "msg_offset long, msg_partition int, msg_ts timestamp, topic string, value binary")
    small = sorted(tuple(r) for r in partition_offset_summary(df, offset_range=3).collect())
    whole = sorted(tuple(r) for r in partition_offset_summary(df, offset_range=1 << 40).collect())
    assert small == whole


def _clip(values, z=3.0):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        if kept.min() == kept.max():
            return kept, rounds, m, s
        keep = np.abs(kept - m) <= z * s
        if keep.all():
            return kept, rounds, m, s
        kept = kept[keep]


@SETTINGS
@given(
    st.lists(
        st.lists(st.one_of(st.floats(95, 105), st.floats(1000, 5000)), min_size=1, max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_sigma_clipping_matches_a_brute_force_loop(spark, groups):
    rows = []
    for i, values in enumerate(groups):
        for v in values:
            rows.append(("USD", datetime(2020, i + 1, 15).date(), v))
    obs = spark.createDataFrame(rows, "currency string, full_date date, price double")
    got = {r.month: r for r in sigma_clipped_monthly_stats(obs).collect()}
    for i, values in enumerate(groups):
        kept, rounds, m, s = _clip(values)
        r = got[i + 1]
        assert (r.n_obs, r.n_kept, r.n_rounds) == (len(values), len(kept), rounds)
        assert math.isclose(r.clipped_mean, m, rel_tol=1e-9)
        assert math.isclose(r.clipped_std, s, rel_tol=1e-6, abs_tol=1e-9)
        assert (r.low, r.high) == (kept.min(), kept.max())


def test_sample_is_repeatable_and_within_bounds(spark, small_dir):
    from bullion.plans.inputs import silver_rows

    silver = silver_rows(spark, small_dir)
    n = silver.count()
    a = sorted(map(str, sample_rows(silver, 0.1, seed=7).collect()))
    b = sorted(map(str, sample_rows(silver.repartition(5), 0.1, seed=7).collect()))
    assert a == b
    assert abs(len(a) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_deduplication_is_idempotent(spark, small_dir):
    from bullion.plans.inputs import silver_rows

    silver = silver_rows(spark, small_dir)
    once = refine.deduplicate(silver.where("source = 'gold_api'"))
    assert refine.deduplicate(once).count() == once.count() == silver.where("source = 'gold_api'").count()
