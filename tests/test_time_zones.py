"""Results do not depend on the session time zone: clock parts and days are taken in UTC."""

from __future__ import annotations

import pytest

from bullion.operators import star
from bullion.plans import audits, dashboards, streams, warehouse
from compare import assert_same_rows, rows_of_spark

JOBS = {
    "dim_time": lambda s, d: star.dim_time(warehouse._staging(s, d, warehouse.DEFAULT_RUN_TS)),
    "daily_ohlc": dashboards.daily_ohlc,
    "quote_hour_profile": dashboards.quote_hour_profile,
    "late_arrivals": audits.late_arrivals,
    "tick_file_audit": audits.tick_file_audit,
    "stream_lateness_monitor": streams.stream_lateness_monitor,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_other_session_zones(spark, small_dir, name):
    job = JOBS[name]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = job(spark, small_dir)
        cols = base.columns
        expected = rows_of_spark(base)
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(rows_of_spark(job(spark, small_dir)), expected, cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
