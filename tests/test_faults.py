"""Corrupt files, damaged zones, resumed streams, empty tables and clock changes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bullion.functions.text import utc_hour
from bullion.operators.robust import sigma_clipped_monthly_stats
from bullion.operators.topic_audit import tick_file_audit
from bullion.plans import streams
from bullion.sources import sinks
from bullion.sources.ticks import parse_tick_files

GOOD = '{"price": 2000.5, "currency": "USD", "updatedAt": "2024-05-01T10:00:00Z"}'


# Deliberately corrupted file contents, made up for the test.
@pytest.mark.parametrize("content", [GOOD[:30], GOOD + " {}", "17"])
def test_corrupt_tick_file_fails_a_read_that_filters_on_its_fields(spark, content):
    files = spark.createDataFrame([("stream_data/a.json", GOOD), ("stream_data/b.json", content)], "path string, content string")
    ticks = parse_tick_files(files)
    for read in (ticks.where("currency is not null"), ticks.groupBy("currency").count().where("currency = 'USD'")):
        with pytest.raises(Exception, match="corrupt tick file"):
            read.collect()
        with pytest.raises(Exception, match="corrupt tick file"):
            read.count()


def test_replay_then_stream_lands_each_record_once(spark, small_dir, tmp_path):
    zone = str(tmp_path / "zone")
    streams.replay_topic_range(spark, small_dir, zone=zone).count()
    landed = streams.land_quote_stream(spark, small_dir, zone=zone)
    assert landed.count() == landed.select("msg_partition", "msg_offset").distinct().count() > 0
    assert streams.land_quote_stream(spark, small_dir, zone=zone).count() == landed.count()


def test_stream_resumes_from_its_root(spark, small_dir, tmp_path):
    root = str(tmp_path / "facts")
    once = streams.stream_fact_append(spark, small_dir, root=root).count()
    assert streams.stream_fact_append(spark, small_dir, root=root).count() == once > 0


def test_empty_partitioned_table_publishes(spark):
    empty = spark.createDataFrame([], "price double, year int")
    sinks.publish_table(empty, "no_silver", partition_by=["year"])
    assert spark.table("no_silver").columns == ["price", "year"]
    assert spark.table("no_silver").count() == 0


def test_utc_clock_at_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.createDataFrame([(1730611800,), (1730615400,)], "s long").select(utc_hour(F.timestamp_seconds("s")))
        assert [x[0] for x in hours.collect()] == [5, 6]
        name = "stream_data/gold_price_20240310_023000.json"
        files = spark.createDataFrame([(name, 1710037800)], "path string, s long").select("path", F.timestamp_seconds("s").alias("landed_at"))
        assert tick_file_audit(files).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_clipping_goes_on_until_nothing_is_removed(spark):
    prices = [100.0 + k % 3 for k in range(60)] + [200.0, 1000.0, 20000.0]
    obs = spark.createDataFrame([("USD", datetime(2024, 1, 5).date(), p) for p in prices], "currency string, full_date date, price double")
    found = sigma_clipped_monthly_stats(obs).first()
    assert (found["n_kept"], found["high"]) == (60, 102.0)
