"""Streams resume after a stop with nothing lost or repeated, and match the batch jobs."""

from __future__ import annotations

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from bullion.operators import refine
from bullion.plans import audits, inputs, streams, warehouse
from bullion.plans.warehouse import read_silver
from bullion.streaming import continuous
from bullion.streaming.sources import TOPIC_SCHEMA, read_topic_dump
from compare import assert_same_rows, rows_of_spark


@pytest.fixture()
def topic_parts(small_dir, scratch_dir):
    """The topic dump cut into three files; the last repeats rows of the first (a redelivery)."""
    table = pq.read_table(f"{small_dir}/quote_messages.parquet")
    n = table.num_rows
    cuts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    redelivered = cuts[0].slice(0, 50)

    cuts[2] = pa.concat_tables([cuts[2], redelivered])
    folder = os.path.join(scratch_dir, "topic")
    os.makedirs(folder)

    def add(i):
        pq.write_table(cuts[i], os.path.join(folder, f"part-{i}.parquet"))

    return folder, add


def _data_files(path):
    return sorted(
        os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".json")
    )


def test_silver_stream_dedups_across_batches_and_restarts(spark, small_dir, scratch_dir, topic_parts):
    folder, add = topic_parts
    silver, ck = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ck")
    add(0)
    continuous.append_silver(read_topic_dump(spark, folder, max_files_per_trigger=1), silver, ck)
    add(1)
    add(2)
    continuous.append_silver(read_topic_dump(spark, folder, max_files_per_trigger=1), silver, ck)
    got = read_silver(spark, silver).select("event_date", "gold_price", "currency")

    obs = refine.normalize_ticks(inputs.topic_quotes(spark, small_dir), None)
    want = refine.filter_valid(obs).select("event_date", "gold_price", "currency").distinct()
    cols = ["event_date", "gold_price", "currency"]
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), cols)


def test_refresh_twice_with_one_run_stamp_gives_the_same_counts(spark, small_dir, scratch_dir):
    from bullion.plans import streams

    root = os.path.join(scratch_dir, "warehouse")
    first = {r.object_name: r.n_rows for r in streams.refresh_warehouse(spark, small_dir, warehouse_root=root).collect()}
    again = {r.object_name: r.n_rows for r in streams.refresh_warehouse(spark, small_dir, warehouse_root=root).collect()}
    assert first == again
    assert first["silver"] == first["fact_gold_price"] == first["stg_gold_price"]
    assert first["quarantine"] == audits.quarantine_bad_messages(spark, small_dir).count()


def test_legacy_landing_writes_one_indented_file_per_record(spark, small_dir, scratch_dir):
    import json

    from bullion.plans import streams

    root = os.path.join(scratch_dir, "stream_data")
    files = streams.legacy_one_file_landing(spark, small_dir, root=root)
    names = sorted(os.listdir(root))
    assert len(names) == files.count() == warehouse.decode_topic(spark, small_dir).count()
    assert len(set(names)) == len(names) and all(n.startswith("gold_price_") and n.endswith(".json") for n in names)
    with open(os.path.join(root, names[0])) as f:
        text = f.read()
    assert text.startswith("{\n    ") and isinstance(json.loads(text), dict)


@pytest.fixture()
def table_of_parts(spark, scratch_dir):
    """A data folder whose topic table is a folder of two part files, with quotes made up for the test."""
    quotes = [(0, 10.0, "2024-03-04T08:00:00Z"), (1, 14.0, "2024-03-04T08:30:00Z"), (2, 18.0, "2024-03-06T09:00:00Z")]
    rows = [(n, 0, datetime(2024, 3, 6, 10), "gold", bytearray(f'{{"price": {price}, "currency": "USD", "updatedAt": "{time}"}}', "utf-8")) for n, price, time in quotes]
    records = spark.createDataFrame(rows, TOPIC_SCHEMA)
    records.where("msg_offset < 2").coalesce(1).write.parquet(f"{scratch_dir}/quote_messages.parquet")
    records.where("msg_offset = 2").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/quote_messages.parquet")
    return scratch_dir


VIEWS_OF_PARTS = {
    "stream_daily_stats": [("USD", date(2024, 3, 4), 2, 12.0, 10.0, 14.0), ("USD", date(2024, 3, 6), 1, 18.0, 18.0, 18.0)],
    "stream_hourly_ohlc": [
        ("USD", datetime(2024, 3, 4, 8), datetime(2024, 3, 4, 9), 10.0, 14.0, 10.0, 14.0, 2),
        ("USD", datetime(2024, 3, 6, 9), datetime(2024, 3, 6, 10), 18.0, 18.0, 18.0, 18.0, 1),
    ],
    "stream_latest_price": [("USD", datetime(2024, 3, 6, 9), 18.0, 0, 2)],
    "stream_lateness_monitor": [(datetime(2024, 3, 6, 10), 3, 0, 3, 2, 180000)],
    "stream_weekly_rollup": [("USD", date(2024, 3, 4), 12.0, 18.0, 14.0)],
}


@pytest.mark.parametrize("name", VIEWS_OF_PARTS)
def test_live_views_read_a_table_of_several_files(spark, table_of_parts, name):
    assert sorted(tuple(row) for row in getattr(streams, name)(spark, table_of_parts).collect()) == VIEWS_OF_PARTS[name]


def test_landing_reads_a_table_of_several_files(spark, table_of_parts):
    assert streams.land_quote_stream(spark, table_of_parts).count() == 3
