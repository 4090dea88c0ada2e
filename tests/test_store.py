"""The table store and the jobs on it: readers see whole states, and stopped or repeated runs lose and repeat nothing."""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from bullion.plans import audits, streams, warehouse

PRICES = ["full_date", "currency_name", "price"]


@pytest.fixture()
def own_copy(small_dir, scratch_dir):
    """The data folder's own tables, to change in a test."""
    folder = os.path.join(scratch_dir, "data")
    os.makedirs(folder)
    for name in ("quote_messages", "tick_files", "history_uploads", "history_wide"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_a_lost_landed_file_stops_the_refresh_until_it_is_replayed(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    counts = lambda: {r.object_name: r.n_rows for r in streams.refresh_warehouse(spark, small_dir, warehouse_root=root).collect()}
    first = counts()
    os.remove(sorted(glob.glob(f"{root}/zone/stream/kind=landed/*.json"))[0])
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        counts()
    streams.replay_topic_range(spark, small_dir, zone=f"{root}/zone")
    assert counts() == first


def test_replaced_history_shows_only_the_second_version(spark, own_copy, scratch_dir):
    for job in (audits.archive_history_job, audits.prepare_history_job):
        root = os.path.join(scratch_dir, job.__name__)
        job(spark, own_copy, **{"archive_path" if job is audits.archive_history_job else "raw_path": root})
    wide = pq.read_table(f"{own_copy}/history_wide.parquet")
    pq.write_table(wide.slice(0, 7), f"{own_copy}/history_wide.parquet")
    assert audits.archive_history_job(spark, own_copy, os.path.join(scratch_dir, "archive_history_job")).count() == 7
    assert audits.prepare_history_job(spark, own_copy, raw_path=os.path.join(scratch_dir, "prepare_history_job")).count() == 7


def test_staging_follows_a_new_silver(spark, small_dir):
    staged = warehouse.stage_prices_job(spark, small_dir).count()
    warehouse.build_silver_job(spark, small_dir, "2025-01-01 00:00:00")
    assert spark.table("stg_gold_price").select("ingestion_timestamp").distinct().count() == 1
    assert spark.table("stg_gold_price").where("ingestion_timestamp >= '2024-12-31'").count() == staged


RESUME = """
import sys
from bullion.plans import streams
from bullion.session import local_session
spark = local_session(4, checkpoint_dir=sys.argv[1] + "/checkpoints")
for job in (streams.stream_latest_price, streams.stream_daily_stats, streams.stream_weekly_rollup, streams.stream_hourly_ohlc, streams.stream_lateness_monitor):
    rows = job(spark, sys.argv[2], root=sys.argv[1] + "/" + job.__name__)
    print("rows", job.__name__, rows.count(), rows.agg({"*": "count"}).first()[0])
"""


def test_stream_views_resume_in_another_process(small_dir, scratch_dir):
    run = lambda: [x for x in subprocess.run([sys.executable, "-c", RESUME, scratch_dir, small_dir], capture_output=True, text=True, check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}).stdout.splitlines() if x.startswith("rows")]
    first = run()
    assert len(first) == 5 and first == run()
