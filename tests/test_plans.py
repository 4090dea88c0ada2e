"""Physical plans: pruned scans, no Python on the data path, no needless joins or parses."""

from __future__ import annotations

from bullion.operators import lake_audit, star
from bullion.plans import dashboards, inputs, warehouse

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_plans_stay_in_the_jvm(spark, small_dir):
    for job in (dashboards.monthly_average, dashboards.kpi_summary, dashboards.daily_ohlc, warehouse.decode_topic):
        plan = _plan(job(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_each_quote_document_is_parsed_once(spark, small_dir):
    plan = _plan(warehouse.decode_topic(spark, small_dir))
    # One parse as an array element for every document; the member parse is guarded by a regex.
    assert plan.count("from_json(ArrayType") == 1
    assert "CASE WHEN RLIKE" in plan


def test_history_scan_reads_only_used_columns(spark, small_dir):
    df = warehouse.normalize_history(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema
    assert all("file_name" not in line and "line_no" not in line for line in read_schema)


def test_fact_is_a_projection_of_staging(spark, small_dir):
    stg = inputs.staging_rows(spark, small_dir)
    assert "Join" not in _plan(star.fact_price(stg))
    assert "Join" not in _plan(star.star_prices(stg))


def test_missing_records_are_found_without_comparing_each_with_each_run(spark):
    records = spark.range(40).selectExpr("id as msg_offset", "0 as msg_partition", "timestamp_seconds(id) as msg_ts")
    runs = [(0, 0, 25, "long"), (0, 3, 5, "short"), (0, 25, 30, "lost"), (0, 31, 40, "last")]
    runs = spark.createDataFrame(runs, "msg_partition int, from_offset long, until_offset long, file_path string")
    files = spark.createDataFrame([("long",), ("short",), ("last",)], "path string")
    found = lake_audit.missing_ranges(records, runs, files, offset_range=10)
    assert [(row.msg_partition, row.start_offset, row.end_time.timestamp()) for row in found.collect()] == [(0, 25, 30.000001)]
    assert not [line for line in _plan(found).splitlines() if "Join" in line and "<" in line]


def test_merge_adds_only_new_rows_and_is_idempotent(spark, small_dir, scratch_dir):
    import os

    from bullion.operators import refine
    from bullion.sources import sinks

    path = os.path.join(scratch_dir, "silver")
    files = inputs.file_ticks(spark, small_dir).select(*inputs.TICK_FIELDS)
    ticks = refine.normalize_ticks(files, warehouse.DEFAULT_RUN_TS)
    history = refine.normalize_history(inputs.history_rows(spark, small_dir), "USD", warehouse.DEFAULT_RUN_TS)
    sinks.write_silver(refine.build_silver(ticks, history), path)
    before = warehouse.read_silver(spark, path).count()
    incoming = refine.normalize_ticks(inputs.topic_quotes(spark, small_dir, distinct=False), warehouse.SECOND_RUN_TS)
    added = warehouse.merge_into_silver(warehouse.read_silver(spark, path), incoming, path)
    after = warehouse.read_silver(spark, path)
    assert after.count() == before + added
    full = refine.build_silver(refine.normalize_ticks(inputs.stream_ticks(spark, small_dir), None), history)
    keys = ["event_date", "gold_price", "currency"]
    assert after.select(*keys).distinct().count() == full.select(*keys).distinct().count()
    assert warehouse.merge_into_silver(warehouse.read_silver(spark, path), incoming, path) == 0
    assert warehouse.read_silver(spark, path).count() == after.count()
