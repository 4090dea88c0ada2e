"""Scheduled jobs on the stored warehouse: refresh it by new arrivals, and publish the dashboard from it."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bullion.functions.stamps import to_utc_datetime
from bullion.operators import dashboard, refine, star
from bullion.plans import inputs
from bullion.plans.streams import raw_zone_ticks, refresh_warehouse, withdrawn, write_warehouse
from bullion.session import fresh_path, materialize
from bullion.sources.store import TableStore
from bullion.sources.ticks import parse_tick_files
from bullion.streaming import landing

#: Run times of a schedule, used when the caller gives none.
RUN_TIMES = ("2024-05-01 06:30:15", "2025-05-01 07:30:15", "2026-09-01 08:30:15")

#: Broker times can step back. Arrivals of this long before the last run are read again; what is stored already isn't added twice.
OVERLAP = timedelta(days=1)

#: Each dashboard table with the columns that identify a row.
DASHBOARD = {
    "price_trend": (dashboard.price_trend, ["currency", "full_date"]),
    "daily_movement": (dashboard.daily_movement, ["currency", "full_date"]),
    "monthly_average": (dashboard.monthly_average, ["currency", "year", "month"]),
    "quarterly_analysis": (dashboard.quarterly_analysis, ["currency", "year", "quarter"]),
    "currency_analysis": (dashboard.currency_analysis, ["currency"]),
    "kpi_summary": (dashboard.kpi_summary, ["currency"]),
}


def refresh_new_arrivals(spark: SparkSession, data_dir: str, store: TableStore, run_time: datetime, everything: bool = False) -> None:
    """Adds what arrived since the store's last run, and before ``run_time`` unless ``everything`` is asked for.

    The first run also takes the history uploads. New rows of silver, the dimensions and the fact are
    committed together with the run time; a run that was committed before does nothing.
    """
    before = store.snapshot()
    last = before.progress.get("arrived_before")
    if last and to_utc_datetime(last) >= run_time:
        return

    def arrived(table: str, column: str) -> DataFrame:
        rows = inputs.load_table(spark, data_dir, table)
        if last:
            rows = rows.where(F.col(column) >= F.lit(to_utc_datetime(last) - OVERLAP))
        return rows if everything else rows.where(F.col(column) < F.lit(run_time))

    files = parse_tick_files(arrived("tick_files", "landed_at")).select(*inputs.TICK_FIELDS)
    topic = inputs.quotes_of(arrived("quote_messages", "msg_ts")).select(*inputs.TICK_FIELDS)
    rows = refine.add_calendar(refine.refine_branch(refine.normalize_ticks(files.unionByName(topic), run_time)))
    tables = before.tables
    if tables:
        rows = refine.new_to_silver(rows, store.read(tables["silver"]))
    else:
        history = refine.normalize_history(inputs.history_rows(spark, data_dir), "USD", run_time)
        rows = rows.unionByName(refine.add_calendar(refine.refine_branch(history)))

    silver = store.write("silver", rows, partition_by=["year"])
    new = store.read(silver)
    if tables and new.isEmpty():
        store.commit({}, {"arrived_before": run_time.isoformat()})
        return
    staged = star.stage_prices(new)
    added = {"silver": silver, "fact_gold_price": store.write("fact_gold_price", star.fact_price(staged))}
    for name, build, key in (("dim_date", star.dim_date, "date_id"), ("dim_time", star.dim_time, "time_id"), ("dim_currency", star.dim_currency, "currency_name")):
        members = build(staged)
        if tables:
            members = members.join(store.read(tables[name]).select(key), key, "left_anti").select(*members.columns)
        added[name] = store.write(name, members)
    store.commit({name: tables[name].extended(table) if tables else table for name, table in added.items()}, {"arrived_before": run_time.isoformat()})


def incremental_refresh(spark: SparkSession, data_dir: str, run_times: Sequence[datetime | str] = RUN_TIMES, root: str | None = None, format: str = "parquet") -> DataFrame:
    """Runs the warehouse refresh at each run time on new arrivals only, and returns the fact with its attributes.

    The last run takes everything that is left. Called again with the same ``root``, it goes on after the last
    committed run. The result holds the same prices as a full rebuild.
    """
    store = TableStore(spark, f"{root or fresh_path(spark, 'incremental')}/tables", format)
    times = [to_utc_datetime(t) for t in run_times]
    for time in times:
        refresh_new_arrivals(spark, data_dir, store, time, everything=time == times[-1])
    tables = store.snapshot().tables
    return star.read_star(*(store.read(tables[name]) for name in ("fact_gold_price", "dim_date", "dim_time", "dim_currency")))


def withdraw_from_store(spark: SparkSession, data_dir: str, root: str, from_ts: datetime | str, to_ts: datetime | str) -> DataFrame:
    """Takes the topic records of a stretch of time out of the warehouse stored in ``root``; returns the silver rows that go.

    A stream row stays if a tick file or a topic record outside of all withdrawn stretches gives it too. All tables
    are replaced in one step, which also records the stretch, so that later refreshes leave it out.
    """
    store = TableStore(spark, f"{root}/tables")
    before = store.snapshot()
    stretches = json.loads(before.progress.get("withdrawn", "[]")) + [[to_utc_datetime(t).isoformat() for t in (from_ts, to_ts)]]
    progress = {"withdrawn": json.dumps(stretches)}
    out = withdrawn(replace(before, progress=progress))
    landed = landing.read_raw_zone(spark, f"{root}/zone")

    def keys(ticks: DataFrame) -> DataFrame:
        return refine.filter_valid(refine.normalize_ticks(ticks)).select("event_date", "gold_price", "currency").distinct()

    left = raw_zone_ticks(landed.where(~out)).unionByName(inputs.file_ticks(spark, data_dir).select(*inputs.TICK_FIELDS))
    faulty, left = keys(raw_zone_ticks(landed.where(out))), keys(left)
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in ("event_date", "gold_price", "currency")]
    gone = faulty.join(left, same(faulty, left), "left_anti")
    silver = store.read(before.tables["silver"])
    stream = silver.where(F.col("source") == refine.STREAM_SOURCE)
    removed = materialize(stream.join(gone, same(stream, gone), "left_semi").select("event_date", "gold_price", "currency"))
    if removed.isEmpty():
        store.commit({}, progress)
        return removed
    kept = silver.join(removed, [*same(silver, removed), silver["source"] == refine.STREAM_SOURCE], "left_anti")
    store.commit(write_warehouse(store, kept), progress)
    return removed


def withdraw_quotes(
    spark: SparkSession, data_dir: str, from_ts: datetime | str = "2024-03-02 12:00:00", to_ts: datetime | str = "2024-04-07 12:00:00", root: str | None = None
) -> DataFrame:
    """Stores the warehouse of a data folder, unless ``root`` holds one, and withdraws a faulty stretch of the topic from it."""
    return withdraw_from_store(spark, data_dir, stored_warehouse(spark, data_dir, root), from_ts, to_ts)


def stored_warehouse(spark: SparkSession, data_dir: str, root: str | None) -> str:
    """The root of a stored warehouse, which is built first if there is none."""
    root = root or fresh_path(spark, "warehouse")
    if not TableStore(spark, f"{root}/tables").snapshot().tables:
        refresh_warehouse(spark, data_dir, warehouse_root=root)
    return root


def stored_observations(store: TableStore) -> DataFrame:
    """The dashboard's input from one snapshot of the stored fact and dimensions."""
    tables = store.snapshot().tables
    rows = star.read_star(*(store.read(tables[name]) for name in ("fact_gold_price", "dim_date", "dim_time", "dim_currency")))
    return dashboard.observations(rows)


def figures(table: DataFrame, name: str, key: list[str]) -> DataFrame:
    """A dashboard table in long form: a row for each of its rows and numeric columns outside the key."""
    if "full_date" in key:
        start = F.col("full_date")
    elif "year" in key:
        start = F.make_date("year", F.col("month") if "month" in key else 3 * F.col("quarter") - 2, F.lit(1))
    else:
        start = F.lit(None).cast("date")
    numbers = [f.name for f in table.schema if isinstance(f.dataType, NumericType) and f.name not in key]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numbers)))
    found = table.select(F.lit(name).alias("view_name"), "currency", start.alias("period_start"), values.alias("figure"))
    return found.select("view_name", "currency", "period_start", "figure.metric", "figure.value")


def publish_from_store(spark: SparkSession, warehouse_root: str, format: str = "parquet") -> DataFrame:
    """Replaces the six dashboard tables, all at once, from the warehouse that ``refresh_warehouse`` stored; returns their figures."""
    observations = stored_observations(TableStore(spark, f"{warehouse_root}/tables"))
    store = TableStore(spark, f"{warehouse_root}/dashboard", format)
    tables = store.commit({name: store.write(name, build(observations)) for name, (build, _) in DASHBOARD.items()}).tables
    published = [figures(store.read(tables[name]), name, key) for name, (_, key) in DASHBOARD.items()]
    long = published[0]
    for table in published[1:]:
        long = long.unionByName(table)
    return long


def publish_dashboard(spark: SparkSession, data_dir: str, root: str | None = None, format: str = "parquet") -> DataFrame:
    """Stores the warehouse of a data folder, unless ``root`` holds one, and publishes the dashboard from it."""
    return publish_from_store(spark, stored_warehouse(spark, data_dir, root), format)
