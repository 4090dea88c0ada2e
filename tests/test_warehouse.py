"""A hand-written case through silver, the star schema and the dashboard views."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from bullion.functions.stamps import DEFAULT_RUN_TS
from bullion.operators import dashboard, refine, star
from bullion.operators.history_audit import null_counts
from bullion.sources import sinks
from bullion.sources.history import name_date_column, prepare_history, read_wide_csv
from bullion.sources.ticks import parse_tick_files, read_tick_folder

# Quotes made up for the test: (price, currency, updatedAt); None leaves the field out.
TICKS = [
    (2050.5, "USD", "2024-03-29T10:00:00Z"),
    (2050.5, "USD", "2024-03-29T11:00:00Z"),
    (2060, "USD", "2024-03-29T12:00:00Z"),
    (2100.0, "USD", "2024-04-01T23:30:00-05:00"),
    (99000.0, "EGP", "2024-04-01T09:00:00Z"),
    (1900.0, "EUR", "2024-04-01T09:00:00Z"),
    (2070.0, None, "2024-04-01T09:00:00Z"),
    ("null", "USD", "2024-04-01T10:00:00Z"),
    (0, "USD", "2024-04-01T11:00:00Z"),
    (-5.0, "USD", "2024-04-01T12:00:00Z"),
    (2080.0, "USD", "n/a"),
]

WIDE_CSV = """,USD,EUR,EGP
2023-12-29,2000.0,1800.0,
2024-03-28,2040.0,1880.0,96000.0
2024-03-28,2040.0,1880.0,96000.0
2024-03-29,2050.5,1890.0,97000.0
2024-04-02,,1910.0,
"""


def _tick_doc(price, currency, updated_at) -> str:
    fields = ['"name": "Gold"']
    fields.append(f'"price": {price if price != "null" else "null"}')
    if currency is not None:
        fields.append(f'"currency": {json.dumps(currency)}')
    fields.append(f'"updatedAt": {json.dumps(updated_at)}')
    return "{\n    " + ",\n    ".join(fields) + "\n}"


@pytest.fixture()
def case(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stream_data")
    os.makedirs(os.path.join(root, "backfill", "2024"))
    for i, t in enumerate(TICKS):
        folder = root if i % 4 else os.path.join(root, "backfill", "2024")
        with open(os.path.join(folder, f"gold_price_20240401_0000{i:02d}.json"), "w") as f:
            f.write(_tick_doc(*t))
    csv_path = os.path.join(scratch_dir, "wide.csv")
    with open(csv_path, "w") as f:
        f.write(WIDE_CSV)
    ticks = read_tick_folder(spark, root)
    wide = read_wide_csv(spark, csv_path)
    history = refine.normalize_history(prepare_history(name_date_column(wide), "USD"), "USD", DEFAULT_RUN_TS)
    silver = refine.build_silver(refine.normalize_ticks(ticks, DEFAULT_RUN_TS), history)
    return {"ticks": ticks, "wide": wide, "silver": silver, "stg": star.stage_prices(silver)}


def test_ticks_are_read_from_subfolders(case):
    assert case["ticks"].count() == len(TICKS)


def test_null_counts_of_wide_history(case):
    row = null_counts(name_date_column(case["wide"])).first().asDict()
    assert row == {"Date": 0, "USD": 1, "EUR": 0, "EGP": 2}


def test_silver_rows(case):
    silver = case["silver"]
    assert silver.count() == 9
    per_type = {r["ingestion_type"]: r["count"] for r in silver.groupBy("ingestion_type").count().collect()}
    assert per_type == {"stream": 6, "batch": 3}
    assert sorted(r.year for r in silver.select("year").distinct().collect()) == [2023, 2024]
    # The -05:00 quote keeps its written date.
    usd_april = silver.where("currency = 'USD' AND ingestion_type = 'stream' AND month = 4").collect()
    assert [r.event_date for r in usd_april] == [date(2024, 4, 1)]


def test_dimensions_and_fact(case):
    stg = case["stg"]
    dates = sorted(r.date_id for r in star.dim_date(stg).collect())
    assert dates == [20231229, 20240328, 20240329, 20240401]
    times = star.dim_time(stg).collect()
    assert [tuple(r) for r in times] == [(63015, 6, 30, 15, "06:30:15")]
    currencies = {r.currency_name: (r.currency_id, r.symbol) for r in star.dim_currency(stg).collect()}
    assert currencies == {"USD": (342126181, "$"), "EGP": (924282037, "E£"), "EUR": (717912463, "Symbol")}
    fact = star.fact_price(stg)
    assert fact.count() == 9
    assert fact.where(F.col("currency_id").isNull()).count() == 1
    by_lookup = star.fact_price_by_lookup(stg, star.dim_date(stg), star.dim_time(stg), star.dim_currency(stg))
    assert sorted(map(tuple, by_lookup.collect()), key=str) == sorted(map(tuple, fact.collect()), key=str)


def test_monthly_average_and_daily_movement(case):
    obs = dashboard.observations(star.star_prices(case["stg"]))
    monthly = {(r.currency, r.year, r.month): (r.avg_price, r.n_obs) for r in dashboard.monthly_average(obs).collect()}
    assert monthly == {
        ("USD", 2023, 12): (2000.0, 1),
        ("USD", 2024, 3): (2050.25, 4),
        ("USD", 2024, 4): (2100.0, 1),
        ("EGP", 2024, 4): (99000.0, 1),
        ("EUR", 2024, 4): (1900.0, 1),
    }
    usd = {r.full_date: r for r in dashboard.daily_movement(obs).where("currency = 'USD'").collect()}
    assert usd[date(2023, 12, 29)].change is None
    assert usd[date(2024, 3, 28)].change == pytest.approx(40.0)
    assert usd[date(2024, 3, 28)].pct_change == pytest.approx(2.0)
    assert usd[date(2024, 3, 29)].change == pytest.approx(2053.6666667 - 2040.0)
    assert usd[date(2024, 4, 1)].change == pytest.approx(2100.0 - 2053.6666667)


def test_corrupt_tick_file_fails_the_read(spark, scratch_dir):
    # A truncated quote file made up for the test.
    files = spark.createDataFrame(
        [("stream_data/a.json", '{"price": 1.0}'), ("stream_data/b.json", '{"price":')], "path string, content string"
    )
    with pytest.raises(Exception, match="corrupt tick file"):
        parse_tick_files(files).collect()
    with pytest.raises(Exception, match="corrupt tick file"):
        parse_tick_files(files).orderBy("path").limit(1).collect()


def test_silver_replacement_drops_absent_years_and_keeps_readers_whole(spark, case):
    sinks.publish_table(case["silver"], "silver_case", partition_by=["year"])
    before = spark.table("silver_case")
    assert {r.year for r in before.collect()} == {2023, 2024}
    sinks.publish_table(case["silver"].where("year = 2024"), "silver_case", partition_by=["year"])
    assert {r.year for r in spark.table("silver_case").collect()} == {2024}
    # A reader resolved before the replacement still sees the whole old version.
    assert before.count() == 9


def test_two_stamps_with_one_clock_time_give_one_time_row(spark):
    stamps = [datetime(2024, 5, 1, 6, 30, 15, tzinfo=timezone.utc), datetime(2024, 5, 2, 6, 30, 15, tzinfo=timezone.utc)]
    stg = spark.createDataFrame(
        [(date(2024, 5, 1), 1.0, "USD", "gold_api", "stream", s) for s in stamps],
        "event_date date, price_usd double, currency string, source string, ingestion_type string, ingestion_timestamp timestamp",
    )
    times = star.dim_time(stg)
    assert times.count() == 1
    assert star.fact_price_by_lookup(stg, star.dim_date(stg), times, star.dim_currency(stg)).count() == 2


def test_history_text_prices(spark):
    rows = spark.createDataFrame(
        [("2024-03-29", "#N/A", "historical_csv", "batch"), ("2024-03-29", "1,234.5", " historical_csv ", None),
         ("2024-03-29", "NaN", "historical_csv", "batch"), ("29/03/2024", "5.0", None, "batch")],
        "event_date string, gold_price string, source string, ingestion_type string",
    )
    obs = refine.normalize_history(rows, "USD", DEFAULT_RUN_TS).collect()
    assert obs[0].gold_price is None and obs[1].gold_price is None
    assert obs[1].source == " historical_csv " and obs[1].ingestion_type is None
    assert obs[2].gold_price != obs[2].gold_price
    assert obs[3].event_date is None
    kept = refine.refine_branch(refine.normalize_history(rows, "USD", DEFAULT_RUN_TS))
    assert kept.count() == 1
