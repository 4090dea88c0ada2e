"""The job inputs as DataFrames, read from a folder of Parquet tables.

A data folder holds one Parquet table per input, named after it:

* ``quote_messages`` — the quote topic as landed (partition, offset, broker
  time, topic, binary payload);
* ``tick_files`` — the raw zone of one-quote-per-file JSON (path, landed_at,
  content), a stand-in for the folder tree itself;
* ``history_wide`` — the wide daily history export, one text column per field;
* ``history_uploads`` — the rows of prepared history CSV uploads.

The functions below compose the shared first steps of the jobs: the stream
ticks from both raw sources, silver, staging, the star rows and the dashboard
observations. Every step is lazy; each job runs one plan from the scans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.stamps import DEFAULT_RUN_TS
from bullion.operators.dashboard import observations as dashboard_observations
from bullion.operators.refine import build_silver, normalize_history, normalize_ticks
from bullion.operators.star import stage_prices, star_prices
from bullion.sources.ticks import parse_tick_files
from bullion.sources.topic import RECORD_KEY, classify_records, decode_quotes
from bullion.functions.quotes import quote_currency, quote_price, quote_time_text

TICK_FIELDS = ["price", "currency", "updated_at"]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def topic_quotes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Quote fields of the topic's decodable records.

    With ``distinct`` each record gives one row. Without it, copies of a
    redelivered record stay; callers that deduplicate observations anyway use
    that to save one shuffle.
    """
    messages = load_table(spark, data_dir, "quote_messages")
    return decode_quotes(messages) if distinct else quotes_of(messages)


def quotes_of(messages: DataFrame) -> DataFrame:
    """Quote fields of every decodable record, copies included."""
    return quote_fields(classify_records(messages.select(*RECORD_KEY, "value")).where("is_quote"), *RECORD_KEY)


def quote_fields(checked: DataFrame, *kept: str) -> DataFrame:
    """The kept columns and the typed quote fields of parsed records."""
    return checked.select(
        *kept,
        quote_price(F.col("_quote")).alias("price"),
        quote_currency(F.col("_quote")).alias("currency"),
        quote_time_text(F.col("_quote")).alias("updated_at"),
    )


def file_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote fields of every raw-zone tick file; fails on a corrupt file."""
    return parse_tick_files(load_table(spark, data_dir, "tick_files"))


def stream_ticks(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """All stream ticks: the tick files plus the topic records (``price, currency, updated_at``)."""
    files = file_ticks(spark, data_dir).select(*TICK_FIELDS)
    topic = topic_quotes(spark, data_dir, distinct).select(*TICK_FIELDS)
    return files.unionByName(topic)


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared history upload rows."""
    return load_table(spark, data_dir, "history_uploads")


def silver_rows(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime | str | None = DEFAULT_RUN_TS,
    currency: str = "USD",
) -> DataFrame:
    """Silver rows built from the tick files, the topic and the history uploads."""
    ticks = normalize_ticks(stream_ticks(spark, data_dir, distinct=False), run_ts)
    history = normalize_history(history_rows(spark, data_dir), currency, run_ts)
    return build_silver(ticks, history)


def staging_rows(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    return stage_prices(silver_rows(spark, data_dir, run_ts))


def star_rows(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    return star_prices(staging_rows(spark, data_dir, run_ts))


def dashboard_input(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Observations of the dashboard views: ``currency, full_date, price``."""
    return dashboard_observations(star_rows(spark, data_dir, run_ts))
