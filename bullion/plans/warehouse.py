"""Jobs of the warehouse: raw quotes to silver, staging and the star schema.

Each function takes a session and a data folder (see :mod:`bullion.plans.inputs`)
and returns a DataFrame. Functions named ``*_job`` also write what the job
publishes (silver, the dimension and fact tables) and return the written
table read back, so a caller sees exactly what readers of the table see.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.stamps import DEFAULT_RUN_TS, SECOND_RUN_TS
from bullion.operators import history_audit, refine, star
from bullion.operators.refine import SILVER_COLUMNS
from bullion.plans import inputs
from bullion.session import fresh_path, materialize
from bullion.sources import sinks
from bullion.sources.history import prepare_history
from bullion.sources.topic import decode_quotes

SILVER_SCHEMA = (
    "event_date DATE, gold_price DOUBLE, currency STRING, source STRING, ingestion_type STRING, "
    "ingestion_timestamp TIMESTAMP, year INT, month INT, quarter INT"
)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver table written by :func:`bullion.sources.sinks.write_silver`.

    The schema is given so that an empty table still reads, and the columns
    are put back in silver's order (a partition column reads back last).
    """
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def normalize_ticks(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Observations of every stream tick (tick files and distinct topic records), unfiltered."""
    return refine.normalize_ticks(inputs.stream_ticks(spark, data_dir), run_ts)


def normalize_history(
    spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS, currency: str = "USD"
) -> DataFrame:
    """Observations of every prepared history row, unfiltered."""
    return refine.normalize_history(inputs.history_rows(spark, data_dir), currency, run_ts)


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote fields of each distinct decodable topic record."""
    return decode_quotes(inputs.load_table(spark, data_dir, "quote_messages"))


def read_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote fields of each raw-zone tick file; fails on any corrupt file."""
    return inputs.file_ticks(spark, data_dir)


def silver_rows(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Silver rows without writing them."""
    return inputs.silver_rows(spark, data_dir, run_ts)


def build_silver_job(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime | str | None = DEFAULT_RUN_TS,
    table: str = "silver",
) -> DataFrame:
    """Build silver from both feeds, publish it once as the new version of ``table``, read it back.

    The version is partitioned by year and holds only the years of the new
    rows, so years absent from the inputs disappear from the table. A corrupt
    tick file fails the write before anything is published.
    """
    version = sinks.publish_table(inputs.silver_rows(spark, data_dir, run_ts), table, partition_by=["year"])
    return read_silver(spark, version)


def build_silver_from_wide_job(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime | str | None = DEFAULT_RUN_TS,
    price_col: str = "price_usd",
) -> DataFrame:
    """Silver with the batch branch prepared from the wide export.

    The prepared history is written to the raw zone as CSV and read back, as
    the upload step would, before silver is built and written.
    """
    prepared_path = fresh_path(spark, "raw", "historical")
    prepared = prepare_history(inputs.load_table(spark, data_dir, "history_wide"), price_col)
    uploaded = sinks.replace_history_csv(prepared, prepared_path).select(*(F.col(c).cast("string") for c in prepared.columns))
    ticks = refine.normalize_ticks(inputs.stream_ticks(spark, data_dir, distinct=False), run_ts)
    history = refine.normalize_history(uploaded, "USD", run_ts)
    version = sinks.publish_table(refine.build_silver(ticks, history), "silver", partition_by=["year"])
    return read_silver(spark, version)


def stage_prices_job(spark: SparkSession, data_dir: str, run_ts: datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    """The staging view over a freshly written silver table, published as ``stg_gold_price``."""
    build_silver_job(spark, data_dir, run_ts)
    return sinks.materialize_view(spark, "stg_gold_price", star.STAGING_SQL)


def _staging(spark: SparkSession, data_dir: str, run_ts) -> DataFrame:
    return inputs.staging_rows(spark, data_dir, run_ts)


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``dim_date`` table and return it."""
    return sinks.materialize_table(star.dim_date(_staging(spark, data_dir, DEFAULT_RUN_TS)), "dim_date")


def dim_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``dim_time`` table and return it."""
    return sinks.materialize_table(star.dim_time(_staging(spark, data_dir, DEFAULT_RUN_TS)), "dim_time")


def dim_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``dim_currency`` table and return it."""
    return sinks.materialize_table(star.dim_currency(_staging(spark, data_dir, DEFAULT_RUN_TS)), "dim_currency")


def fact_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``fact_gold_price`` table and return it."""
    return sinks.materialize_table(star.fact_price(_staging(spark, data_dir, DEFAULT_RUN_TS)), "fact_gold_price")


def fact_price_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``fact_gold_price_in_dollars`` table, which holds each price converted by the rates of the wide history; return its figures."""
    rates = star.dollar_rates(history_audit.day_prices(inputs.load_table(spark, data_dir, "history_wide")))
    fact = sinks.materialize_table(star.fact_in_dollars(_staging(spark, data_dir, DEFAULT_RUN_TS), rates), "fact_gold_price_in_dollars")
    return fact.select("full_date", "currency_name", "price", "exchangeRate", "rate_date", "price_usd")


def fact_price_flat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the flat fact table ``fact_gold_price_flat`` and return it."""
    return sinks.materialize_table(
        star.fact_price_flat(_staging(spark, data_dir, DEFAULT_RUN_TS)), "fact_gold_price_flat"
    )


def star_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their date, time and currency attributes."""
    return inputs.star_rows(spark, data_dir, DEFAULT_RUN_TS)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row parity, missing keys and duplicate dimension keys of a freshly built star.

    Staging is written once to the shared folder and every table of the star
    is derived from that copy, so the raw inputs are parsed once, not once per
    checked table.
    """
    stg = materialize(_staging(spark, data_dir, DEFAULT_RUN_TS), "staging")
    return star.star_integrity_report(
        stg, star.dim_date(stg), star.dim_time(stg), star.dim_currency(stg), star.fact_price(stg)
    )


def currency_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency keys that two or more currency names share."""
    return star.currency_key_collisions(star.dim_currency(_staging(spark, data_dir, DEFAULT_RUN_TS)))


def observation_rejects(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Observations dropped by validation, with the reason, for both feeds.

    The origin of a tick is its file path, of a topic record
    ``partition:offset``, of an upload row ``file_name:line_no``.
    """
    files = inputs.file_ticks(spark, data_dir).select(F.col("path").alias("origin"), *inputs.TICK_FIELDS)
    topic = inputs.topic_quotes(spark, data_dir, distinct=False).select(
        F.concat_ws(":", F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string")).alias("origin"),
        *inputs.TICK_FIELDS,
    )
    tick_obs = refine.normalize_ticks(files.unionByName(topic), run_ts, keep=("origin",)).withColumn(
        "branch", F.lit("stream")
    )
    uploads = inputs.history_rows(spark, data_dir).withColumn(
        "origin", F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    )
    hist_obs = refine.normalize_history(uploads, "USD", run_ts, keep=("origin",)).withColumn(
        "branch", F.lit("batch")
    )
    return refine.observation_rejects(tick_obs.unionByName(hist_obs))


def observation_rejects_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write the rejected observations to the ``silver_rejects`` quarantine table and return it."""
    return sinks.materialize_table(observation_rejects(spark, data_dir, run_ts), "silver_rejects")


def merge_silver_job(
    spark: SparkSession,
    data_dir: str,
    run_ts1: datetime | str = DEFAULT_RUN_TS,
    run_ts2: datetime | str = SECOND_RUN_TS,
) -> DataFrame:
    """Upsert the topic's quotes into a silver table built without them.

    The existing table comes from the tick files and the history uploads at
    ``run_ts1``; the topic's valid observations at ``run_ts2`` that match no
    existing stream row are added, rewriting only the years that gain rows.
    """
    path = fresh_path(spark, "silver")
    ticks = refine.normalize_ticks(inputs.file_ticks(spark, data_dir).select(*inputs.TICK_FIELDS), run_ts1)
    history = refine.normalize_history(inputs.history_rows(spark, data_dir), "USD", run_ts1)
    sinks.write_silver(refine.build_silver(ticks, history), path)
    existing = read_silver(spark, path)
    incoming = refine.normalize_ticks(inputs.topic_quotes(spark, data_dir, distinct=False), run_ts2)
    merge_into_silver(existing, incoming, path)
    return read_silver(spark, path)


def merge_into_silver(existing: DataFrame, incoming_obs: DataFrame, path: str) -> int:
    """Add new stream observations to the silver table at ``path``.

    New rows are validated and deduplicated, then anti-joined on
    ``(event_date, gold_price, currency)`` against the existing stream rows
    (NULL-safe, so NULL and NaN match themselves). The join also matches on
    ``year``, silver's partition column, so dynamic partition pruning reads
    only the years the new rows fall in. The new rows are appended as new
    files in the year partitions they belong to; other years are not touched
    and nothing is rewritten, and a repeated merge of the same rows finds
    nothing new and writes nothing. Returns the number of rows added.
    """
    spark = existing.sparkSession
    fresh = refine.new_to_silver(refine.add_calendar(refine.refine_branch(incoming_obs)), existing)
    # Fix the new rows first: appending while the anti-join still reads the table would see its own output.
    added = materialize(fresh, "staging", "silver_merge")
    n_added = added.count()
    if n_added:
        added.hint("rebalance", "year").write.mode("append").partitionBy("year").parquet(path)
    return n_added
