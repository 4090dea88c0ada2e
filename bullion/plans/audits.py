"""Profiling and audit jobs over a data folder: history files, topic, raw zone, silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.stamps import DEFAULT_RUN_TS
from bullion.operators import harmonize, history_audit, silver_checks, topic_audit
from bullion.plans import inputs
from bullion.session import fresh_path, materialize
from bullion.sources import sinks
from bullion.sources.history import cast_if_present, name_date_column, prepare_history, type_wide_history
from bullion.sources.topic import quarantine_records



def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_table(spark, data_dir, "history_wide")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_table(spark, data_dir, "quote_messages")


def read_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide export typed: ``Date`` as DATE, every price column as DOUBLE."""
    return type_wide_history(_wide(spark, data_dir))


def history_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the wide export."""
    return history_audit.table_shape(_wide(spark, data_dir))


def history_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the wide export, in one pass."""
    return history_audit.null_counts(name_date_column(_wide(spark, data_dir), "Date"))


def prepare_history_rows(spark: SparkSession, data_dir: str, price_col: str = "price_usd") -> DataFrame:
    """The prepared four-column history, without writing it."""
    return prepare_history(_wide(spark, data_dir), price_col)


def prepare_history_job(
    spark: SparkSession, data_dir: str, price_col: str = "price_usd", raw_path: str | None = None
) -> DataFrame:
    """Replace the prepared history in the raw-zone folder ``raw_path`` by CSV files and return what reads back."""
    path = raw_path or fresh_path(spark, "raw", "historical")
    return sinks.replace_history_csv(prepare_history_rows(spark, data_dir, price_col), path)


def harmonize_history(spark: SparkSession, data_dir: str, raw_path: str | None = None) -> DataFrame:
    """Merge the wide export and all uploads into one dollar history without their steady deviations.

    The series also replaces the prepared history in the raw-zone folder ``raw_path``, from which silver can be built.
    """
    prices = harmonize.source_prices(_wide(spark, data_dir), inputs.history_rows(spark, data_dir))
    series = materialize(harmonize.harmonize(prices))
    prepared = series.select("event_date", "gold_price", F.lit("harmonized").alias("source"), F.lit("batch").alias("ingestion_type"))
    sinks.replace_history_csv(prepared, raw_path or fresh_path(spark, "raw", "harmonized"))
    return series


def preview_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` prepared history rows by date, then price (NULLs last)."""
    rows = prepare_history_rows(spark, data_dir)
    order = [F.col("event_date").asc_nulls_last(), F.col("gold_price").asc_nulls_last()]
    return history_audit.preview(rows, n, order)


def archive_history_job(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Copy the wide export, every row and column as text, to the Parquet archive in ``archive_path``, replacing what it had; return it."""
    archived = cast_if_present(name_date_column(_wide(spark, data_dir), "Date"), "price", "double")
    path = archive_path or fresh_path(spark, "archive", "historical")
    return sinks.replace_archive(archived, path)


def history_duplicate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates listed more than once in the wide export, and whether the copies agree."""
    return history_audit.duplicate_dates(_wide(spark, data_dir))


def history_missing_weekdays(spark: SparkSession, data_dir: str, price_col: str = "price_usd") -> DataFrame:
    """Weekdays without a usable price in ``price_col``."""
    return history_audit.missing_weekdays(_wide(spark, data_dir), price_col)


def history_feed_reconcile(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Day-by-day comparison of the wide export's USD price with the uploads."""
    return history_audit.feed_reconcile(_wide(spark, data_dir), inputs.history_rows(spark, data_dir), threshold)


def upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: size, date range, usable lines, repeated upload."""
    return history_audit.upload_inventory(inputs.history_rows(spark, data_dir))


def history_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly returns of every price column of the wide export."""
    return history_audit.yearly_returns(_wide(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records landed more than once."""
    return topic_audit.redelivered_records(_messages(spark, data_dir))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the producer sent under more than one offset."""
    return topic_audit.resent_payloads(_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, max_delay: int = 3600) -> DataFrame:
    """Quotes that reached the topic more than ``max_delay`` seconds after their quote time."""
    return topic_audit.late_arrivals(_messages(spark, data_dir), max_delay)


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset gaps, repeats and clock steps per topic partition."""
    return topic_audit.partition_offset_summary(_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose payload is not one JSON object."""
    return quarantine_records(_messages(spark, data_dir))


def tick_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone files that break the landing convention."""
    return topic_audit.tick_file_audit(inputs.load_table(spark, data_dir, "tick_files"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the topic's quotes carry per arrival day, and in which JSON types."""
    return topic_audit.payload_field_drift(_messages(spark, data_dir))


def preview_ticks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` tick files by path; fails when any tick file is corrupt."""
    return history_audit.preview(inputs.file_ticks(spark, data_dir), n, [F.col("path").asc()])


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.silver_rows(spark, data_dir, DEFAULT_RUN_TS)


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per silver year and feed."""
    return silver_checks.partition_counts(_silver(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency-days that both feeds cover."""
    return silver_checks.feed_overlap(_silver(spark, data_dir))


def currency_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency values that are not plain three-letter codes."""
    return silver_checks.currency_code_anomalies(_silver(spark, data_dir))


def sample_observations(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A repeatable Bernoulli sample of silver rows."""
    return silver_checks.sample_rows(_silver(spark, data_dir), fraction, seed)
