"""Checks run over silver after each write.

Each check is one or two aggregates over silver; none needs the rows in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.functions.text import is_finite, strip_space
from bullion.operators.refine import STREAM_SOURCE, STREAM_TYPE

CURRENCY_CODE = r"^[A-Z]{3}\z"


def _is_stream_feed() -> Column:
    return F.coalesce(
        (F.col("source") == STREAM_SOURCE) & (F.col("ingestion_type") == STREAM_TYPE), F.lit(False)
    )


def partition_counts(silver: DataFrame) -> DataFrame:
    """Rows per year partition: total, per feed, NULL currency, and the date span."""
    stream = _is_stream_feed()
    return silver.groupBy("year").agg(
        F.count("*").alias("n_rows"),
        F.count_if(stream).alias("n_stream"),
        F.count_if(~stream).alias("n_batch"),
        F.count_if(F.col("currency").isNull()).alias("n_null_currency"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def feed_overlap(silver: DataFrame) -> DataFrame:
    """Currency-days that both feeds cover, with counts, means and shared prices.

    Rows are first counted per currency, day and price for each feed; the
    per-day figures are folded from that table, so silver is read once.
    """
    rows = silver.where(is_finite("gold_price")).withColumn(
        "_stream", F.coalesce(F.col("source") == STREAM_SOURCE, F.lit(False))
    )
    per_price = rows.groupBy("currency", "event_date", "gold_price").agg(
        F.count_if(F.col("_stream")).alias("_s"),
        F.count_if(~F.col("_stream")).alias("_b"),
    )
    per_day = per_price.groupBy("currency", "event_date").agg(
        F.sum("_s").alias("n_stream"),
        F.sum("_b").alias("n_batch"),
        F.sum(F.col("gold_price") * F.col("_s")).alias("_stream_sum"),
        F.sum(F.col("gold_price") * F.col("_b")).alias("_batch_sum"),
        F.count_if((F.col("_s") > 0) & (F.col("_b") > 0)).alias("n_same_price"),
    )
    both = per_day.where((F.col("n_stream") > 0) & (F.col("n_batch") > 0))
    return both.select(
        "currency",
        "event_date",
        "n_stream",
        "n_batch",
        (F.col("_stream_sum") / F.col("n_stream")).alias("stream_mean"),
        (F.col("_batch_sum") / F.col("n_batch")).alias("batch_mean"),
        "n_same_price",
    )


def currency_code_anomalies(silver: DataFrame) -> DataFrame:
    """Currency values (NULL included) that are not three upper-case ASCII letters."""
    per = silver.groupBy("currency").agg(F.count("*").alias("n_rows"))
    odd = per.where(F.col("currency").isNull() | ~F.col("currency").rlike(CURRENCY_CODE))
    cleaned = F.upper(strip_space("currency"))
    return odd.select(
        "currency", "n_rows", F.when(cleaned.rlike(CURRENCY_CODE), cleaned).alias("candidate")
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The decision is a seeded 64-bit hash of the row's values, so the same seed
    and input give the same sample whatever the partitioning or task order,
    also when a task is retried after an executor loss.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(unit < F.lit(fraction))
