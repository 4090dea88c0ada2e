"""From raw quotes and history rows to the silver table.

Both feeds become *observations* with one schema::

    event_date DATE, gold_price DOUBLE, currency STRING, source STRING,
    ingestion_type STRING, ingestion_timestamp TIMESTAMP

Each branch is validated (a positive price and a date) and deduplicated on
its own, then the branches are appended, keeping a price that both feeds carry
twice (once per source). The ingestion stamp is one value per run, so ticks
equal in date, price and currency collapse to one row whatever their quote time.

At scale this is one lazy plan per branch: scan, project, filter, then a hash
aggregate for the deduplication. Spark merges copies map-side before the
shuffle, so a hot key (a weekend price repeated thousands of times) costs one
row per task in the exchange, not one per copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.functions.stamps import run_timestamp
from bullion.functions.text import leading_date, strict_double

OBSERVATION_COLUMNS = [
    "event_date",
    "gold_price",
    "currency",
    "source",
    "ingestion_type",
    "ingestion_timestamp",
]
SILVER_COLUMNS = OBSERVATION_COLUMNS + ["year", "month", "quarter"]

STREAM_SOURCE = "gold_api"
STREAM_TYPE = "stream"
HISTORY_SOURCE = "historical_csv"
HISTORY_TYPE = "batch"


def normalize_ticks(
    ticks: DataFrame, run_ts: datetime | str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Stream ticks (``price``, ``currency``, ``updated_at``) to observations.

    The date is read from the start of the quote time text, without applying
    its offset; currency is kept as sent. Nothing is filtered. ``keep`` names
    input columns carried in front of the observation columns.
    """
    return ticks.select(
        *keep,
        leading_date("updated_at").alias("event_date"),
        F.col("price").cast("double").alias("gold_price"),
        F.col("currency"),
        F.lit(STREAM_SOURCE).alias("source"),
        F.lit(STREAM_TYPE).alias("ingestion_type"),
        run_timestamp(run_ts).alias("ingestion_timestamp"),
    )


def normalize_history(
    rows: DataFrame,
    currency: str = "USD",
    run_ts: datetime | str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Prepared history rows (all text) to observations in one fixed currency.

    Dates and prices are parsed strictly; lineage tags are kept as written,
    NULL and padding included. Nothing is filtered. ``keep`` names input
    columns carried in front of the observation columns.
    """
    return rows.select(
        *keep,
        leading_date("event_date").alias("event_date"),
        strict_double("gold_price").alias("gold_price"),
        F.lit(currency).cast("string").alias("currency"),
        F.col("source").cast("string").alias("source"),
        F.col("ingestion_type").cast("string").alias("ingestion_type"),
        run_timestamp(run_ts).alias("ingestion_timestamp"),
    )


def valid_observation() -> Column:
    """A price above zero (NaN and +Infinity pass) and a known date."""
    return (F.col("gold_price") > 0) & F.col("event_date").isNotNull()


def filter_valid(observations: DataFrame) -> DataFrame:
    """Keep observations with a price above zero and a non-NULL date."""
    return observations.where(valid_observation())


def deduplicate(df: DataFrame) -> DataFrame:
    """Rows equal on every column collapse to one; NULLs and NaNs compare equal."""
    return df.dropDuplicates()


def merge_feeds(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Append two observation sets by column name, keeping duplicates."""
    return stream.unionByName(batch)


def add_calendar(df: DataFrame) -> DataFrame:
    """Append ``year``, ``month`` and ``quarter`` of ``event_date``."""
    return df.withColumns(
        {
            "year": F.year("event_date"),
            "month": F.month("event_date"),
            "quarter": F.quarter("event_date"),
        }
    )


def refine_branch(observations: DataFrame) -> DataFrame:
    """Validate and deduplicate one feed."""
    return deduplicate(filter_valid(observations.select(*OBSERVATION_COLUMNS)))


def build_silver(stream_obs: DataFrame, batch_obs: DataFrame) -> DataFrame:
    """Silver rows from the observations of both feeds.

    Each branch is validated and deduplicated on its own, the branches are
    appended, and the calendar columns are added.
    """
    merged = merge_feeds(refine_branch(stream_obs), refine_branch(batch_obs))
    return add_calendar(merged).select(*SILVER_COLUMNS)


def new_to_silver(stream_rows: DataFrame, silver: DataFrame) -> DataFrame:
    """The stream's silver rows whose date, price and currency no stored stream row has.

    NULL and NaN match themselves. The join is on ``year`` too, silver's partition
    column, so Spark reads only the years of the new rows.
    """
    key = ["event_date", "gold_price", "currency"]
    stored = silver.where(F.col("source") == STREAM_SOURCE).select("year", *key)
    same = [stream_rows[c].eqNullSafe(stored[c]) for c in key] + [stream_rows["year"] == stored["year"]]
    return stream_rows.join(stored, same, "left_anti").select(*SILVER_COLUMNS)


def reject_reason() -> Column:
    """Why validation drops an observation, the first rule that applies; NULL if kept."""
    price = F.col("gold_price")
    return (
        F.when(price.isNull(), F.lit("null_price"))
        .when(price <= 0, F.lit("non_positive_price"))
        .when(F.col("event_date").isNull(), F.lit("null_date"))
    )


def observation_rejects(observations: DataFrame) -> DataFrame:
    """Observations that validation drops, each with the reason.

    The input carries ``origin`` (a unique source reference) and ``branch``
    besides the observation columns; each origin is reported once.
    """
    tagged = observations.select(
        "origin",
        "branch",
        reject_reason().alias("reason"),
        "event_date",
        "gold_price",
        "currency",
    )
    return tagged.where(F.col("reason").isNotNull()).dropDuplicates(["origin"])
