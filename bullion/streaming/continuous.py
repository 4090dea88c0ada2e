"""Streams that keep silver, the dimensions, the fact and live views current.

All of them read the quote topic and work on exactly the rows the batch jobs
define, so a stream drained to the end agrees with the batch result, whatever
the micro-batch boundaries, arrival order or restarts:

* append-only outputs (silver, dimensions, facts, tick files) use Spark's file
  sink, whose commit log makes every micro-batch exactly-once;
* cross-batch deduplication uses checkpointed streaming state;
* upserted views (daily statistics, weekly rollup, latest price, hourly OHLC, lateness)
  are aggregates whose state is one row per key; each micro-batch writes the rows it changed
  to a keyed table, and commits them together with its number, so it counts once.

No stream sets a watermark: a quote that arrives weeks late still updates its
day, as the views require. The deduplication state therefore grows with the
number of distinct quotes; on a cluster it belongs in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.functions.quotes import quote_currency, quote_price, quote_time_text
from bullion.functions.stamps import currency_key, currency_symbol, date_key, time_key
from bullion.functions.text import is_finite, iso_instant
from bullion.operators import refine
from bullion.operators.star import exchange_rate
from bullion.sources.store import TableStore
from bullion.sources.topic import RECORD_KEY, classify_records
from bullion.streaming.sources import drain

OBSERVATION_KEY = ["event_date", "gold_price", "currency"]
TICK_KEY = ["currency", "quoted_at", "price"]


def decoded_records(records: DataFrame) -> DataFrame:
    """Decodable records with their quote fields, plus ``quoted_at`` (copies not yet merged)."""
    checked = classify_records(records.select(*RECORD_KEY, "msg_ts", "value"))
    quotes = checked.where("is_quote")
    return quotes.select(
        *RECORD_KEY,
        "msg_ts",
        quote_price(F.col("_quote")).alias("price"),
        quote_currency(F.col("_quote")).alias("currency"),
        quote_time_text(F.col("_quote")).alias("updated_at"),
    ).withColumn("quoted_at", iso_instant("updated_at"))


def silver_stream(records: DataFrame) -> DataFrame:
    """Valid stream observations, one row per ``(event_date, gold_price, currency)`` ever seen.

    ``ingestion_timestamp`` is the start of the micro-batch that first saw the row.
    """
    obs = refine.normalize_ticks(decoded_records(records), run_ts=None)
    valid = refine.filter_valid(obs)
    return refine.add_calendar(valid.dropDuplicates(OBSERVATION_KEY)).select(*refine.SILVER_COLUMNS)


def timed_tick_stream(records: DataFrame) -> DataFrame:
    """Valid, finite, timed ticks with their record key (copies and resends not merged)."""
    decoded = decoded_records(records)
    obs = refine.normalize_ticks(decoded, run_ts=None, keep=(*RECORD_KEY, "msg_ts", "quoted_at"))
    usable = obs.where(
        refine.valid_observation()
        & F.col("currency").isNotNull()
        & is_finite("gold_price")
        & F.col("quoted_at").isNotNull()
    )
    return usable.select(*RECORD_KEY, "msg_ts", "currency", "quoted_at", F.col("gold_price").alias("price"))


def append_silver(records: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Append new distinct stream observations to silver, partitioned by year."""
    writer = silver_stream(records).writeStream.format("parquet").partitionBy("year").option("path", silver_path)
    drain(writer.outputMode("append"), checkpoint)


def quarantine_stream(records: DataFrame, quarantine_path: str, checkpoint: str) -> None:
    """Append records that are not one JSON object to the quarantine, each once."""
    distinct = records.select(*RECORD_KEY, "msg_ts", "value").dropDuplicates(RECORD_KEY)
    bad = classify_records(distinct).where(~F.col("is_quote")).select(
        *RECORD_KEY,
        "msg_ts",
        F.when(F.length("value") == 0, F.lit("empty")).otherwise(F.lit("unparsable")).alias("reason"),
        F.col("payload").alias("value_text"),
    )
    writer = bad.writeStream.format("json").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    drain(writer.option("path", quarantine_path).outputMode("append"), checkpoint)


def upsert_each_batch(view: DataFrame, store: TableStore, table: str, key: list[str], checkpoint: str) -> None:
    """Run an aggregate and put the rows that each micro-batch changed into the keyed ``table``."""
    writer = view.writeStream.outputMode("update").foreachBatch(lambda batch, number: store.upsert(table, batch, key, number))
    drain(writer, checkpoint)


def daily_stats_view(records: DataFrame) -> DataFrame:
    """Per currency and day: count, mean, low and high of the silver stream's finite prices."""
    rows = silver_stream(records).where(F.col("currency").isNotNull() & is_finite("gold_price"))
    return rows.groupBy("currency", "event_date").agg(
        F.count("*").alias("n_obs"),
        F.avg("gold_price").alias("avg_price"),
        F.min("gold_price").alias("min_price"),
        F.max("gold_price").alias("max_price"),
    )


def weekly_rollup_view(records: DataFrame) -> DataFrame:
    """Per currency and week (from Monday): mean price of its first and of its last observed day, and of all its rows.

    The state of a week is a sum and a count for each of its seven days, so a late quote counts on its own day.
    """
    rows = silver_stream(records).where(F.col("currency").isNotNull() & is_finite("gold_price"))
    rows = rows.withColumns({"week_start": F.to_date(F.date_trunc("week", "event_date")), "weekday": F.weekday("event_date")})
    days = range(7)
    sums = [F.sum(F.when(F.col("weekday") == day, F.col("gold_price"))).alias(f"sum_{day}") for day in days]
    counts = [F.count_if(F.col("weekday") == day).alias(f"count_{day}") for day in days]
    weeks = rows.groupBy("currency", "week_start").agg(F.avg("gold_price").alias("avg_price"), *sums, *counts)
    means = [F.try_divide(f"sum_{day}", f"count_{day}") for day in days]
    return weeks.select("currency", "week_start", F.coalesce(*means).alias("open"), F.coalesce(*reversed(means)).alias("close"), "avg_price")


def latest_price_view(records: DataFrame) -> DataFrame:
    """Per currency: the greatest timed tick by quote time, then price, and its first record.

    One ``max`` over a struct: later quote time wins, then higher price; among
    records carrying that tick the least ``(msg_partition, msg_offset)`` wins.
    """
    ticks = timed_tick_stream(records)
    best = ticks.groupBy("currency").agg(
        F.max(
            F.struct(
                "quoted_at",
                "price",
                (-F.col("msg_partition")).alias("neg_partition"),
                (-F.col("msg_offset")).alias("neg_offset"),
            )
        ).alias("_best")
    )
    return best.select(
        "currency",
        F.col("_best.quoted_at").alias("quoted_at"),
        F.col("_best.price").alias("price"),
        (-F.col("_best.neg_partition")).cast("int").alias("msg_partition"),
        (-F.col("_best.neg_offset")).alias("msg_offset"),
    )


def hourly_ohlc_view(records: DataFrame) -> DataFrame:
    """Open, high, low, close and distinct ticks per currency and UTC hour of quote time."""
    ticks = timed_tick_stream(records).select(*TICK_KEY).dropDuplicates(TICK_KEY)
    per = ticks.groupBy("currency", F.window("quoted_at", "1 hour").alias("w")).agg(
        F.min(F.struct("quoted_at", "price")).alias("_first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct("quoted_at", "price")).alias("_last"),
        F.count("*").alias("n_ticks"),
    )
    return per.select(
        "currency",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("_first.price").alias("open"),
        "high",
        "low",
        F.col("_last.price").alias("close"),
        "n_ticks",
    )


def lateness_view(records: DataFrame, max_delay: int = 3600) -> DataFrame:
    """Per arrival hour: distinct records, bad ones, timed ones, late ones and the worst delay."""
    distinct = records.select(*RECORD_KEY, "msg_ts", "value").dropDuplicates(RECORD_KEY)
    checked = classify_records(distinct)
    quoted_at = F.when(F.col("is_quote"), iso_instant(F.col("_quote.updatedAt")))
    delay = F.unix_micros("msg_ts") - F.unix_micros(quoted_at)
    rows = checked.select(
        F.timestamp_seconds(F.floor(F.unix_seconds("msg_ts") / 3600) * 3600).alias("arrival_hour"),
        F.col("is_quote"),
        quoted_at.alias("quoted_at"),
        delay.alias("delay_us"),
    )
    return rows.groupBy("arrival_hour").agg(
        F.count("*").alias("n_records"),
        F.count_if(~F.col("is_quote")).alias("n_bad"),
        F.count_if(F.col("quoted_at").isNotNull()).alias("n_timed"),
        F.count_if(F.col("delay_us") > F.lit(max_delay * 1_000_000)).alias("n_late"),
        F.max((F.col("delay_us") / 1_000_000).cast("bigint")).alias("max_delay_seconds"),
    )


def currency_dimension_stream(records: DataFrame) -> DataFrame:
    """New currencies of the silver stream, each emitted once, as dimension rows."""
    names = refine.filter_valid(refine.normalize_ticks(decoded_records(records), run_ts=None))
    first_seen = names.where(F.col("currency").isNotNull()).select("currency").dropDuplicates(["currency"])
    return first_seen.select(
        currency_key("currency").alias("currency_id"),
        F.col("currency").alias("currency_name"),
        currency_symbol("currency").alias("symbol"),
    )


def date_dimension_stream(records: DataFrame) -> DataFrame:
    """New dates of the silver stream, each emitted once, as dimension rows."""
    obs = refine.filter_valid(refine.normalize_ticks(decoded_records(records), run_ts=None))
    first_seen = obs.select("event_date").dropDuplicates(["event_date"])
    return first_seen.select(
        date_key("event_date").alias("date_id"),
        F.col("event_date").alias("full_date"),
        F.dayofmonth("event_date").alias("day"),
        F.month("event_date").alias("month"),
        F.year("event_date").alias("year"),
    )


def fact_stream(records: DataFrame) -> DataFrame:
    """One fact row per new silver stream row, keyed by the dimension key functions."""
    silver = silver_stream(records)
    return silver.select(
        date_key("event_date").alias("date_id"),
        time_key("ingestion_timestamp").alias("time_id"),
        currency_key("currency").alias("currency_id"),
        F.col("gold_price").alias("price"),
        exchange_rate().alias("exchangeRate"),
    )


def append_rows(stream: DataFrame, path: str, checkpoint: str, format: str = "parquet") -> None:
    """Append a stream's rows to a folder with the exactly-once file sink."""
    drain(stream.writeStream.format(format).option("path", path).outputMode("append"), checkpoint)
