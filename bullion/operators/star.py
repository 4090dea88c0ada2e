"""The warehouse: staging view, date/time/currency dimensions and price facts.

Dimensions are distinct values of staging columns; their size is bounded by
calendar days, the 86,400 clock times of a day and the currency texts, not by
the number of observations. Each key is a pure function of the value it keys
(see :mod:`bullion.functions.stamps`), so the fact is a projection of staging:
no lookup join and no shuffle, however large staging grows. The join form
(:func:`attach_date_key` and friends) is kept for facts keyed against
dimension tables that already exist; there Catalyst broadcasts a dimension
whose stored size is below the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.stamps import clock_label, currency_key, currency_symbol, date_key, time_key
from bullion.functions.text import utc_hour, utc_minute, utc_second

STAGE_COLUMNS = ["event_date", "price_usd", "currency", "source", "ingestion_type", "ingestion_timestamp"]


def exchange_rate() -> Column:
    """The constant rate of every fact row: prices are never converted."""
    return F.lit(Decimal("1.0")).cast("decimal(2,1)")


#: The staging view over whatever table is named ``silver`` at the time.
STAGING_SQL = "SELECT event_date, gold_price AS price_usd, currency, source, ingestion_type, ingestion_timestamp FROM silver"


def stage_prices(silver: DataFrame) -> DataFrame:
    """Silver's observation columns with ``gold_price`` renamed ``price_usd``.

    Nothing is converted: the price stays in its own currency whatever the name.
    """
    return silver.select(
        "event_date",
        F.col("gold_price").alias("price_usd"),
        "currency",
        "source",
        "ingestion_type",
        "ingestion_timestamp",
    )


def distinct_members(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per observed date: ``date_id`` (yyyyMMdd), the date and its parts."""
    dates = distinct_members(stg, "event_date")
    return dates.select(
        date_key("event_date").alias("date_id"),
        F.col("event_date").alias("full_date"),
        F.dayofmonth("event_date").alias("day"),
        F.month("event_date").alias("month"),
        F.year("event_date").alias("year"),
    )


def dim_time(stg: DataFrame) -> DataFrame:
    """One row per UTC clock time of the ingestion stamps (``time_id`` = HHmmss)."""
    ts = F.col("ingestion_timestamp")
    clock = (
        stg.where(ts.isNotNull())
        .select(
            utc_hour(ts).alias("hour"),
            utc_minute(ts).alias("minute"),
            utc_second(ts).alias("second"),
        )
        .distinct()
    )
    return clock.select(
        (F.col("hour") * 10000 + F.col("minute") * 100 + F.col("second")).cast("int").alias("time_id"),
        F.col("hour").cast("int").alias("hour"),
        F.col("minute").cast("int").alias("minute"),
        F.col("second").cast("int").alias("second"),
        F.format_string("%02d:%02d:%02d", "hour", "minute", "second").alias("full_time"),
    )


def dim_currency(stg: DataFrame) -> DataFrame:
    """One row per currency text (compared exactly) with a hash key and symbol."""
    names = distinct_members(stg, "currency")
    return names.select(
        currency_key("currency").alias("currency_id"),
        F.col("currency").alias("currency_name"),
        currency_symbol("currency").alias("symbol"),
    )


def fact_price(stg: DataFrame) -> DataFrame:
    """One fact row per staging row: date, time and currency keys, price, rate 1.0.

    The keys are computed from the row's own values, which gives the key of
    the matching dimension row by construction; a NULL currency gives a NULL key.
    """
    return stg.select(
        F.when(F.col("event_date").isNotNull(), date_key("event_date")).alias("date_id"),
        F.when(F.col("ingestion_timestamp").isNotNull(), time_key("ingestion_timestamp")).alias("time_id"),
        currency_key("currency").alias("currency_id"),
        F.col("price_usd").alias("price"),
        exchange_rate().alias("exchangeRate"),
    )


def fact_price_flat(stg: DataFrame) -> DataFrame:
    """The flat fact shape: date key, price, and currency and lineage inline."""
    return stg.select(
        F.when(F.col("event_date").isNotNull(), date_key("event_date")).alias("date_id"),
        F.col("price_usd").alias("price"),
        "currency",
        "source",
        "ingestion_type",
        "ingestion_timestamp",
    )


def attach_date_key(stg: DataFrame, dates: DataFrame) -> DataFrame:
    """Left-join ``date_id`` from a date dimension on ``event_date = full_date``."""
    d = dates.select("date_id", "full_date")
    return stg.join(d, stg["event_date"] == d["full_date"], "left").drop("full_date")


def attach_time_key(stg: DataFrame, times: DataFrame) -> DataFrame:
    """Left-join ``time_id`` on the UTC hour, minute and second of the ingestion stamp."""
    t = times.select(
        "time_id",
        F.col("hour").alias("_h"),
        F.col("minute").alias("_m"),
        F.col("second").alias("_s"),
    )
    ts = F.col("ingestion_timestamp")
    keyed = stg.withColumns({"_kh": utc_hour(ts), "_km": utc_minute(ts), "_ks": utc_second(ts)})
    cond = (keyed["_kh"] == t["_h"]) & (keyed["_km"] == t["_m"]) & (keyed["_ks"] == t["_s"])
    return keyed.join(t, cond, "left").drop("_kh", "_km", "_ks", "_h", "_m", "_s")


def attach_currency_key(stg: DataFrame, currencies: DataFrame) -> DataFrame:
    """Left-join ``currency_id`` on ``currency = currency_name``; NULL never matches."""
    c = currencies.select("currency_id", "currency_name")
    return stg.join(c, stg["currency"] == c["currency_name"], "left").drop("currency_name")


def fact_price_by_lookup(
    stg: DataFrame, dates: DataFrame, times: DataFrame, currencies: DataFrame
) -> DataFrame:
    """The fact keyed by lookups against existing dimension tables.

    Each dimension must hold one row per key it is joined on (one row per
    clock time, per date and per currency text), so no staging row fans out.
    """
    keyed = attach_currency_key(attach_time_key(attach_date_key(stg, dates), times), currencies)
    return keyed.select(
        "date_id",
        "time_id",
        "currency_id",
        F.col("price_usd").alias("price"),
        exchange_rate().alias("exchangeRate"),
    )


def star_prices(stg: DataFrame) -> DataFrame:
    """The fact with its date, time and currency attributes, one row per fact row.

    Attributes are derived from the staging row the fact row came from, which
    is what a join on the fact's keys returns, except that a currency key shared
    by two names still resolves to the row's own currency.
    """
    d = F.col("event_date")
    named = F.col("currency")
    return stg.select(
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.when(F.col("ingestion_timestamp").isNotNull(), clock_label("ingestion_timestamp")).alias("full_time"),
        named.alias("currency_name"),
        F.when(named.isNotNull(), currency_symbol(named)).alias("symbol"),
        F.col("price_usd").alias("price"),
        exchange_rate().alias("exchangeRate"),
    )


def dollar_rates(day_prices: DataFrame, base: str = "price_usd") -> DataFrame:
    """``currency, rate_date, rate``: units of each currency per dollar, on days with a gold price in both."""
    dollars = day_prices.where(F.col("column") == base).select("Date", F.col("day_price").alias("dollars"))
    others = day_prices.where(F.col("column").rlike(r"^price_[a-z]{3}\z") & (F.col("column") != base)).join(dollars, "Date")
    return others.select(F.upper(F.substring("column", 7, 3)).alias("currency"), F.col("Date").alias("rate_date"), (F.col("day_price") / F.col("dollars")).alias("rate"))


def fact_in_dollars(stg: DataFrame, rates: DataFrame) -> DataFrame:
    """The fact with its date and currency, and each price in dollars by the latest rate on or before its date.

    Dollars have the rate 1 and no rate date; currencies without a rate have neither a rate nor a price in dollars.
    The latest rate is looked up once for each currency and date, not for each price.
    """
    known = rates.select("currency", F.col("rate_date").alias("event_date"), F.struct("rate_date", "rate").alias("rate"))
    asked = stg.where("currency <> 'USD'").select("currency", "event_date").distinct().withColumn("asked", F.lit(True))
    line = asked.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("currency").orderBy("event_date", F.col("asked").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    latest = line.withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)).where("asked").drop("asked")
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("rate.rate"))
    return stg.join(latest, ["currency", "event_date"], "left").select(
        date_key("event_date").alias("date_id"),
        time_key("ingestion_timestamp").alias("time_id"),
        currency_key("currency").alias("currency_id"),
        F.col("event_date").alias("full_date"),
        F.col("currency").alias("currency_name"),
        F.col("price_usd").alias("price"),
        rate.alias("exchangeRate"),
        F.col("rate.rate_date").alias("rate_date"),
        (F.col("price_usd") / rate).alias("price_usd"),
    )


def read_star(fact: DataFrame, dates: DataFrame, times: DataFrame, currencies: DataFrame) -> DataFrame:
    """Stored fact rows with ``full_date, full_time, currency_name, price``.

    Of several currencies with one key, the least name is shown.
    """
    names = currencies.groupBy("currency_id").agg(F.min("currency_name").alias("currency_name"))
    dates, times = dates.select("date_id", "full_date").distinct(), times.select("time_id", "full_time").distinct()
    found = fact.join(dates, "date_id", "left").join(times, "time_id", "left").join(names, "currency_id", "left")
    return found.select("full_date", "full_time", "currency_name", "price")


def currency_key_collisions(currencies: DataFrame) -> DataFrame:
    """Currency keys held by two or more distinct names, with the names sorted."""
    grouped = currencies.groupBy("currency_id").agg(
        F.count_distinct("currency_name").alias("n_names"),
        F.array_sort(F.collect_set("currency_name")).alias("names"),
    )
    return grouped.where(F.col("n_names") >= 2)


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each frame is a global aggregate; they are stacked as (name, value) pairs
    and folded back with one more global aggregate, so no join is needed.
    """
    names: list[str] = []
    stacked = None
    for frame in frames:
        for col in frame.columns:
            names.append(col)
            part = frame.select(F.lit(col).alias("metric"), F.col(col).cast("bigint").alias("value"))
            stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy().agg(
        *[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names]
    )


def star_integrity_report(
    stg: DataFrame, dates: DataFrame, times: DataFrame, currencies: DataFrame, fact: DataFrame
) -> DataFrame:
    """One row checking row parity, missing fact keys and duplicate dimension keys."""

    def dup_keys(dim: DataFrame, key: str) -> DataFrame:
        per_key = dim.groupBy(key).count().where(F.col("count") > 1)
        return per_key.agg(F.count("*").alias(f"dup_{key}s"))

    report = combine_single_rows(
        stg.agg(F.count("*").alias("n_stage")),
        fact.agg(
            F.count("*").alias("n_fact"),
            F.count_if(F.col("date_id").isNull()).alias("n_null_date_id"),
            F.count_if(F.col("time_id").isNull()).alias("n_null_time_id"),
            F.count_if(F.col("currency_id").isNull()).alias("n_null_currency_id"),
        ),
        dates.agg(F.count("*").alias("n_dim_date")),
        times.agg(F.count("*").alias("n_dim_time")),
        currencies.agg(F.count("*").alias("n_dim_currency")),
        dup_keys(dates, "date_id"),
        dup_keys(times, "time_id"),
        dup_keys(currencies, "currency_id"),
    )
    ok = (
        (F.col("n_stage") == F.col("n_fact"))
        & (F.col("n_null_date_id") == 0)
        & (F.col("n_null_time_id") == 0)
        & (F.col("dup_date_ids") == 0)
        & (F.col("dup_time_ids") == 0)
        & (F.col("dup_currency_ids") == 0)
    )
    return report.select(
        "n_stage",
        "n_fact",
        "n_null_date_id",
        "n_null_time_id",
        "n_null_currency_id",
        "n_dim_date",
        "n_dim_time",
        "n_dim_currency",
        "dup_date_ids",
        "dup_time_ids",
        "dup_currency_ids",
        ok.alias("ok"),
    )
