"""Analytics over individual stream ticks, before silver collapses them.

Silver keeps one row per date, price and currency, so it has lost the quote
time. These views work on normalized ticks that still carry it (``quoted_at``:
the ``updatedAt`` text read as an ISO-8601 instant with ``Z`` or an offset).

Tick-level data grows with the feed, so no view here sorts a currency's ticks
in one task: aggregates are partial (``min``/``max`` of structs pick an open and
a close map-side), and the top-k is taken per hash bucket of prices first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.text import is_finite, iso_instant, utc_date, utc_hour
from bullion.operators.refine import valid_observation

# Least number of buckets per currency for the first stage of the top-k; any count is exact.
TOP_K_BUCKETS = 64


def with_quote_time(tick_obs: DataFrame) -> DataFrame:
    """Add ``quoted_at``, the quote instant of ``updated_at``; NULL when not ISO-8601 with a zone."""
    return tick_obs.withColumn("quoted_at", iso_instant("updated_at"))


def usable_ticks(tick_obs: DataFrame) -> DataFrame:
    """Ticks that pass silver's validation and have a currency and a finite price."""
    return tick_obs.where(valid_observation() & F.col("currency").isNotNull() & is_finite("gold_price"))


def timed_ticks(tick_obs: DataFrame) -> DataFrame:
    """Distinct ``(currency, quoted_at, price)`` of usable ticks with a quote instant."""
    usable = usable_ticks(tick_obs).where(F.col("quoted_at").isNotNull())
    return usable.select("currency", "quoted_at", F.col("gold_price").alias("price")).distinct()


def current_price(tick_obs: DataFrame, history_obs: DataFrame) -> DataFrame:
    """The latest valid observation per currency across both feeds.

    Candidates are ordered by date, then quote instant (history has none and
    a missing instant sorts lowest), then price, then source text; the
    greatest wins. ``max`` over that struct is a partial aggregate.
    """
    fields = ["currency", "event_date", "quoted_at", "gold_price", "source"]
    ticks = usable_ticks(tick_obs).select(*fields)
    history = usable_ticks(history_obs.withColumn("quoted_at", F.lit(None).cast("timestamp"))).select(*fields)
    best = (
        ticks.unionByName(history)
        .groupBy("currency")
        .agg(F.max(F.struct("event_date", "quoted_at", "gold_price", "source")).alias("_best"))
    )
    return best.select(
        "currency",
        F.col("_best.event_date").alias("event_date"),
        F.col("_best.quoted_at").alias("quoted_at"),
        F.col("_best.gold_price").alias("price"),
        F.col("_best.source").alias("source"),
    )


def daily_ohlc(timed: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per currency and UTC day of the quote."""
    per_day = timed.groupBy("currency", utc_date("quoted_at").alias("quote_day")).agg(
        F.min(F.struct("quoted_at", "price")).alias("_first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct("quoted_at", "price")).alias("_last"),
        F.count("*").alias("n_ticks"),
    )
    return per_day.select(
        "currency",
        "quote_day",
        F.col("_first.price").alias("open"),
        "high",
        "low",
        F.col("_last.price").alias("close"),
        "n_ticks",
    )


def quote_hour_profile(timed: DataFrame) -> DataFrame:
    """Ticks, quoted days and share of the currency's ticks per UTC hour of day."""
    per_hour = timed.groupBy("currency", utc_hour("quoted_at").cast("int").alias("hour")).agg(
        F.count("*").alias("n_ticks"),
        F.count_distinct(utc_date("quoted_at")).alias("n_days"),
    )
    # At most 24 rows per currency: the per-currency total is a small window.
    total = F.sum("n_ticks").over(Window.partitionBy("currency"))
    return per_hour.select("currency", "hour", "n_ticks", "n_days", (F.col("n_ticks") / total * 100).alias("share_pct"))


def top_k_per_group(
    df: DataFrame, group: str, order: list, k: int, buckets: int = TOP_K_BUCKETS, bucket_by: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1 to k.

    Ranking runs twice: within hash buckets of a group (``bucket_by`` column),
    keeping k rows per bucket, then over those survivors. The global top k of a
    group is always among its bucket winners, so the result is exact, and no
    window ever sorts more than one bucket or k times ``buckets`` rows.
    """
    bucket = F.pmod(F.hash(F.col(bucket_by or group)), F.lit(buckets))
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(in_bucket))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    overall = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= k)


def most_repeated_prices(tick_obs: DataFrame, k: int = 5, buckets: int | None = None) -> DataFrame:
    """The ``k`` prices per currency quoted by the most usable ticks.

    ``buckets`` defaults to the session's shuffle partition count (at least
    64), so a currency with a very large number of distinct prices is ranked
    in as many pieces as the cluster shuffles into.
    """
    if buckets is None:
        shuffle = int(tick_obs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(TOP_K_BUCKETS, shuffle)
    counts = (
        usable_ticks(tick_obs)
        .groupBy("currency", F.col("gold_price").alias("price"))
        .agg(F.count("*").alias("n_ticks"), F.count_distinct("event_date").alias("n_days"))
    )
    ranked = top_k_per_group(
        counts, "currency", [F.col("n_ticks").desc(), F.col("price").asc()], k, buckets=buckets, bucket_by="price"
    )
    return ranked.select("currency", F.col("rank").cast("int").alias("rank"), "price", "n_ticks", "n_days")


def collapsed_ticks(tick_obs: DataFrame) -> DataFrame:
    """Groups of two or more valid ticks equal in date, price and currency."""
    valid = tick_obs.where(valid_observation())
    groups = valid.groupBy("event_date", "gold_price", "currency").agg(F.count("*").alias("n_ticks"))
    return groups.where(F.col("n_ticks") >= 2)


def spike_alerts(ticks: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Ticks whose price moved more than ``threshold`` from the currency's previous tick.

    Ticks (``currency, quoted_at, price``, distinct) are ordered by quote time,
    then price. The predecessor is found within UTC-day buckets with ``lag``;
    the first tick of a day takes the last tick of the latest earlier day from
    a per-day summary, so no window holds more than one currency-day.
    """
    dated = ticks.withColumn("_day", utc_date("quoted_at"))
    in_day = Window.partitionBy("currency", "_day").orderBy("quoted_at", "price")
    with_prev = dated.withColumn("_prev", F.lag(F.struct("quoted_at", "price")).over(in_day))
    day_last = dated.groupBy("currency", "_day").agg(F.max(F.struct("quoted_at", "price")).alias("_last"))
    carried = day_last.select(
        "currency",
        "_day",
        F.lag("_last").over(Window.partitionBy("currency").orderBy("_day")).alias("_carried"),
    )
    joined = with_prev.join(carried, ["currency", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    paired = joined.select(
        "currency",
        "quoted_at",
        "price",
        prev["quoted_at"].alias("prev_quoted_at"),
        prev["price"].alias("prev_price"),
    )
    jump = F.col("price") / F.col("prev_price") - 1
    return paired.where(F.col("prev_price").isNotNull() & (F.abs(jump) > threshold)).select(
        "currency", "quoted_at", "price", "prev_quoted_at", "prev_price", (jump * 100).alias("jump_pct")
    )
