"""Dashboard views over the star schema, per currency.

Every view starts from *observations*: star rows with a currency and a finite
price (NaN and infinities are left out, prices are never combined across
currencies). Most views first reduce observations to one row per currency and
day with a partially aggregated ``groupBy``; the exchange then carries one
row per currency-day and task, whatever the number of quotes. Windows (lag,
running peaks, trailing means) run over that daily table only: its size is
bounded by calendar days, so a currency holding a third of all quotes still
gives a window partition of a few thousand rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.stamps import currency_symbol
from bullion.functions.text import is_finite, is_weekday, weekday_name


def observations(star: DataFrame) -> DataFrame:
    """``currency, full_date, price`` of star rows with a currency and a finite price."""
    return star.where(F.col("currency_name").isNotNull() & is_finite("price")).select(
        F.col("currency_name").alias("currency"), "full_date", "price"
    )


def daily_stats(obs: DataFrame) -> DataFrame:
    """Mean, least, greatest price, count and sum per currency and day.

    The sum lets coarser views (a currency's overall or yearly mean) be
    folded from this table instead of scanning the observations again.
    """
    return obs.groupBy("currency", "full_date").agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("*").alias("n_obs"),
        F.sum("price").alias("sum_price"),
    )


def _by_currency_date() -> Window:
    return Window.partitionBy("currency").orderBy("full_date")


def _day_number(d: str | Column = "full_date") -> Column:
    return F.unix_date(F.col(d) if isinstance(d, str) else d)


def price_trend(obs: DataFrame, start_date: date | str | None = None, end_date: date | str | None = None) -> DataFrame:
    """Daily mean, low, high and count per currency over an inclusive date range."""
    ranged = obs
    if start_date is not None:
        ranged = ranged.where(F.col("full_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        ranged = ranged.where(F.col("full_date") <= F.lit(end_date).cast("date"))
    return daily_stats(ranged).select("currency", "full_date", "avg_price", "min_price", "max_price", "n_obs")


def daily_movement(obs: DataFrame) -> DataFrame:
    """Change of the daily mean from the previous observed day, absolute and in percent."""
    return movement_of(daily_stats(obs)).select(
        "currency", "full_date", "avg_price", "prev_date", "prev_avg_price", "change", "pct_change"
    )


def movement_of(daily: DataFrame) -> DataFrame:
    """Add the previous observed day's mean and the change to a daily table (other columns kept)."""
    w = _by_currency_date()
    moved = daily.withColumns(
        {
            "prev_date": F.lag("full_date").over(w),
            "prev_avg_price": F.lag("avg_price").over(w),
        }
    )
    change = F.col("avg_price") - F.col("prev_avg_price")
    return moved.withColumns(
        {"change": change, "pct_change": change / F.col("prev_avg_price") * 100}
    )


def monthly_average(obs: DataFrame) -> DataFrame:
    """Mean price and count per currency and calendar month."""
    return (
        obs.groupBy("currency", F.year("full_date").alias("year"), F.month("full_date").alias("month"))
        .agg(F.avg("price").alias("avg_price"), F.count("*").alias("n_obs"))
    )


def quarterly_analysis(obs: DataFrame) -> DataFrame:
    """Mean, low, high and count per currency and calendar quarter."""
    return obs.groupBy(
        "currency", F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter")
    ).agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("*").alias("n_obs"),
    )


def currency_analysis(obs: DataFrame) -> DataFrame:
    """Per currency: symbol, count and share of observations, price level, date span."""
    per = obs.groupBy("currency").agg(
        F.count("*").alias("n_obs"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )
    # One row per currency: the share needs the grand total over that small result.
    total = F.sum("n_obs").over(Window.partitionBy())
    return per.select(
        "currency",
        currency_symbol("currency").alias("symbol"),
        "n_obs",
        (F.col("n_obs") / total * 100).alias("share_pct"),
        "avg_price",
        "min_price",
        "max_price",
        "first_date",
        "last_date",
    )


def kpi_summary(obs: DataFrame) -> DataFrame:
    """Latest daily mean and its change, all-time high and low with dates, mean, days.

    Everything is folded from one daily table with its movement columns: the
    per-currency aggregate reuses the window's partitioning by currency, so
    the view costs one pass over the observations and no extra shuffle.
    """
    moves = movement_of(daily_stats(obs))
    day = _day_number()
    per = moves.groupBy("currency").agg(
        F.max("full_date").alias("latest_date"),
        F.max_by(F.struct("avg_price", "change", "pct_change"), "full_date").alias("_latest"),
        F.max("max_price").alias("all_time_high"),
        F.max_by("full_date", F.struct(F.col("max_price"), (-day).alias("neg_day"))).alias("high_date"),
        F.min("min_price").alias("all_time_low"),
        F.min_by("full_date", F.struct(F.col("min_price"), day.alias("day"))).alias("low_date"),
        (F.sum("sum_price") / F.sum("n_obs")).alias("avg_price"),
        F.count("*").alias("days_covered"),
    )
    return per.select(
        "currency",
        "latest_date",
        F.col("_latest.avg_price").alias("latest_avg_price"),
        F.col("_latest.change").alias("latest_change"),
        F.col("_latest.pct_change").alias("latest_pct_change"),
        "all_time_high",
        "high_date",
        "all_time_low",
        "low_date",
        "avg_price",
        "days_covered",
    )


def yearly_summary(obs: DataFrame) -> DataFrame:
    """Per currency and year: statistics and the return from first to last observed day."""
    daily = daily_stats(obs).withColumn("year", F.year("full_date"))
    per = daily.groupBy("currency", "year").agg(
        F.sum("n_obs").alias("n_obs"),
        (F.sum("sum_price") / F.sum("n_obs")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.min_by("avg_price", "full_date").alias("open_avg"),
        F.max_by("avg_price", "full_date").alias("close_avg"),
    )
    ret = F.when(F.col("first_date") == F.col("last_date"), F.lit(0.0)).otherwise(
        (F.col("close_avg") - F.col("open_avg")) / F.col("open_avg") * 100
    )
    return per.select(
        "currency",
        "year",
        "n_obs",
        "avg_price",
        "min_price",
        "max_price",
        "first_date",
        "last_date",
        "open_avg",
        "close_avg",
        ret.alias("return_pct"),
    )


def rolling_mean_30d(obs: DataFrame, days: int = 30) -> DataFrame:
    """Trailing mean of daily means over ``days`` calendar days, the day included."""
    daily = daily_stats(obs).select("currency", "full_date", "avg_price")
    w = Window.partitionBy("currency").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return daily.select(
        "currency",
        "full_date",
        "avg_price",
        F.avg("avg_price").over(w).alias("rolling_avg"),
        F.count("*").over(w).alias("n_days"),
    )


def monthly_ohlc(obs: DataFrame) -> DataFrame:
    """Monthly open and close (daily means on the first and last day), high, low, days."""
    daily = daily_stats(obs).withColumns({"year": F.year("full_date"), "month": F.month("full_date")})
    return daily.groupBy("currency", "year", "month").agg(
        F.min("full_date").alias("open_date"),
        F.max("full_date").alias("close_date"),
        F.min_by("avg_price", "full_date").alias("open"),
        F.max("max_price").alias("high"),
        F.min("min_price").alias("low"),
        F.max_by("avg_price", "full_date").alias("close"),
        F.count("*").alias("n_days"),
    ).select("currency", "year", "month", "open_date", "close_date", "open", "high", "low", "close", "n_days")


def weekly_ohlc(obs: DataFrame) -> DataFrame:
    """Weekly open and close (daily means on the first and last observed day), high,
    low, observed days and observations per currency; weeks start on Monday."""
    daily = daily_stats(obs).withColumn("week_start", F.date_trunc("week", "full_date").cast("date"))
    return daily.groupBy("currency", "week_start").agg(
        F.min("full_date").alias("open_date"),
        F.max("full_date").alias("close_date"),
        F.min_by("avg_price", "full_date").alias("open"),
        F.max("max_price").alias("high"),
        F.min("min_price").alias("low"),
        F.max_by("avg_price", "full_date").alias("close"),
        F.count("*").alias("n_days"),
        F.sum("n_obs").alias("n_obs"),
    )


def volatility_30d(obs: DataFrame, days: int = 30) -> DataFrame:
    """Trailing sample deviation of daily log returns over ``days`` calendar days."""
    daily = daily_stats(obs).select("currency", "full_date", "avg_price")
    prev = F.lag("avg_price").over(_by_currency_date())
    returns = daily.withColumn("log_return", F.ln(F.col("avg_price") / prev)).where(
        F.col("log_return").isNotNull()
    )
    w = Window.partitionBy("currency").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    n = F.count("*").over(w)
    return returns.select(
        "currency",
        "full_date",
        "log_return",
        F.when(n >= 2, F.stddev_samp("log_return").over(w)).alias("volatility"),
        n.alias("n_returns"),
    )


def new_high_days(obs: DataFrame) -> DataFrame:
    """Days whose daily high beats every earlier daily high of the currency."""
    daily = daily_stats(obs).select("currency", "full_date", F.col("max_price").alias("day_high"))
    earlier = _by_currency_date().rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(F.col("day_high"), (-_day_number()).alias("neg_day"))).over(earlier)
    marked = daily.withColumn("_best", best)
    prev_high = F.col("_best.day_high")
    return marked.where(F.col("day_high") > prev_high).select(
        "currency",
        "full_date",
        "day_high",
        prev_high.alias("prev_high"),
        F.date_from_unix_date(-F.col("_best.neg_day")).alias("prev_high_date"),
        ((F.col("day_high") - prev_high) / prev_high * 100).alias("gain_pct"),
    )


def drawdown(obs: DataFrame) -> DataFrame:
    """Distance of each daily mean below the running peak, and the worst so far."""
    daily = daily_stats(obs).select("currency", "full_date", "avg_price")
    upto = _by_currency_date().rowsBetween(Window.unboundedPreceding, 0)
    peaked = daily.withColumn("_peak", F.max(F.struct(F.col("avg_price"), (-_day_number()).alias("neg_day"))).over(upto))
    dd = (F.col("avg_price") - F.col("_peak.avg_price")) / F.col("_peak.avg_price") * 100
    with_dd = peaked.select(
        "currency",
        "full_date",
        "avg_price",
        F.col("_peak.avg_price").alias("peak"),
        F.date_from_unix_date(-F.col("_peak.neg_day")).alias("peak_date"),
        dd.alias("drawdown_pct"),
    )
    return with_dd.withColumn("max_drawdown_pct", F.min("drawdown_pct").over(upto))


def implied_fx_rates(obs: DataFrame, base: str = "USD") -> DataFrame:
    """Units of each currency per unit of ``base`` from same-day daily means."""
    daily = daily_stats(obs).select("currency", "full_date", "avg_price")
    base_daily = daily.where(F.col("currency") == base).select(
        "full_date", F.col("avg_price").alias("base_avg")
    )
    quotes = daily.where(F.col("currency") != base).withColumnRenamed("avg_price", "quote_avg")
    return quotes.join(base_daily, "full_date").select(
        "currency",
        "full_date",
        "quote_avg",
        "base_avg",
        (F.col("quote_avg") / F.col("base_avg")).alias("rate"),
    )


def weekday_profile(movement: DataFrame) -> DataFrame:
    """Mean percent change and share of up days per currency and weekday."""
    moved = movement.where(F.col("pct_change").isNotNull())
    return moved.groupBy("currency", weekday_name("full_date").alias("weekday")).agg(
        F.count("*").alias("n_days"),
        F.avg("pct_change").alias("avg_pct_change"),
        F.avg(F.when(F.col("pct_change") > 0, 1.0).otherwise(0.0)).alias("up_share"),
    )


def gap_filled_daily_prices(obs: DataFrame) -> DataFrame:
    """Every calendar day from a currency's first to last observation, unobserved
    days carrying the latest earlier daily mean.

    Each observed day expands itself over the unobserved days up to the next
    observed one, so the fill needs one ``lead`` over the daily table and no join.
    """
    daily = daily_stats(obs).select("currency", "full_date", "avg_price")
    nxt = F.lead("full_date").over(_by_currency_date())
    spans = daily.withColumn(
        "_until", F.coalesce(F.date_sub(nxt, 1), F.col("full_date"))
    )
    filled = spans.select(
        "currency",
        F.explode(F.sequence(F.col("full_date"), F.col("_until"))).alias("day"),
        F.col("avg_price").alias("price"),
        F.col("full_date").alias("source_date"),
    )
    return filled.select(
        "currency",
        F.col("day").alias("full_date"),
        "price",
        (F.col("day") != F.col("source_date")).alias("filled"),
        "source_date",
    )


def coverage_by_year(obs: DataFrame) -> DataFrame:
    """Share of weekdays between a currency's first and last date of a year that it observed."""
    days = obs.select("currency", "full_date").distinct().withColumn("year", F.year("full_date"))
    per = days.groupBy("currency", "year").agg(
        F.count("*").alias("n_days"),
        F.count_if(is_weekday("full_date")).alias("n_weekdays"),
        F.min("full_date").alias("_first"),
        F.max("full_date").alias("_last"),
    )
    span = F.sequence(F.col("_first"), F.col("_last"))
    weekdays_in_span = F.size(F.filter(span, lambda d: F.dayofweek(d).between(2, 6))).cast("bigint")
    with_span = per.withColumn("weekdays_in_span", weekdays_in_span)
    pct = F.when(
        F.col("weekdays_in_span") > 0, F.col("n_weekdays") / F.col("weekdays_in_span") * 100
    )
    return with_span.select(
        "currency", "year", "n_days", "n_weekdays", "weekdays_in_span", pct.alias("coverage_pct")
    )


def approx_price_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per currency and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate
    is combined map-side like a sum; ``accuracy`` 10000 bounds the rank error
    at 0.01 percent of the group, well inside a 1 percent allowance.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    per = obs.groupBy(
        "currency", F.year("full_date").alias("year"), F.month("full_date").alias("month")
    ).agg(F.count("*").alias("n_obs"), q.alias("_q"))
    return per.select(
        "currency",
        "year",
        "month",
        "n_obs",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def approx_daily_median(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per currency and day."""
    return obs.groupBy("currency", "full_date").agg(
        F.count("*").alias("n_obs"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def approx_distinct_days(obs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct days and distinct prices per currency."""
    return obs.groupBy("currency").agg(
        F.count("*").alias("n_obs"),
        F.approx_count_distinct("full_date", rsd).alias("approx_days"),
        F.approx_count_distinct("price", rsd).alias("approx_prices"),
    )
