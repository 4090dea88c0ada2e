"""Dashboard and tick analytics jobs over a data folder.

Each function builds the dashboard observations (or the valid stream ticks)
from the raw inputs and applies one view of :mod:`bullion.operators.dashboard`
or :mod:`bullion.operators.ticks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bullion.functions.stamps import DEFAULT_RUN_TS
from bullion.operators import dashboard as views
from bullion.operators import robust, ticks
from bullion.operators.refine import normalize_history, normalize_ticks
from bullion.plans import inputs


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.dashboard_input(spark, data_dir, DEFAULT_RUN_TS)


def price_trend(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Daily mean, low, high and count per currency over a date range."""
    return views.price_trend(_obs(spark, data_dir), start_date, end_date)


def daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of the daily mean per currency."""
    return views.daily_movement(_obs(spark, data_dir))


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count per currency and month."""
    return views.monthly_average(_obs(spark, data_dir))


def quarterly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, low, high and count per currency and quarter."""
    return views.quarterly_analysis(_obs(spark, data_dir))


def currency_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currencies compared: symbol, share of observations, price level, date span."""
    return views.currency_analysis(_obs(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per currency."""
    return views.kpi_summary(_obs(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and first-to-last-day return per currency and year."""
    return views.yearly_summary(_obs(spark, data_dir))


def rolling_mean_30d(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Trailing calendar-day mean of daily means."""
    return views.rolling_mean_30d(_obs(spark, data_dir), days)


def monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly open, high, low and close per currency."""
    return views.monthly_ohlc(_obs(spark, data_dir))


def weekly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open, high, low and close per currency."""
    return views.weekly_ohlc(_obs(spark, data_dir))


def volatility_30d(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Trailing volatility of daily log returns."""
    return views.volatility_30d(_obs(spark, data_dir), days)


def new_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that set a new all-time high per currency."""
    return views.new_high_days(_obs(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance below the running peak and the worst drawdown so far."""
    return views.drawdown(_obs(spark, data_dir))


def implied_fx_rates(spark: SparkSession, data_dir: str, base: str = "USD") -> DataFrame:
    """Daily exchange rates against ``base`` implied by same-day gold prices."""
    return views.implied_fx_rates(_obs(spark, data_dir), base)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day-over-day change per currency and weekday."""
    return views.weekday_profile(views.daily_movement(_obs(spark, data_dir)))


def gap_filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A continuous daily series per currency, carrying the last daily mean forward."""
    return views.gap_filled_daily_prices(_obs(spark, data_dir))


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday coverage per currency and year."""
    return views.coverage_by_year(_obs(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile per currency and month."""
    return views.approx_price_quantiles(_obs(spark, data_dir))


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median per currency and day."""
    return views.approx_daily_median(_obs(spark, data_dir))


def approx_distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct days and prices per currency."""
    return views.approx_distinct_days(_obs(spark, data_dir))


def sigma_clipped_monthly_stats(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Robust monthly mean after iterated three-sigma clipping."""
    return robust.sigma_clipped_monthly_stats(_obs(spark, data_dir), z)


def _tick_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.with_quote_time(
        normalize_ticks(inputs.stream_ticks(spark, data_dir), DEFAULT_RUN_TS, keep=("updated_at",))
    )


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid price per currency across both feeds."""
    history = normalize_history(inputs.history_rows(spark, data_dir), "USD", DEFAULT_RUN_TS)
    return ticks.current_price(_tick_obs(spark, data_dir), history)


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close of the timed stream ticks."""
    return ticks.daily_ohlc(ticks.timed_ticks(_tick_obs(spark, data_dir)))


def quote_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed stream ticks per currency by UTC hour."""
    return ticks.quote_hour_profile(ticks.timed_ticks(_tick_obs(spark, data_dir)))


def most_repeated_prices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most quoted prices per currency."""
    return ticks.most_repeated_prices(_tick_obs(spark, data_dir), k)


def collapsed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks that deduplication merges into one silver row."""
    return ticks.collapsed_ticks(_tick_obs(spark, data_dir))
