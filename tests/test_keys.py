"""Every keyed job returns one row per key, also on tables with repeated rows and keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bullion.plans import audits, dashboards, streams, warehouse

KEYED = {
    "decode_quotes": (warehouse.decode_topic, ["msg_partition", "msg_offset"]),
    "quarantine_bad_messages": (audits.quarantine_bad_messages, ["msg_partition", "msg_offset"]),
    "read_tick_files": (warehouse.read_tick_files, ["path"]),
    "observation_rejects": (warehouse.observation_rejects, ["origin"]),
    "dim_date": (warehouse.dim_date_job, ["date_id"]),
    "dim_time": (warehouse.dim_time_job, ["time_id"]),
    "dim_currency": (warehouse.dim_currency_job, ["currency_name"]),
    "currency_key_collisions": (warehouse.currency_key_collisions, ["currency_id"]),
    "current_price": (dashboards.current_price, ["currency"]),
    "price_trend": (dashboards.price_trend, ["currency", "full_date"]),
    "daily_movement": (dashboards.daily_movement, ["currency", "full_date"]),
    "monthly_average": (dashboards.monthly_average, ["currency", "year", "month"]),
    "quarterly_analysis": (dashboards.quarterly_analysis, ["currency", "year", "quarter"]),
    "currency_analysis": (dashboards.currency_analysis, ["currency"]),
    "kpi_summary": (dashboards.kpi_summary, ["currency"]),
    "yearly_summary": (dashboards.yearly_summary, ["currency", "year"]),
    "rolling_mean_30d": (dashboards.rolling_mean_30d, ["currency", "full_date"]),
    "monthly_ohlc": (dashboards.monthly_ohlc, ["currency", "year", "month"]),
    "weekly_ohlc": (dashboards.weekly_ohlc, ["currency", "week_start"]),
    "volatility_30d": (dashboards.volatility_30d, ["currency", "full_date"]),
    "new_high_days": (dashboards.new_high_days, ["currency", "full_date"]),
    "drawdown": (dashboards.drawdown, ["currency", "full_date"]),
    "implied_fx_rates": (dashboards.implied_fx_rates, ["currency", "full_date"]),
    "weekday_profile": (dashboards.weekday_profile, ["currency", "weekday"]),
    "gap_filled_daily_prices": (dashboards.gap_filled_daily_prices, ["currency", "full_date"]),
    "coverage_by_year": (dashboards.coverage_by_year, ["currency", "year"]),
    "sigma_clipped_monthly_stats": (dashboards.sigma_clipped_monthly_stats, ["currency", "year", "month"]),
    "approx_price_quantiles": (dashboards.approx_price_quantiles, ["currency", "year", "month"]),
    "approx_daily_median": (dashboards.approx_daily_median, ["currency", "full_date"]),
    "approx_distinct_days": (dashboards.approx_distinct_days, ["currency"]),
    "daily_ohlc": (dashboards.daily_ohlc, ["currency", "quote_day"]),
    "quote_hour_profile": (dashboards.quote_hour_profile, ["currency", "hour"]),
    "most_repeated_prices": (dashboards.most_repeated_prices, ["currency", "rank"]),
    "collapsed_ticks": (dashboards.collapsed_ticks, ["event_date", "gold_price", "currency"]),
    "history_duplicate_dates": (audits.history_duplicate_dates, ["event_date"]),
    "history_missing_weekdays": (audits.history_missing_weekdays, ["missing_date"]),
    "history_feed_reconcile": (audits.history_feed_reconcile, ["event_date"]),
    "upload_inventory": (audits.upload_inventory, ["file_name"]),
    "history_yearly_returns": (audits.history_yearly_returns, ["column", "year"]),
    "redelivered_records": (audits.redelivered_records, ["msg_partition", "msg_offset"]),
    "resent_payloads": (audits.resent_payloads, ["payload"]),
    "late_arrivals": (audits.late_arrivals, ["msg_partition", "msg_offset"]),
    "partition_offset_summary": (audits.partition_offset_summary, ["msg_partition"]),
    "tick_file_audit": (audits.tick_file_audit, ["path"]),
    "silver_partition_counts": (audits.silver_partition_counts, ["year"]),
    "feed_overlap": (audits.feed_overlap, ["currency", "event_date"]),
    "currency_code_anomalies": (audits.currency_code_anomalies, ["currency"]),
    "land_quote_stream": (streams.land_quote_stream, ["msg_partition", "msg_offset"]),
    "stream_silver_append": (streams.stream_silver_append, ["event_date", "gold_price", "currency"]),
    "stream_latest_price": (streams.stream_latest_price, ["currency"]),
    "stream_hourly_ohlc": (streams.stream_hourly_ohlc, ["currency", "window_start"]),
    "stream_lateness_monitor": (streams.stream_lateness_monitor, ["arrival_hour"]),
    "stream_dimension_upsert": (streams.stream_dimension_upsert, ["currency_name"]),
    "stream_tick_file_ingest": (streams.stream_tick_file_ingest, ["path"]),
    "refresh_warehouse": (streams.refresh_warehouse, ["object_name"]),
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_one_row_per_key_on_odd_tables(spark, odd_dir, name):
    fn, key = KEYED[name]
    df = fn(spark, odd_dir)
    # NULL keys compare equal here, as they would in the published table.
    dup = df.groupBy(*[F.col(k).cast("string").alias(k) for k in key]).count().where("count > 1")
    assert dup.count() == 0
