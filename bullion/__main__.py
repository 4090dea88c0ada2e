"""Run one job over a data folder from the command line.

    python -m bullion JOB DATA_DIR [--rows N] [--output PATH]

JOB is one of the names listed by ``python -m bullion --list``. The result is
shown (``--rows``) or written as Parquet to a new folder (``--output``).
"""

from __future__ import annotations

import argparse

from bullion.plans import audits, dashboards, streams, warehouse
from bullion.session import local_session

JOBS = {
    "build_silver": warehouse.build_silver_job,
    "merge_silver": warehouse.merge_silver_job,
    "observation_rejects": warehouse.observation_rejects_job,
    "stage_prices": warehouse.stage_prices_job,
    "dim_date": warehouse.dim_date_job,
    "dim_time": warehouse.dim_time_job,
    "dim_currency": warehouse.dim_currency_job,
    "fact_price": warehouse.fact_price_job,
    "star_integrity_report": warehouse.star_integrity_report,
    "refresh_warehouse": streams.refresh_warehouse,
    "land_quote_stream": streams.land_quote_stream,
    "replay_topic_range": streams.replay_topic_range,
    "publish_quotes": streams.publish_quotes,
    "current_price": dashboards.current_price,
    "price_trend": dashboards.price_trend,
    "daily_movement": dashboards.daily_movement,
    "monthly_average": dashboards.monthly_average,
    "quarterly_analysis": dashboards.quarterly_analysis,
    "currency_analysis": dashboards.currency_analysis,
    "kpi_summary": dashboards.kpi_summary,
    "yearly_summary": dashboards.yearly_summary,
    "daily_ohlc": dashboards.daily_ohlc,
    "archive_history": audits.archive_history_job,
    "prepare_history": audits.prepare_history_job,
    "history_null_counts": audits.history_null_counts,
    "partition_offset_summary": audits.partition_offset_summary,
    "tick_file_audit": audits.tick_file_audit,
    "silver_partition_counts": audits.silver_partition_counts,
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m bullion", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = local_session()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
