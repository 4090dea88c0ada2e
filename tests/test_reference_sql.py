"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from bullion.plans import  streams, warehouse
from bullion.plans import duckdb_stream_sql as T
from compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark


def _staged(fn):
    return lambda spark, d: fn(warehouse._staging(spark, d, warehouse.DEFAULT_RUN_TS))

# Jobs whose output leaves a processing-time column open: compare the rest.
PARTIAL = {
    "land_quote_stream": (
        streams.land_quote_stream,
        T.REPLAY_TOPIC_RANGE_SQL,
        ["msg_partition", "msg_offset", "msg_ts", "payload"],
    ),
    "stream_silver_append": (
        streams.stream_silver_append,
        T.STREAM_SILVER_KEYS_SQL,
        ["event_date", "gold_price", "currency"],
    ),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, small_dir, odd_dir):
    folder = small_dir if request.param == "sf0.001" else odd_dir
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_matches_reference_sql_on_determined_columns(spark, tables, name):
    folder, con = tables
    fn, sql, cols = PARTIAL[name]
    df = fn(spark, folder)
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), cols)
