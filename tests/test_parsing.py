"""Parsing of quote documents, prices, dates and instants from text."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from bullion.functions.quotes import is_one_object, parse_quote, quote_currency, quote_price, quote_time_text
from bullion.functions.text import iso_instant, leading_date, strict_double
from bullion.operators.topic_audit import payload_field_drift


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_double_accepts_whole_numbers_only(spark):
    got = _one_column(
        spark,
        ["2345.60", " 12 ", "-5", "+1e3", ".5", "NaN", "Infinity", "-Infinity", "1,234.5", "#N/A", "", "1d", "inf", "0x10", None],
        strict_double,
    )
    assert got[:5] == [2345.6, 12.0, -5.0, 1000.0, 0.5]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert got[8:] == [None] * 7


def test_leading_date_ignores_what_follows_and_rejects_other_layouts(spark):
    got = _one_column(
        spark,
        ["2024-04-01T23:30:00-05:00", "2024-03-29 00:00:00", "2024-03-29", "29/03/2024", "2024-02-30", "2024-1-5", "n/a", None],
        leading_date,
    )
    assert got == [date(2024, 4, 1), date(2024, 3, 29), date(2024, 3, 29), None, None, None, None, None]


def test_iso_instant_needs_a_zone(spark):
    got = _one_column(
        spark,
        ["2024-04-01T23:30:00-05:00", "2024-04-01T23:30:00.250Z", "2024-04-01", "2024-04-01T23:30:00", "1556668800000"],
        iso_instant,
    )
    assert got[0].astimezone(timezone.utc) == datetime(2024, 4, 2, 4, 30, tzinfo=timezone.utc)
    assert got[1].astimezone(timezone.utc) == datetime(2024, 4, 1, 23, 30, 0, 250000, tzinfo=timezone.utc)
    assert got[2:] == [None, None, None]


def test_one_object_check_and_quote_fields(spark):
    # Payloads made up for the test: valid quotes, junk after the object, arrays, scalars, blanks.
    docs = [
        '{"price": 1.5, "currency": " usd ", "updatedAt": "2024-01-01T00:00:00Z"}',
        '{"price": NaN, "currency": "EUR", "updatedAt": 1556668800000}',
        '{"price": "2,345.60", "currency": null}',
        '{"price": " 2345.60 ", "Currency": "GBP"}',
        '{"price": true}',
        "{}",
        '{"price": 2} xyz',
        '{"price": 2} {"price": 3}',
        '{"price": 2}]',
        '{"price": 2}}',
        '{"price": 2}, 5',
        '[{"price": 2}]',
        '"text"',
        "5",
        "null",
        "",
        "   ",
        '{"price": 3.0',
        "{'price': 1}",
    ]
    df = spark.createDataFrame([(d,) for d in docs], "s string").withColumn("q", parse_quote("s"))
    rows = df.select(
        is_one_object(F.col("s"), F.col("q")).alias("ok"),
        quote_price(F.col("q")).alias("price"),
        quote_currency(F.col("q")).alias("currency"),
        quote_time_text(F.col("q")).alias("updated_at"),
    ).collect()
    assert [r.ok for r in rows] == [True] * 6 + [False] * 13
    assert (rows[0].price, rows[0].currency, rows[0].updated_at) == (1.5, " usd ", "2024-01-01T00:00:00Z")
    assert math.isnan(rows[1].price) and rows[1].updated_at == "1556668800000"
    assert rows[2].price is None and rows[2].currency is None
    assert rows[3].price == 2345.6 and rows[3].currency is None
    assert rows[4].price is None


def test_document_parser_agrees_with_the_column_check(spark):
    from bullion.functions.quotes import parse_documents

    # Payloads made up for the test, including blanks and text after the object.
    docs = [
        '{"price": 1.5, "currency": "USD", "updatedAt": "2024-01-01T00:00:00Z"}',
        '{"price": NaN}', "{}", '{"x": [{"a": 1}], "price": 2}', '{"price": 2}   ',
        '{"price": 2} xyz', '{"price": 2}]', '{"price": 2}}', '{"price": 2}, 5', '{"price": 2} ]',
        '[{"price": 2}]', '"text"', "5", "null", "", "   ", '{"price": 3.0', None,
    ]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, s string")
    got = {r.i: (r._one_object, r._quote.price if r._quote else None) for r in parse_documents(df, "s").collect()}
    assert [got[i][0] for i in range(len(docs))] == [True] * 5 + [False] * 13
    assert got[0][1] == "1.5" and got[3][1] == "2"


def test_field_drift_tells_types_and_counts_records_once(spark):
    day, next_day = datetime(2024, 4, 1, 23, 59, tzinfo=timezone.utc), datetime(2024, 4, 2, tzinfo=timezone.utc)
    payloads = [  # Made up for the test: repeated names, escapes, bare NaN, nested repeats and text that is no object.
        (1, day, '{"price": 1.5, "price": "1.5", "price": 2, "\\u0061": null}'),
        (1, day, '{"price": 1.5, "price": "1.5", "price": 2, "\\u0061": null}'),
        (2, day, ' {"a": {"z": [1]}, "price": NaN} '),
        (3, day, "{}"),
        (4, day, "[1]"),
        (5, next_day, '{"A": {"z": 1, "z": 2}, "ok": true, "list": []}'),
    ]
    rows = spark.createDataFrame([(0, o, t, bytearray(v.encode())) for o, t, v in payloads], "msg_partition int, msg_offset long, msg_ts timestamp, value binary")
    found = {tuple(r)[1:3]: (r["arrival_date"].day, r["n_records"], round(r["share"], 3)) for r in payload_field_drift(rows).collect()}
    assert found == {
        ("price", "number"): (1, 2, 0.667), ("price", "string"): (1, 1, 0.333), ("a", "null"): (1, 1, 0.333), ("a", "object"): (1, 1, 0.333),
        ("A", "object"): (2, 1, 1.0), ("ok", "boolean"): (2, 1, 1.0), ("list", "array"): (2, 1, 1.0),
    }
