"""Quote topic records: decoding payloads and setting aside the bad ones.

A topic record is identified by ``(msg_partition, msg_offset)``; an offset alone
repeats across partitions. A consumer restart can land the same record several
times, always as the same whole row, so every function here keeps one row per
record. As copies are equal in all columns, deduplication compares whole rows:
that is a hash aggregate, which merges copies before the shuffle and never sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.functions.quotes import (
    parse_documents,
    quote_currency,
    quote_price,
    quote_time_text,
)

RECORD_KEY = ["msg_partition", "msg_offset"]


def payload_text(value: Column | str = "value") -> Column:
    """The payload decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def classify_records(messages: DataFrame) -> DataFrame:
    """Decode and check every topic row, keeping all of its columns.

    Adds ``payload`` (UTF-8 text), ``_quote`` (the parsed fields) and ``is_quote``
    (true when the value is valid UTF-8 holding exactly one JSON object).
    """
    decoded = messages.withColumns(
        {
            "payload": payload_text("value"),
            "_utf8": F.is_valid_utf8(F.col("value").cast("string")),
        }
    )
    parsed = parse_documents(decoded, "payload")
    return parsed.withColumn(
        "is_quote", (F.length("value") > 0) & F.col("_utf8") & F.col("_one_object")
    ).drop("_utf8", "_one_object")


def decode_quotes(messages: DataFrame) -> DataFrame:
    """One row per distinct topic record whose payload is one JSON object.

    Columns: msg_partition, msg_offset, price (DOUBLE), currency (as sent) and
    updated_at (the quote time as text).
    """
    checked = classify_records(messages.select(*RECORD_KEY, "value"))
    fields = checked.where("is_quote").select(
        *RECORD_KEY,
        quote_price(F.col("_quote")).alias("price"),
        quote_currency(F.col("_quote")).alias("currency"),
        quote_time_text(F.col("_quote")).alias("updated_at"),
    )
    return fields.dropDuplicates()


def quarantine_records(messages: DataFrame) -> DataFrame:
    """One row per distinct record whose payload is not exactly one JSON object.

    ``reason`` is ``empty`` for a zero-length value and ``unparsable`` otherwise;
    ``value_text`` is the value as UTF-8 with invalid bytes replaced.
    """
    checked = classify_records(messages.select(*RECORD_KEY, "msg_ts", "value"))
    bad = checked.where(~F.col("is_quote")).select(
        *RECORD_KEY,
        "msg_ts",
        F.when(F.length("value") == 0, F.lit("empty")).otherwise(F.lit("unparsable")).alias("reason"),
        F.col("payload").alias("value_text"),
    )
    return bad.dropDuplicates()
