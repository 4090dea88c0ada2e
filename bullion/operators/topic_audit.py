"""Audits of the quote topic and the raw zone before their data is trusted.

All checks are aggregates keyed by record, payload or partition. The offset
audit needs each record's predecessor within its topic partition; a topic
partition can hold a large share of all records, so records are windowed
within fixed offset ranges and the first record of each range is matched to
the last record of the range before it through a small per-range summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.quotes import JSON_OPTIONS
from bullion.functions.text import NUMBER_TEXT, iso_instant, utc_date
from bullion.sources.topic import RECORD_KEY, classify_records, payload_text

# Offsets per window range in the partition audit.
OFFSET_RANGE = 1 << 20

TICK_NAME = r"^gold_price_[0-9]{8}_[0-9]{6}\.json\z"


def redelivered_records(messages: DataFrame) -> DataFrame:
    """Records held by two or more rows, with the number of copies."""
    per = messages.groupBy(*RECORD_KEY).agg(F.count("*").alias("copies"))
    return per.where(F.col("copies") >= 2)


def resent_payloads(messages: DataFrame) -> DataFrame:
    """Non-empty payloads, compared byte for byte, that two or more distinct records hold."""
    records = messages.select(*RECORD_KEY, "msg_ts", "value").dropDuplicates(RECORD_KEY)
    per = (
        records.where(F.length("value") > 0)
        .groupBy("value")
        .agg(
            F.count("*").alias("n_records"),
            F.min("msg_ts").alias("first_msg_ts"),
            F.max("msg_ts").alias("last_msg_ts"),
        )
    )
    return per.where(F.col("n_records") >= 2).select(
        payload_text("value").alias("payload"), "n_records", "first_msg_ts", "last_msg_ts"
    )


def timed_records(messages: DataFrame) -> DataFrame:
    """Distinct decodable records with an ISO-8601 quote instant: key, currency, quoted_at, msg_ts."""
    checked = classify_records(messages.select(*RECORD_KEY, "msg_ts", "value"))
    quotes = checked.where("is_quote").select(
        *RECORD_KEY,
        "msg_ts",
        F.col("_quote.currency").alias("currency"),
        iso_instant(F.col("_quote.updatedAt")).alias("quoted_at"),
    )
    return quotes.where(F.col("quoted_at").isNotNull()).distinct()


def field_types(payload: Column | str) -> Column:
    """Distinct (field, json_type) of the names at the top level of a JSON object.

    Values are read with their types. That fails where an object inside a value repeats a
    name; the types of such a payload are told by the text of its values instead, so a
    number in quotes counts as a number there.
    """
    typed = F.map_entries(F.from_json(payload, "map<string,variant>", JSON_OPTIONS))
    plain = F.map_entries(F.from_json(payload, "map<string,string>", JSON_OPTIONS))

    def of_value(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        json_type = (
            F.when(kind.isNull() | (kind == "VOID"), "null")
            .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .otherwise("number")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    def of_text(entry: Column) -> Column:
        text = entry["value"]
        json_type = (
            F.when(text.isNull(), "null")
            .when(text.startswith("{"), "object")
            .when(text.startswith("["), "array")
            .when(text.isin("true", "false"), "boolean")
            .when(text.rlike(NUMBER_TEXT), "number")
            .otherwise("string")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    return F.array_distinct(F.coalesce(F.transform(typed, of_value), F.transform(plain, of_text)))


def payload_field_drift(messages: DataFrame) -> DataFrame:
    """Fields of the quote objects per arrival day and JSON type, with their share of the day's records.

    A quote service that renames a field or sends it in another type shows up as a new row,
    before jobs that read the field return NULL. A name counts once per record and type.
    """
    checked = classify_records(messages.select(*RECORD_KEY, "msg_ts", "value")).where("is_quote")
    records = checked.select(*RECORD_KEY, utc_date("msg_ts").alias("arrival_date"), F.array_sort(field_types("payload")).alias("fields")).distinct()
    # A struct of NULLs in each record's list counts the records of the day.
    every_record = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    counted = (
        records.select("arrival_date", F.inline(F.concat("fields", every_record)))
        .groupBy("arrival_date", "field", "json_type")
        .agg(F.count("*").alias("n_records"))
    )
    day = F.max(F.when(F.col("field").isNull(), F.col("n_records"))).over(Window.partitionBy("arrival_date"))
    return counted.withColumn("share", F.col("n_records") / day).where("field is not null")


def delay_micros() -> Column:
    return F.unix_micros("msg_ts") - F.unix_micros("quoted_at")


def late_arrivals(messages: DataFrame, max_delay: int = 3600) -> DataFrame:
    """Records whose broker time is more than ``max_delay`` seconds after the quote time."""
    late = timed_records(messages).where(delay_micros() > F.lit(max_delay * 1_000_000))
    return late.select(
        *RECORD_KEY,
        "currency",
        "quoted_at",
        "msg_ts",
        (delay_micros() / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def partition_offset_summary(messages: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Per topic partition: offset range, rows, records, gaps, time span and clock steps back."""
    # Copies of a record are equal rows: one aggregate gives each record once with its copy count.
    records = messages.groupBy(*RECORD_KEY).agg(F.min("msg_ts").alias("msg_ts"), F.count("*").alias("_copies"))
    ranged = records.withColumn("_range", F.floor(F.col("msg_offset") / offset_range))
    w = Window.partitionBy("msg_partition", "_range").orderBy("msg_offset")
    with_prev = ranged.withColumn("_prev_ts", F.lag("msg_ts").over(w))
    # The last record of each range, carried to the next non-empty range.
    ends = ranged.groupBy("msg_partition", "_range").agg(
        F.max_by("msg_ts", "msg_offset").alias("_end_ts"),
    )
    ends = ends.withColumn(
        "_carried_ts", F.lag("_end_ts").over(Window.partitionBy("msg_partition").orderBy("_range"))
    ).select("msg_partition", "_range", "_carried_ts")
    joined = with_prev.join(ends, ["msg_partition", "_range"])
    prev_ts = F.coalesce("_prev_ts", "_carried_ts")
    per = joined.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        F.count_if(F.col("msg_ts") < prev_ts).alias("n_ts_backwards"),
    )
    return per.select(
        "msg_partition",
        "min_offset",
        "max_offset",
        "n_rows",
        "n_records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "first_ts",
        "last_ts",
        "n_ts_backwards",
    )


def tick_file_audit(files: DataFrame, root: str = "stream_data") -> DataFrame:
    """Tick files that break the landing convention, with what they break.

    The convention is ``<root>/gold_price_YYYYMMDD_HHMMSS.json`` directly in
    the root folder, the stamp a valid UTC date and time equal to the file's
    landing time cut to the second.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    stamp = F.regexp_extract(name, r"^gold_price_([0-9]{8}_[0-9]{6})\.json$", 1)
    # Read as UTC, a stamp can't fall into a clock change of the session's time zone.
    instant = F.regexp_replace(stamp, "^(....)(..)(..)_(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z").try_cast("timestamp")
    stamp_valid = instant.isNotNull()
    audited = files.select(
        "path",
        "landed_at",
        (~F.col("path").rlike(f"^{root}/[^/]*$")).alias("in_subfolder"),
        (~name.rlike(TICK_NAME) | ~stamp_valid).alias("bad_name"),
        (
            name.rlike(TICK_NAME)
            & stamp_valid
            & (F.unix_seconds("landed_at") != F.unix_seconds(instant))
        ).alias("stamp_mismatch"),
    )
    return audited.where(F.col("in_subfolder") | F.col("bad_name") | F.col("stamp_mismatch"))
