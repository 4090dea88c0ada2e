"""Profiling and audits of the historical price files.

The wide export has a fixed, modest size (one row per weekday since 1980), but
every audit here is still written as distributed aggregates: profiling is one
pass of ``count_if`` per column, the calendar of weekdays is generated from the
observed date range, and per-column work runs on an unpivoted long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.functions.text import is_finite, is_weekday, leading_date, strict_double, weekday_name
from bullion.sources.history import name_date_column, type_wide_history


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows (repeats included) and of columns."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column, in one pass; NaN is not NULL."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a distributed top-n)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def duplicate_dates(wide: DataFrame, date_column: str | None = None, usd_column: str = "price_usd") -> DataFrame:
    """Dates held by two or more rows, with how many distinct rows and USD texts they hold."""
    named = name_date_column(wide, "Date", date_column)
    cols = named.columns
    dated = named.withColumn("_event_date", leading_date(F.col("Date"))).where(F.col("_event_date").isNotNull())
    per = dated.groupBy(F.col("_event_date").alias("event_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("n_distinct_rows"),
        F.count_distinct(F.col(f"`{usd_column}`")).alias("n_usd_values"),
    )
    return per.where(F.col("n_rows") >= 2).withColumn("all_equal", F.col("n_distinct_rows") == 1)


def missing_weekdays(wide: DataFrame, price_col: str = "price_usd", date_column: str | None = None) -> DataFrame:
    """Monday-to-Friday dates between the first and last dated row with no usable price."""
    typed = type_wide_history(wide, date_column).select("Date", F.col(f"`{price_col}`").alias("price"))
    dated = typed.where(F.col("Date").isNotNull())
    usable = dated.where(is_finite("price") & (F.col("price") > 0)).select(F.col("Date").alias("d")).distinct()
    span = dated.agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("d")).where(is_weekday("d"))
    missing = calendar.join(usable, "d", "left_anti")
    return missing.select(F.col("d").alias("missing_date"), weekday_name("d").alias("weekday"))


def feed_reconcile(wide: DataFrame, uploads: DataFrame, threshold: float = 0.01, usd_column: str = "price_usd") -> DataFrame:
    """Wide-export USD price against the prepared uploads' mean price, per date."""
    typed = type_wide_history(wide).select("Date", F.col(f"`{usd_column}`").alias("p"))
    wide_side = (
        typed.where(F.col("Date").isNotNull() & is_finite("p") & (F.col("p") > 0))
        .distinct()
        .groupBy(F.col("Date").alias("event_date"))
        .agg(F.avg("p").alias("wide_price"))
    )
    rows = uploads.dropDuplicates(["file_name", "line_no"]).select(
        "file_name",
        leading_date("event_date").alias("event_date"),
        strict_double("gold_price").alias("p"),
    )
    upload_side = (
        rows.where(F.col("event_date").isNotNull() & is_finite("p") & (F.col("p") > 0))
        .groupBy("event_date")
        .agg(F.avg("p").alias("upload_price"), F.count_distinct("file_name").alias("n_files"))
    )
    joined = wide_side.join(upload_side, "event_date")
    diff = F.col("upload_price") - F.col("wide_price")
    rel = diff / F.col("wide_price")
    return joined.select(
        "event_date",
        "wide_price",
        "upload_price",
        "n_files",
        diff.alias("diff"),
        rel.alias("rel_diff"),
        (F.abs(rel) > threshold).alias("flagged"),
    )


def upload_inventory(uploads: DataFrame) -> DataFrame:
    """Per uploaded file: rows, distinct lines, repeat upload, date range, usable lines."""
    typed = uploads.select(
        "file_name",
        "line_no",
        leading_date("event_date").alias("d"),
        strict_double("gold_price").alias("p"),
    )
    usable = F.col("d").isNotNull() & F.col("p").isNotNull() & (F.col("p") > 0)
    per = typed.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count_distinct(F.when(usable, F.col("line_no"))).alias("n_valid_lines"),
    )
    return per.select(
        "file_name",
        "n_rows",
        "n_lines",
        (F.col("n_rows") > F.col("n_lines")).alias("uploaded_twice"),
        "first_date",
        "last_date",
        "n_valid_lines",
        (F.col("n_lines") - F.col("n_valid_lines")).alias("n_bad_lines"),
    )


def day_prices(wide: DataFrame, date_column: str | None = None) -> DataFrame:
    """``column, Date, day_price``: the mean of a date's distinct usable prices in each price column."""
    typed = type_wide_history(wide, date_column)
    price_cols = [c for c in typed.columns if c != "Date"]
    long = typed.unpivot("Date", price_cols, "column", "price")
    usable = long.where(F.col("Date").isNotNull() & is_finite("price") & (F.col("price") > 0))
    return usable.select("column", "Date", "price").distinct().groupBy("column", "Date").agg(F.avg("price").alias("day_price"))


def yearly_returns(wide: DataFrame, date_column: str | None = None) -> DataFrame:
    """Per price column and year: first and last usable day, their prices, range, return."""
    per = day_prices(wide, date_column).groupBy("column", F.year("Date").alias("year")).agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.min_by("day_price", "Date").alias("open_price"),
        F.max_by("day_price", "Date").alias("close_price"),
        F.max("day_price").alias("high"),
        F.min("day_price").alias("low"),
        F.count("*").alias("n_days"),
    )
    ret = (F.col("close_price") - F.col("open_price")) / F.col("open_price") * 100
    return per.select(
        "column", "year", "first_date", "last_date", "open_price", "close_price", "high", "low",
        ret.alias("return_pct"), "n_days",
    )

