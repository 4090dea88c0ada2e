"""Historical price files: the wide daily export and prepared uploads.

The wide export is a CSV whose first header cell is empty (Spark names that
column ``_c0``) followed by one price column per currency. Prepared history is
a four-column CSV (``event_date, gold_price, source, ingestion_type``). Both are
read as text and typed with strict parsers, so a stray ``#N/A`` or ``1,234.5``
becomes NULL instead of failing the job or widening a column's type, and the
reader needs no schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.text import leading_date, strict_double

HISTORY_UPLOAD_COLUMNS = ["event_date", "gold_price", "source", "ingestion_type"]


def read_wide_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the wide export with its header; every column stays text unless a
    ``schema`` is given. An empty field is NULL."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of prepared history CSV files (with headers) as text columns."""
    return spark.read.option("header", "true").csv(path)


def name_date_column(df: DataFrame, name: str = "Date", column: str | None = None) -> DataFrame:
    """Name the header-less date column: ``column`` if given, else the first one."""
    source = column or df.columns[0]
    if source not in df.columns or source == name:
        return df
    return df.withColumnRenamed(source, name)


def type_wide_history(df: DataFrame, date_column: str | None = None) -> DataFrame:
    """Typed wide history: ``Date`` as DATE, every other column as DOUBLE.

    The first column (or ``date_column``) is the date. Column order is kept.
    """
    named = name_date_column(df, "Date", date_column)
    others = [c for c in named.columns if c != "Date"]
    return named.select(
        leading_date(F.col("Date")).alias("Date"),
        *[strict_double(F.col(f"`{c}`")).alias(c) for c in others],
    )


def cast_if_present(df: DataFrame, column: str = "price", dtype: str = "double") -> DataFrame:
    """Cast one column if it exists; a value that does not convert becomes NULL."""
    if column not in df.columns:
        return df
    if dtype == "double":
        return df.withColumn(column, strict_double(F.col(f"`{column}`")))
    return df.withColumn(column, F.col(f"`{column}`").try_cast(dtype))


def prepare_history(wide: DataFrame, price_col: str = "price_usd", date_column: str | None = None) -> DataFrame:
    """The prepared four-column history from the wide export, one row per input row.

    ``event_date`` and ``gold_price`` come from the date column and ``price_col``;
    the lineage tags are ``historical_csv`` and ``batch``. NULLs and duplicates
    stay: validation happens when silver is built.
    """
    named = name_date_column(wide, "Date", date_column)
    return named.select(
        leading_date(F.col("Date")).alias("event_date"),
        strict_double(F.col(f"`{price_col}`")).alias("gold_price"),
        F.lit("historical_csv").alias("source"),
        F.lit("batch").alias("ingestion_type"),
    )
