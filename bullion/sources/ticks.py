"""The raw zone of tick files: one indented JSON quote per file.

Files are read whole (``wholetext``), recursively, keeping only names that end
in ``.json``; Spark packs many small files into one task, so listing, not
reading, dominates and the work spreads over the cluster by file splits. A file
whose content is not exactly one JSON object fails the read: the parse itself
raises, ahead of any filter on the quote's fields, and a filter on the result
keeps the parse in plans that need no field, such as counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.quotes import (
    parse_documents,
    quote_currency,
    quote_price,
    quote_time_text,
)

TICK_COLUMNS = ["path", "price", "currency", "updated_at"]


def list_tick_files(spark: SparkSession, root: str, glob: str | None = "*.json") -> DataFrame:
    """Every file under ``root`` (subfolders included) as ``path, landed_at, content``.

    ``path`` is relative to the parent of ``root`` (``stream_data/gold_price_...json``),
    and ``landed_at`` is the file's modification time.
    """
    reader = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(root)
    marker = "/" + posixpath.basename(root.rstrip("/")) + "/"
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.expr(f"substr(_metadata.file_path, instr(_metadata.file_path, '{marker}') + 1)").alias("path")
        if marker != "//"
        else file_path.alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def parse_tick_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quote fields of each ``.json`` file in ``files`` (columns ``path``, ``content``).

    Fails the job on a file that is not exactly one JSON object. ``keep`` names
    extra input columns to carry through, such as ``landed_at``.
    """
    named = files.where(F.col("path").endswith(".json")).select("path", *keep, "content")
    parsed = parse_documents(named, "content", fail_with=F.concat(F.lit("corrupt tick file: "), F.col("path")))
    return reject_corrupt(parsed).select(
        "path",
        *keep,
        quote_price(F.col("_quote")).alias("price"),
        quote_currency(F.col("_quote")).alias("currency"),
        quote_time_text(F.col("_quote")).alias("updated_at"),
    )


def reject_corrupt(parsed: DataFrame, ok: str = "_one_object", name: str = "path") -> DataFrame:
    """Fail the job on the first row whose ``ok`` flag is false, naming it by ``name``.

    The check is a filter, which Spark evaluates for every row before any
    write commits, so one unparsable file stops the whole run.
    """
    return parsed.where(
        F.when(F.col(ok), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("corrupt tick file: "), F.col(name)))
        )
    )


def read_tick_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read and parse a raw-zone folder tree of tick files (see :func:`parse_tick_files`)."""
    return parse_tick_files(list_tick_files(spark, root))
