"""Checks of the stored lake by its records of landing runs, published versions and files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.stamps import run_timestamp
from bullion.operators.topic_audit import OFFSET_RANGE, timed_records
from bullion.sources.topic import RECORD_KEY


def offset_bucket(offset: Column | str, size: int) -> Column:
    return F.floor((F.col(offset) if isinstance(offset, str) else offset) / size)


def missing_ranges(messages: DataFrame, runs: DataFrame, files: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Where a replay must start in each topic partition, and when it may end, to bring back all that the raw zone lacks.

    A record is held if a landing run covers its offset and that run's file is still there. That is so when one of the runs
    that start at or before the record reaches beyond it: a running maximum within the offset's bucket, and one over the
    buckets before it. So records and runs are read once in offset order, however many there are.
    """
    held = runs.where("from_offset < until_offset").join(files.select(F.col("path").alias("file_path")), "file_path", "left_semi")
    held = held.select("msg_partition", F.col("from_offset").alias("place"), "until_offset", F.lit(None).cast("timestamp").alias("msg_ts"))
    records = messages.select("msg_partition", F.col("msg_offset").alias("place"), F.lit(None).cast("bigint").alias("until_offset"), "msg_ts")
    line = records.unionByName(held).withColumn("bucket", offset_bucket("place", offset_range))
    # All rows at an offset count for each other, so a run holds the record that it starts with.
    so_far = Window.partitionBy("msg_partition", "bucket").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = line.withColumn("within", F.max("until_offset").over(so_far)).where("until_offset is null and (within is null or within <= place)")
    earlier = Window.partitionBy("msg_partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy("msg_partition", "bucket").agg(F.max("until_offset").alias("reach")).withColumn("before", F.max("reach").over(earlier)).drop("reach")
    missing = within.join(before, ["msg_partition", "bucket"], "left").where("before is null or before <= place")
    missing = missing.groupBy("msg_partition").agg(F.min("place").alias("start_offset"), F.max("msg_ts").alias("last"))
    # One row per topic partition is left, so the latest of all is found in one place.
    end = F.max("last").over(Window.partitionBy(F.lit(0))) + F.expr("interval 1 microsecond")
    return missing.select("msg_partition", "start_offset", end.alias("end_time"))


def source_latency(runs: DataFrame, messages: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """For each landing run, how old the newest quote was that had been landed by its end.

    The newest quote before an offset is a running maximum within the offset's bucket, and one over the buckets before it.
    """
    runs = runs.select("run_id", "landed_at", "msg_partition", "until_offset").distinct()
    quotes = timed_records(messages).select("msg_partition", F.col("msg_offset").alias("place"), "quoted_at", F.lit(None).cast("bigint").alias("run_id"))
    ends = runs.select("msg_partition", F.col("until_offset").alias("place"), F.lit(None).cast("timestamp").alias("quoted_at"), "run_id")
    line = quotes.unionByName(ends).withColumn("bucket", offset_bucket("place", offset_range))
    # A run ends before the record at its end offset, and null sorts first.
    so_far = Window.partitionBy("msg_partition", "bucket").orderBy("place", F.col("run_id").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    within = line.withColumn("within", F.max("quoted_at").over(so_far)).where("run_id is not null")
    earlier = Window.partitionBy("msg_partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy("msg_partition", "bucket").agg(F.max("quoted_at").alias("newest")).withColumn("before", F.max("newest").over(earlier)).drop("newest")
    newest = within.join(before, ["msg_partition", "bucket"]).groupBy("run_id").agg(F.max(F.greatest("within", "before")).alias("newest_quoted_at"))
    landed = runs.groupBy("run_id").agg(F.max("landed_at").alias("landed_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("newest_quoted_at")) / 1_000_000
    return landed.join(newest, "run_id", "left").select("run_id", "landed_at", "newest_quoted_at", delay.cast("bigint").alias("delay_seconds"))


def version_files(files: DataFrame) -> DataFrame:
    """(version_path, n_files, n_filled, size_bytes) of every folder that holds files, at any depth.

    Files are added up by their own folder first, so a version with very many files costs little.
    """
    folder = F.regexp_extract("path", r"(?s)^(.*)/", 1)
    sums = (F.sum("n_files").alias("n_files"), F.sum("n_filled").alias("n_filled"), F.sum("size_bytes").alias("size_bytes"))
    counted = files.where(F.col("path").contains("/")).select(folder.alias("folder"), F.lit(1).cast("bigint").alias("n_files"), F.when(F.col("size_bytes") > 0, 1).otherwise(0).cast("bigint").alias("n_filled"), "size_bytes")
    steps = F.split(F.col("folder"), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda depth: F.array_join(F.slice(steps, 1, depth), "/"))
    return counted.groupBy("folder").agg(*sums).withColumn("version_path", F.explode(above)).groupBy("version_path").agg(*sums)


def retention_report(versions: DataFrame, files: DataFrame, as_of: datetime | str) -> DataFrame:
    """Superseded versions that still have files, with their age and size."""
    following = Window.partitionBy("table_name").orderBy("published_at", "version_path")
    replaced = versions.withColumn("superseded_at", F.lead("published_at").over(following)).where("superseded_at is not null")
    age = (F.unix_micros(run_timestamp(as_of)) - F.unix_micros("published_at")) / 1_000_000
    columns = ["version_path", "table_name", "published_at", "superseded_at", age.cast("bigint").alias("age_seconds"), "n_files", "size_bytes"]
    return replaced.join(version_files(files), "version_path").select(*columns)


def restore_points(versions: DataFrame, files: DataFrame, before: datetime | str) -> DataFrame:
    """The current version of each table, and the one it had in the last complete refresh before a time.

    The tables of one schema belong together, and so do their versions with one last path step. A refresh is complete if each
    table has a version of it, published in time, that still has a file with data.
    """
    schema = F.regexp_extract("table_name", r"(?s)^(.*)\.", 1).alias("schema")
    versions = versions.select("*", schema, F.regexp_extract("version_path", r"(?s)([^/]*)\z", 1).alias("refresh"))
    last = F.max_by("version_path", F.struct("published_at", "version_path"))
    tables = versions.groupBy("schema", "table_name").agg(last.alias("current_path"))
    filled = version_files(files).where("n_filled > 0").select("version_path")
    usable = versions.where(F.col("published_at") < run_timestamp(before)).join(filled, "version_path", "left_semi")
    usable = usable.groupBy("schema", "refresh", "table_name").agg(last.alias("restore_path"), F.max("published_at").alias("published_at"))
    refreshes = usable.groupBy("schema", "refresh").agg(F.count("*").alias("n_usable"), F.max("published_at").alias("published_at"))
    complete = refreshes.join(tables.groupBy("schema").agg(F.count("*").alias("n_tables")), "schema").where("n_usable = n_tables")
    chosen = complete.groupBy("schema").agg(F.max_by("refresh", F.struct("published_at", "refresh")).alias("refresh"))
    restored = usable.join(chosen, ["schema", "refresh"]).select("table_name", "restore_path")
    return tables.join(restored, "table_name", "left").select("table_name", "current_path", "restore_path")
