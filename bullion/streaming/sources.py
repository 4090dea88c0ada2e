"""Streaming sources of quotes and a runner that drains what has arrived.

In production the quote topic is read with Spark's Kafka source; a dump of the
topic in Parquet (one row per record) can stand in for it, read as a stream of
files. Both give the same columns: ``msg_partition, msg_offset, msg_ts, topic,
value``. Progress lives in a checkpoint folder on shared storage, so a job
stopped at any point (or an executor lost mid-batch) resumes exactly where the
last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TOPIC_SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_ts TIMESTAMP, topic STRING, value BINARY"
TICK_FILE_SCHEMA = "path STRING, landed_at TIMESTAMP, content STRING"


def read_topic_dump(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records from Parquet files in ``folder`` (only names matching ``glob``)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def subscribe_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Topic records from Kafka (``kafka.bootstrap.servers``, ``subscribe`` and so on).

    Needs the Spark Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"),
        "topic",
        "value",
    )


def read_tick_file_dump(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Tick-file rows (``path, landed_at, content``) from Parquet files, as a stream."""
    reader = spark.readStream.schema(TICK_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def read_tick_folder_stream(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """New files under ``root`` (subfolders included) as ``path, landed_at, content``.

    The file source records every file it has handed out in its checkpoint,
    so each file is read once across restarts.
    """
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def drain(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, commit progress to ``checkpoint`` and stop.

    A run with nothing new succeeds and writes nothing; the next run resumes
    after the last committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    return query
