"""Streaming jobs over a data folder, each drained to the end of its input.

The topic dump (``quote_messages``) and the raw-zone dump (``tick_files``) of a
data folder are read as file streams, standing in for the Kafka topic and the
raw-zone folder tree. Every job writes to new folders under the shared working
folder (``spark.checkpoint.dir``), with its checkpoint beside its output, and
returns what a reader of the output sees after the stream has caught up.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.quotes import quote_currency, quote_price, quote_time_text, parse_quote
from bullion.functions.stamps import DEFAULT_RUN_TS, SECOND_RUN_TS, run_timestamp
from bullion.operators import refine, star
from bullion.operators.ticks import spike_alerts
from bullion.plans import inputs
from bullion.plans.warehouse import SILVER_SCHEMA, read_silver
from bullion.session import fresh_path, materialize
from bullion.sources import sinks
from bullion.sources.store import Snapshot, StoredTable, TableStore, name_views
from bullion.sources.ticks import parse_tick_files
from bullion.streaming import continuous, landing
from bullion.streaming.publish import append_to_topic_folder, encode_ticks, land_one_file_each, send_to_topic
from bullion.streaming.sources import read_tick_file_dump, read_topic_dump


def table_files(data_dir: str, name: str) -> str:
    """A pattern for the Parquet table ``name`` of a data folder, be it one file or a folder of part files.

    A stream reads a folder or a pattern, but not a single file by its plain path.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic dump of a data folder as a stream of records."""
    return read_topic_dump(spark, table_files(data_dir, "quote_messages"), max_files_per_trigger=max_files_per_trigger)


def land_quote_stream(
    spark: SparkSession,
    data_dir: str,
    zone: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Land every topic record once into the raw zone (bad ones into its quarantine); return the raw zone."""
    target = zone or fresh_path(spark, "landing", "zone")
    landing.land_topic(topic_stream(spark, data_dir), target, checkpoint or f"{target}/_checkpoint")
    return landing.read_raw_zone(spark, target)


def replay_topic_range(
    spark: SparkSession,
    data_dir: str,
    start_offsets: dict[int, int] | None = None,
    end_time: datetime | str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Re-land topic records from per-partition start offsets.

    Without ``start_offsets`` every partition of the topic is replayed from
    offset 0 (the partition list is the small distinct set of partition ids).
    """
    records = inputs.load_table(spark, data_dir, "quote_messages")
    whole_topic = start_offsets is None and end_time is None
    if start_offsets is None:
        partitions = [r[0] for r in records.select("msg_partition").distinct().collect()]
        start_offsets = {p: 0 for p in partitions}
    target = zone or fresh_path(spark, "replay", "zone")
    return landing.replay_range(records, start_offsets, target, uuid.uuid4().hex, end_time, whole_topic)


def stream_silver_append(spark: SparkSession, data_dir: str, silver_path: str | None = None) -> DataFrame:
    """Append the topic's new distinct observations to silver; return silver.

    A later call with the same ``silver_path`` resumes after the last one.
    """
    path = silver_path or fresh_path(spark, "stream_silver")
    records = topic_stream(spark, data_dir)
    continuous.append_silver(records, path, f"{path}/_checkpoint/silver")
    continuous.quarantine_stream(records, f"{path}/_quarantine", f"{path}/_checkpoint/quarantine")
    return read_silver(spark, path)


def _maintained(spark: SparkSession, view: DataFrame, table: str, key: list[str], root: str | None) -> DataFrame:
    """Bring a keyed table up to date and return it.

    A later call with the same ``root``, in this session or another, resumes after the last one.
    """
    root = root or fresh_path(spark, "stream_views", table)
    store = TableStore(spark, f"{root}/tables")
    continuous.upsert_each_batch(view, store, table, key, f"{root}/_checkpoint")
    return store.read_keyed(table, key)


def stream_daily_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily statistics per currency kept current from the topic."""
    view = continuous.daily_stats_view(topic_stream(spark, data_dir))
    return _maintained(spark, view, "daily_stats", ["currency", "event_date"], root)


def stream_weekly_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weekly open, close and mean price per currency kept current from the topic."""
    view = continuous.weekly_rollup_view(topic_stream(spark, data_dir))
    return _maintained(spark, view, "weekly_rollup", ["currency", "week_start"], root)


def stream_latest_price(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current price per currency by quote time."""
    view = continuous.latest_price_view(topic_stream(spark, data_dir))
    return _maintained(spark, view, "latest_price", ["currency"], root)


def stream_hourly_ohlc(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly open, high, low and close per currency by quote time."""
    view = continuous.hourly_ohlc_view(topic_stream(spark, data_dir))
    return _maintained(spark, view, "hourly_ohlc", ["currency", "window_start", "window_end"], root)


def stream_lateness_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Arrivals and quote delays per arrival hour."""
    view = continuous.lateness_view(topic_stream(spark, data_dir))
    return _maintained(spark, view, "lateness", ["arrival_hour"], root)


def stream_price_spike_alerts(
    spark: SparkSession, data_dir: str, threshold: float = 0.05, table: str = "stream_price_spike_alerts", root: str | None = None
) -> DataFrame:
    """Quotes that jump more than ``threshold`` from the currency's previous quote.

    The stream appends each new distinct timed tick to a tick store (file
    sink, exactly-once); alerts are then recomputed over the store, so a late
    tick lands where its quote time falls and the alerts follow the final order.
    """
    root = root or fresh_path(spark, "stream_spikes")
    store = f"{root}/ticks"
    ticks = continuous.timed_tick_stream(topic_stream(spark, data_dir)).select(*continuous.TICK_KEY)
    continuous.append_rows(ticks.dropDuplicates(continuous.TICK_KEY), store, f"{root}/_checkpoint")
    stored = spark.read.schema("currency STRING, quoted_at TIMESTAMP, price DOUBLE").parquet(store)
    sinks.publish_table(spike_alerts(stored, threshold), table)
    return spark.table(table)


def stream_dimension_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert new currencies and dates into their dimensions as they stream in; return currencies."""
    root = root or fresh_path(spark, "stream_dims")
    records = topic_stream(spark, data_dir)
    continuous.append_rows(
        continuous.currency_dimension_stream(records), f"{root}/dim_currency", f"{root}/_checkpoint/currency"
    )
    continuous.append_rows(
        continuous.date_dimension_stream(records), f"{root}/dim_date", f"{root}/_checkpoint/date"
    )
    return spark.read.schema("currency_id INT, currency_name STRING, symbol STRING").parquet(f"{root}/dim_currency")


def stream_fact_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append one fact row per new silver stream row; return the fact table."""
    root = root or fresh_path(spark, "stream_fact")
    continuous.append_rows(continuous.fact_stream(topic_stream(spark, data_dir)), f"{root}/fact", f"{root}/_checkpoint")
    return spark.read.schema(
        "date_id INT, time_id INT, currency_id INT, price DOUBLE, exchangeRate DECIMAL(2,1)"
    ).parquet(f"{root}/fact")


def stream_tick_file_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse raw-zone tick files incrementally, each once; return what was ingested."""
    root = root or fresh_path(spark, "tick_ingest")
    files = read_tick_file_dump(spark, table_files(data_dir, "tick_files"))
    parsed = parse_tick_files(files, keep=("landed_at",))
    continuous.append_rows(parsed, f"{root}/ticks", f"{root}/_checkpoint")
    return spark.read.schema(
        "path STRING, landed_at TIMESTAMP, price DOUBLE, currency STRING, updated_at STRING"
    ).parquet(f"{root}/ticks")


def raw_zone_ticks(raw: DataFrame) -> DataFrame:
    """Quote fields of landed payloads (``price, currency, updated_at``)."""
    parsed = raw.select(parse_quote(F.col("payload")).alias("_quote"))
    return parsed.select(
        quote_price(F.col("_quote")).alias("price"),
        quote_currency(F.col("_quote")).alias("currency"),
        quote_time_text(F.col("_quote")).alias("updated_at"),
    )


def write_warehouse(store: TableStore, silver: DataFrame) -> dict[str, StoredTable]:
    """Writes silver, and the dimensions and the fact that follow from it, without publishing them."""
    tables = {"silver": store.write("silver", silver, partition_by=["year"])}
    stg = star.stage_prices(store.read(tables["silver"]))
    marts = {"dim_date": star.dim_date, "dim_time": star.dim_time, "dim_currency": star.dim_currency, "fact_gold_price": star.fact_price}
    return tables | {name: store.write(name, build(stg)) for name, build in marts.items()}


def withdrawn(snapshot: Snapshot) -> Column:
    """Whether a landed record lies in a stretch of the feed that was withdrawn from the warehouse."""
    stretches = json.loads(snapshot.progress.get("withdrawn", "[]"))
    inside = [(F.col("msg_ts") >= run_timestamp(start)) & (F.col("msg_ts") < run_timestamp(end)) for start, end in stretches]
    return reduce(Column.__or__, inside, F.lit(False))


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime | str | None = DEFAULT_RUN_TS,
    warehouse_root: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """One scheduled run: land new quotes, rebuild silver, staging and the star schema.

    Landing resumes from its checkpoint. Silver, the dimensions and the fact are replaced in one
    step at the end, so a failed run leaves all of them as they were, and readers of the store in
    ``warehouse_root`` never see some old and some new tables. The catalog names are pointed to the
    new tables after that, one by one. A second run with the same ``run_ts`` and inputs writes the same tables. A landed
    file that is gone fails the run until its records are replayed. Returns the row count of every object written.
    """
    root = warehouse_root or fresh_path(spark, "warehouse")
    zone = f"{root}/zone"
    landing.land_topic(topic_stream(spark, data_dir), zone, f"{root}/_checkpoint/landing")

    store = TableStore(spark, f"{root}/tables", format)
    landed = raw_zone_ticks(landing.read_raw_zone(spark, zone).where(~withdrawn(store.snapshot())))
    files = inputs.file_ticks(spark, data_dir).select(*inputs.TICK_FIELDS)
    ticks = refine.normalize_ticks(files.unionByName(landed), run_ts)
    history = refine.normalize_history(inputs.history_rows(spark, data_dir), "USD", run_ts)
    name_views(spark, store.commit(write_warehouse(store, refine.build_silver(ticks, history))))
    sinks.materialize_view(spark, "stg_gold_price", star.STAGING_SQL)

    counts = [
        ("silver", spark.table("silver").count()),
        ("quarantine", landing.read_quarantine(spark, zone).count()),
        ("stg_gold_price", spark.table("stg_gold_price").count()),
        ("dim_date", spark.table("dim_date").count()),
        ("dim_time", spark.table("dim_time").count()),
        ("dim_currency", spark.table("dim_currency").count()),
        ("fact_gold_price", spark.table("fact_gold_price").count()),
    ]
    return spark.createDataFrame(counts, "object_name STRING, n_rows BIGINT")


def publish_quotes(
    spark: SparkSession,
    data_dir: str,
    kafka_options: dict[str, str] | None = None,
    topic_folder: str | None = None,
) -> DataFrame:
    """Encode every raw-zone tick as a topic message and send it.

    With ``kafka_options`` the messages go to Kafka; otherwise they are
    appended to a topic-dump folder. Fails, sending nothing, when a tick file
    is corrupt. Returns the messages (``path, value``).
    """
    messages = encode_ticks(inputs.file_ticks(spark, data_dir))
    staged = materialize(messages, "publish", "messages")
    if kafka_options:
        send_to_topic(staged, kafka_options)
    else:
        append_to_topic_folder(staged, topic_folder or fresh_path(spark, "topic"))
    return staged


def legacy_one_file_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land each decodable topic record as its own indented JSON file; return the files written."""
    folder = root or fresh_path(spark, "legacy_landing", "stream_data")
    records = landing.split_records(inputs.load_table(spark, data_dir, "quote_messages")).where("is_quote")
    written = land_one_file_each(records.select("msg_partition", "msg_offset", "msg_ts", "payload"), folder)
    return materialize(written, "legacy_landing", "files")


def silver_snapshot_isolation(
    spark: SparkSession,
    data_dir: str,
    run_ts1: datetime | str = DEFAULT_RUN_TS,
    run_ts2: datetime | str = SECOND_RUN_TS,
    table: str = "silver_snapshots",
) -> DataFrame:
    """Show that a reader of silver sees one whole version across a refresh.

    Silver is published at ``run_ts1``; a reader resolves the table; silver is
    published again at ``run_ts2``; a second reader resolves it. Returns, per
    reader, the ingestion stamps it sees with their row counts: the first
    reader sees only the first version, the second only the new one.
    """
    sinks.publish_table(inputs.silver_rows(spark, data_dir, run_ts1), table, partition_by=["year"])
    before = spark.table(table)
    sinks.publish_table(inputs.silver_rows(spark, data_dir, run_ts2), table, partition_by=["year"])
    after = spark.table(table)
    seen = before.withColumn("reader", F.lit("before_refresh")).unionByName(
        after.withColumn("reader", F.lit("after_refresh"))
    )
    return seen.groupBy("reader", "ingestion_timestamp").agg(F.count("*").alias("n_rows"))
