"""Session helpers: a configured local session and the shared working folder.

Jobs that write intermediate tables, raw zones or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``, which all
executors can reach, so a lost executor never takes state with it. The setting
is read from the session; only a local session without it gets a fresh
scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*",
    app: str = "bullion",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """A local session in UTC with adaptive execution and no web UI.

    ``settings`` adds or overrides configuration, for example
    :data:`SCALE_SETTINGS` when the session runs on a cluster.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (settings or {}).items():
        spark = spark.config(key, value)
    spark = spark.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


# Settings for large inputs on a cluster: adaptive shuffles sized by data,
# skew splitting, larger scan splits and a state store that spills to disk.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new scratch folder, which is
    then registered as its checkpoint folder; a cluster session must name one.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current or None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bullion-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    return "/".join([shared_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared working folder."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared path and read it back.

    This cuts the lineage of iterative or reused plans, survives the loss of
    any executor, and gives Catalyst the real size of the result for its join
    strategy, which a cached or in-memory plan does not.
    """
    spark = df.sparkSession
    path = fresh_path(spark, *(parts or ("materialized",)))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
