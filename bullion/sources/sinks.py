"""Writers for the raw zone, the silver table and the warehouse tables.

Nothing here deletes data. A dataset is written once, into a folder that does
not exist yet, and "replacing" a table means publishing a new version: the
new version is written to its own folder and the table name, a catalog view
over that folder, is replaced in one metadata step. A reader resolves the
name once per query, so it sees either the old version or the new one, never
a mix; a write that fails leaves the published version untouched. Partitions
are discovered from the version's own folder, so years absent from a new
version are absent from the table. Superseded versions stay in place for
readers still scanning them; removing them is the operator's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bullion.session import fresh_path
from bullion.sources.store import TableStore


def replace_history_csv(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the prepared history in the store at ``root``, as CSV files with a header and no index; return it."""
    return TableStore(df.sparkSession, root, "csv").replace_table("historical", df, options={"header": "true"})


def replace_archive(df: DataFrame, root: str, format: str = "parquet") -> DataFrame:
    """Make ``df`` the history archive in the store at ``root`` and return it as stored."""
    return TableStore(df.sparkSession, root, format).replace_table("historical", df)


def write_silver(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write a whole silver table, partitioned by year, to a new folder.

    Rows are rebalanced on ``year`` first, which Spark splits further when one
    year is much larger than the rest, so no single task writes a hot year.
    To replace the silver table readers use, publish it with
    :func:`publish_table` (``partition_by=["year"]``): years absent from the
    new version are absent from the table.
    """
    balanced = df.hint("rebalance", "year")
    balanced.write.format(format).mode("errorifexists").partitionBy("year").save(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view."""
    return spark.table(name)


def publish_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the name to it.

    Returns the folder of the new version.
    """
    spark = df.sparkSession
    target = path or fresh_path(spark, "tables", name)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.format(format).mode("errorifexists").partitionBy(*partition_by)
    else:
        writer = df.write.format(format).mode("errorifexists")
    writer.save(target)
    if partition_by and spark.read.schema(df.schema).format(format).load(target).isEmpty():
        # Without partitions there are no files to read the schema from.
        target = fresh_path(spark, "tables", name)
        spark.createDataFrame([], df.schema).write.format(format).mode("errorifexists").save(target)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {format}.`{target}`")
    return target


def materialize_table(df: DataFrame, name: str, format: str = "parquet") -> DataFrame:
    """Create or replace table ``name`` from ``df`` and return the stored table."""
    publish_table(df, name, format=format)
    return df.sparkSession.table(name)


def materialize_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace the catalog view ``name``. It follows the tables that the query names when these are replaced."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
