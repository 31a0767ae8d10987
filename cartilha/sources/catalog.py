"""Register lake directories as external tables in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources import files
from cartilha.sources.lake import Lake


def ensure_database(lake: Lake, database: str) -> None:
    """Create the database if missing, in a dedicated directory because DROP DATABASE deletes it."""
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    location = _quote_location(lake.spark, lake.path("_catalog", database))
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def register_external_table(
    lake: Lake, table_name: str, path: str, schema: str, partition_by: Sequence[str]
) -> DataFrame:
    """Create or replace an external table over a Parquet directory and return it as a DataFrame.

    No files are copied, and dropping the table leaves them in place. Raises ValueError if a
    managed table has the same name, because dropping it would delete its data.

    Partitions are discovered from the directory rather than tracked in the catalog, so a new year
    needs no MSCK REPAIR TABLE. If the directory is inside the lake, jobs that overwrite it also
    refresh the table.
    """
    spark = lake.spark
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {table_name}")
    partition_columns = ", ".join(f"`{column}`" for column in partition_by)
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    location = _quote_location(spark, path)
    ddl_session = spark.newSession()
    ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    ddl_session.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {partition_clause} LOCATION {location}"
    )
    lake_root = f"{files.qualify_path(spark, lake.root)}/"
    qualified_path = files.qualify_path(spark, path)
    if qualified_path.startswith(lake_root):
        lake.note_name(table_name, qualified_path.removeprefix(lake_root))
    df = spark.table(table_name)
    # Invalidate the file listing that the session just cached, so later reads are not stale.
    spark.catalog.refreshTable(table_name)
    return df


def _quote_location(spark: SparkSession, path: str) -> str:
    escaped = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
