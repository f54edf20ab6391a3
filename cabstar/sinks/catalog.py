"""Catalog tables and views of the warehouse.

External tables keep their data at a given path; the catalog only points at
it. Appending to an external table first registers files already at the path,
because a catalog that has forgotten the table (a new process with an
in-memory catalog) would otherwise make ``saveAsTable`` replace those files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cabstar.session import shared_root


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is absent. The current database is not changed."""
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def ensure_managed_database(spark: SparkSession, database: str, root: str | None = None) -> None:
    """Create a database for managed tables if the catalog doesn't know it, in a new folder.

    A managed table can't take over a folder that an earlier, forgotten catalog filled, and that
    folder isn't ours to delete. The new folder lies under ``root``, or else under the shared folder of the
    application. With ``root``, a database that exists must lie there.
    """
    if not spark.catalog.databaseExists(database):
        folder = (root or shared_root(spark)).rstrip("/")
        ensure_database(spark, database, f"{folder}/{database}-{uuid.uuid4().hex[:8]}.db")
    elif root is not None:
        place = qualified_path(spark, database_location(spark, database))
        if not place.startswith(qualified_path(spark, root) + "/"):
            raise ValueError(f"database {database} lies in {place}, not under {root}")


def _table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system, so that two spellings of a place are equal."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _same_path(spark: SparkSession, a: str | None, b: str) -> bool:
    return a is not None and qualified_path(spark, a) == qualified_path(spark, b)


def same_location(spark: SparkSession, name: str, path: str) -> bool:
    """Whether catalog table ``name`` points at ``path``."""
    return _same_path(spark, _table_location(spark, name), path)


def path_has_data(spark: SparkSession, path: str) -> bool:
    """Whether parquet files already lie at ``path`` (a missing path has none)."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException:
        return False


def sink_external_overwrite(df: DataFrame, database: str, table: str, path: str) -> None:
    """Replace a whole external table (and the files at its path)."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(qualified(database, table))


def sink_external_append(df: DataFrame, database: str, table: str, path: str) -> list[str]:
    """Add rows to an external table, creating it if needed; never replace.

    Returns the data files this call added.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        if not same_location(spark, name, path):
            spark.sql(f"DROP TABLE {name}")
    before: set[str] = set()
    if path_has_data(spark, path):
        before = set(spark.read.parquet(path).inputFiles())
        if not spark.catalog.tableExists(f"{database}.{table}"):
            spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    df.write.mode("append").format("parquet").option("path", path).saveAsTable(name)
    spark.catalog.refreshTable(f"{database}.{table}")
    after = set(spark.read.parquet(path).inputFiles())
    return sorted(after - before)


def sink_managed_overwrite(df: DataFrame, database: str, table: str) -> None:
    """Replace a managed table; the catalog owns its location."""
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified(database, table))


def view_global(df: DataFrame, name: str) -> None:
    """Name a table for every session of the application (``global_temp.<name>``)."""
    df.createOrReplaceGlobalTempView(name)


def view_session(df: DataFrame, name: str) -> None:
    """Name a table for SQL in this session."""
    df.createOrReplaceTempView(name)
