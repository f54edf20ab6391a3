"""Stored parquet tables: one folder or file per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as parquet under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))
