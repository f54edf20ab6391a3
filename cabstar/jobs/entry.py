"""The job launcher: run the warehouse, movie or stream job chosen by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.jobs import movies, streams, warehouse
from cabstar.schemas import MOVIES_TABLE
from cabstar.jobs.warehouse import WAREHOUSE_COUNTS_SQL

WAREHOUSE_SOURCE = "taxisource"
MOVIES_SOURCE = "sftp"
STREAM_SOURCE = "Streaming_data"


def run_job_entry(
    spark: SparkSession,
    source_dir: str,
    source_files: str = WAREHOUSE_SOURCE,
    processed_month: str | None = None,
    target_root: str | None = None,
) -> DataFrame:
    """Run the job named by ``source_files`` and report rows held by each output.

    'taxisource' loads the warehouse for ``processed_month``, 'sftp' loads the
    movie file and 'Streaming_data' runs both ride streams until all available
    input is processed. Any other name (case matters) runs nothing. Source
    options and connection details are never logged.
    """
    if source_files == WAREHOUSE_SOURCE:
        counts = warehouse.load_warehouse(spark, source_dir, processed_month, target_root)
        return counts.select(F.col("table_name").alias("target"), "row_count")
    if source_files == MOVIES_SOURCE:
        table = movies.load_movies(spark, source_dir, target_root)
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(MOVIES_TABLE).alias("target"), "row_count")
    if source_files == STREAM_SOURCE:
        counts = streams.stream_rides(spark, source_dir, target_root)
        return counts.select(F.col("query_name").alias("target"), F.col("rows").alias("row_count"))
    return spark.createDataFrame([], "target string, row_count bigint")


JOB_ENTRY_WAREHOUSE_SQL = f"SELECT table_name AS target, row_count FROM ({WAREHOUSE_COUNTS_SQL})"
