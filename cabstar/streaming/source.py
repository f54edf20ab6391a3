"""Message sources for the ride stream.

The production source is a message broker read through any Spark streaming
format (``stream_source``). An archive of broker messages stored as parquet
(sequence number, partition, enqueue time, body) can be replayed through the
file source with ``message_archive_stream``.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstar.schemas import RIDE_MESSAGE_SCHEMA


@dataclass(frozen=True)
class Hub:
    """A message hub: how to read it and which column holds the payload. The options may hold secrets and are not shown."""

    name: str
    format: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    payload_column: str = "body"
    schema: StructType | None = None


def stream_source(
    spark: SparkSession,
    fmt: str,
    options: dict[str, str] | None = None,
    payload_column: str = "body",
    schema: StructType | None = None,
) -> DataFrame:
    """A streaming DataFrame from any broker format, with the payload named ``body``.

    Connection options are passed through and never logged. File-based
    sources (a landing folder) need ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    sdf = reader.load()
    if payload_column != "body":
        sdf = sdf.withColumnRenamed(payload_column, "body")
    return sdf


def message_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored broker messages (a parquet folder or a single parquet file) as a stream.

    The file source needs a folder; a single file is read through its parent
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(RIDE_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(RIDE_MESSAGE_SCHEMA).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single:
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def message_archive(spark: SparkSession, path: str) -> DataFrame:
    """The same stored messages as a batch DataFrame (for backfills and reports)."""
    return spark.read.schema(RIDE_MESSAGE_SCHEMA).parquet(path)
