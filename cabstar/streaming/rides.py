"""The ride stream: decode messages into raw rides, derive processed rides,
and write both through their own checkpointed sinks.

The transforms are plain DataFrame -> DataFrame functions, so the same code
runs on a streaming DataFrame and on a stored archive of messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstar.functions.events import decode_body, json_object, typed_ride
from cabstar.functions.trips import trip_type_rate_code
from cabstar.operators.cleaning import drop_columns, filter_passengers
from cabstar.operators.projections import expand_struct
from cabstar.schemas import RAW_RIDE_SCHEMA, RIDE_EVENT_FIELDS
from cabstar.sinks.catalog import view_session
from cabstar.streaming.source import Hub, stream_source

RIDE_COLUMNS = [name for name, _ in RIDE_EVENT_FIELDS]
PROCESSED_COLUMNS = [c for c in RIDE_COLUMNS if c != "RateCodeId"] + ["TripType"]

RAW_QUERY = "RawTaxiQuery"
PROCESSED_QUERY = "ProcessedTaxiQuery"
PROCESSED_VIEW = "ProcessedTaxiData"
ZONES_VIEW = "TaxiZones"
RAW_TRIGGER = "10 seconds"
PROCESSED_TRIGGER = "3 seconds"

CSV_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the CSV reader gives for quoted empty text, to tell it from NULL.
EMPTY_TEXT = "\u0001"


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages with the eight ride fields as columns, after the ``keep`` columns.

    The body is parsed once per message, then each field is taken with a check of its JSON type.
    The parsed object comes from a generator of one row, so filters on the fields do not parse the body again.
    """
    keep = list(keep or [])
    parsed = messages.select(*keep, F.explode(F.array(json_object(decode_body(F.col("body"))))).alias("__json"))
    return expand_struct(parsed.select(*keep, typed_ride(F.col("__json")).alias("__ride")), "__ride", keep)


def raw_rides(messages: DataFrame) -> DataFrame:
    """One typed row per message, nothing filtered; undecodable messages give all-NULL rows."""
    return decode_messages(messages)


def processed_rides(raw: DataFrame) -> DataFrame:
    """Rides with passengers, marked shared or solo by rate code, without the rate code."""
    typed = filter_passengers(raw, "PassengerCount").withColumn("TripType", trip_type_rate_code(F.col("RateCodeId"), 6))
    return drop_columns(typed, ["RateCodeId"])


def _start(
    sdf: DataFrame, name: str, fmt: str, path: str, checkpoint: str, trigger: str | None, available_now: bool,
    options: dict | None = None,
) -> StreamingQuery:
    writer = sdf.writeStream.queryName(name).format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.options(**(options or {}))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.outputMode("append").start()


def start_raw_sink(
    raw: DataFrame, path: str, checkpoint: str, trigger: str = RAW_TRIGGER, available_now: bool = False, name: str = RAW_QUERY
) -> StreamingQuery:
    """Append raw rides as CSV (no header, spaces kept) on a fixed trigger."""
    return _start(raw, name, "csv", path, checkpoint, trigger, available_now, CSV_SPACES)


def start_processed_sink(
    processed: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = PROCESSED_TRIGGER,
    available_now: bool = False,
    name: str = PROCESSED_QUERY,
) -> StreamingQuery:
    """Append processed rides as Parquet on a fixed trigger."""
    return _start(processed, name, "parquet", path, checkpoint, trigger, available_now)


def read_raw_output(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the raw CSV zone, read back with the eight-field schema.

    Texts come back as they were written: with line breaks, and empty text apart from NULL.
    """
    reader = spark.read.schema(RAW_RIDE_SCHEMA).options(multiLine=True, emptyValue=EMPTY_TEXT, **CSV_SPACES)
    texts = {name for name, kind in RIDE_EVENT_FIELDS if kind == "string"}
    return reader.csv(path).select(
        *(F.when(F.col(c) != EMPTY_TEXT, F.col(c)).when(F.col(c) == EMPTY_TEXT, "").alias(c) if c in texts else c
          for c in RIDE_COLUMNS)
    )


def start_ride_streams(
    spark: SparkSession,
    messages: DataFrame,
    zones: DataFrame,
    out_root: str,
    raw_trigger: str = RAW_TRIGGER,
    processed_trigger: str = PROCESSED_TRIGGER,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the raw and processed queries on one source; return both handles.

    Each query has its own checkpoint, reads the source for itself and may be
    at a different offset. The static zones table is named ``TaxiZones`` and
    the processed stream ``ProcessedTaxiData`` for SQL in this session.
    """
    root = out_root.rstrip("/")
    view_session(zones, ZONES_VIEW)
    raw = raw_rides(messages)
    processed = processed_rides(raw)
    view_session(processed, PROCESSED_VIEW)
    raw_q = start_raw_sink(raw, f"{root}/Raw", f"{root}/checkpointRaw", raw_trigger, available_now)
    processed_q = start_processed_sink(
        processed, f"{root}/Processed", f"{root}/checkpointProcessed", processed_trigger, available_now
    )
    return raw_q, processed_q


def start_hub_streams(
    spark: SparkSession, hubs: list[Hub], out_root: str, trigger: str = PROCESSED_TRIGGER, available_now: bool = False
) -> list[StreamingQuery]:
    """Start the processed query of every hub, each with an output folder and a checkpoint of its own."""
    root = out_root.rstrip("/")
    queries = []
    for hub in hubs:
        messages = stream_source(spark, hub.format, hub.options, hub.payload_column, hub.schema)
        queries.append(
            start_processed_sink(
                processed_rides(raw_rides(messages)), f"{root}/Processed/{hub.name}", f"{root}/checkpoints/{hub.name}",
                trigger, available_now, f"{PROCESSED_QUERY}-{hub.name}",
            )
        )
    return queries


def read_hub_rides(spark: SparkSession, hubs: list[Hub], out_root: str) -> DataFrame:
    """Processed rides of all hubs, with the hub's name first."""
    root = out_root.rstrip("/")
    parts = [
        spark.read.parquet(f"{root}/Processed/{hub.name}").select(F.lit(hub.name).alias("hub"), *PROCESSED_COLUMNS)
        for hub in hubs
    ]
    return reduce(DataFrame.unionByName, parts)


def finish(*queries: StreamingQuery) -> None:
    """Let each query process everything available, then stop it.

    A query started with an available-now trigger stops by itself.
    """
    for q in queries:
        if q.isActive:
            q.processAllAvailable()
        q.stop()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
