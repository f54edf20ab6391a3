"""Ride-stream jobs over stored broker messages (the ``ride_events`` table).

Each streaming job replays the stored messages through Structured Streaming
into its own checkpointed sink under a fresh folder, runs until every
available message is processed, stops, and returns what its sink holds.
Monitoring jobs that need exact distinct counts run as batch jobs over the
same messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.jobs.common import run_dir
from cabstar.sinks.catalog import view_session
from cabstar.sources.tables import read_table, table_path
from cabstar.streaming import monitors as Mo
from cabstar.streaming.keyed import read_keyed_table, start_keyed_aggregation
from cabstar.streaming.rides import (
    PROCESSED_QUERY,
    PROCESSED_VIEW,
    RAW_QUERY,
    finish,
    processed_rides,
    raw_rides,
    read_hub_rides,
    read_raw_output,
    start_hub_streams,
    start_processed_sink,
    start_raw_sink,
    start_ride_streams,
)
from cabstar.streaming.source import Hub, message_archive, message_archive_stream

EVENTS = "ride_events"


def _messages(spark: SparkSession, source_dir: str, table: str = EVENTS) -> DataFrame:
    return message_archive_stream(spark, table_path(source_dir, table))


def _append_and_read(spark: SparkSession, sdf: DataFrame, name: str, out: str | None) -> DataFrame:
    root = run_dir(spark, out, name).rstrip("/")
    q = (
        sdf.writeStream.queryName(f"{name}_{root.rsplit('-', 1)[-1]}")
        .format("parquet")
        .option("path", f"{root}/output")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finish(q)
    return spark.read.schema(sdf.schema).parquet(f"{root}/output")


def _keyed_and_read(spark: SparkSession, aggregated: DataFrame, keys: list[str], name: str, out: str | None) -> DataFrame:
    root = run_dir(spark, out, name).rstrip("/")
    q = start_keyed_aggregation(aggregated, f"{root}/changelog", f"{root}/checkpoint", f"{name}_{root.rsplit('-', 1)[-1]}")
    finish(q)
    return read_keyed_table(spark, f"{root}/changelog", aggregated.schema, keys)


def stream_raw_rides(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Every message decoded into one typed row, appended to the raw CSV zone."""
    root = run_dir(spark, out, "raw-rides").rstrip("/")
    q = start_raw_sink(raw_rides(_messages(spark, source_dir)), f"{root}/Raw", f"{root}/checkpointRaw")
    finish(q)
    return read_raw_output(spark, f"{root}/Raw")


def stream_processed_rides(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Decoded rides with passengers, marked shared or solo, appended to Parquet."""
    root = run_dir(spark, out, "processed-rides").rstrip("/")
    processed = processed_rides(raw_rides(_messages(spark, source_dir)))
    view_session(processed, PROCESSED_VIEW)
    q = start_processed_sink(processed, f"{root}/Processed", f"{root}/checkpointProcessed")
    finish(q)
    return spark.read.parquet(f"{root}/Processed")


def stream_rides(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Raw and processed queries on one source; rows in each output folder."""
    root = run_dir(spark, out, "ride-streams").rstrip("/")
    raw_q, processed_q = start_ride_streams(
        spark, _messages(spark, source_dir), read_table(spark, source_dir, "taxi_zones"), root
    )
    finish(raw_q, processed_q)
    counts = [
        read_raw_output(spark, f"{root}/Raw").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(RAW_QUERY).alias("query_name"), "rows"),
        spark.read.parquet(f"{root}/Processed")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(PROCESSED_QUERY).alias("query_name"), "rows"),
    ]
    return reduce(DataFrame.unionByName, counts)


TRIP_TYPE_COUNTS_QUERY = f"""SELECT TripType, count(*) AS rides, sum(PassengerCount) AS passengers
FROM {PROCESSED_VIEW} GROUP BY TripType"""


def stream_trip_type_counts(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """SQL over the processed stream view: running rides and passengers per trip type."""
    view_session(processed_rides(raw_rides(_messages(spark, source_dir))), PROCESSED_VIEW)
    counts = spark.sql(TRIP_TYPE_COUNTS_QUERY)
    return _keyed_and_read(spark, counts, ["TripType"], "trip-type-counts", out)


def stream_rides_with_zones(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Processed rides with borough and zone of their pickup location."""
    processed = processed_rides(raw_rides(_messages(spark, source_dir)))
    enriched = Mo.rides_with_zones(processed, read_table(spark, source_dir, "taxi_zones"))
    return _append_and_read(spark, enriched, "rides-with-zones", out)


def stream_dedup_rides(spark: SparkSession, source_dir: str, out: str | None = None, table: str = EVENTS) -> DataFrame:
    """Processed rides with redeliveries removed: one row per ride id."""
    return _keyed_and_read(spark, Mo.dedup_rides_agg(_messages(spark, source_dir, table)), ["Id"], "dedup-rides", out)


def stream_rides_by_zone_window(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Processed rides per pickup zone and 15-minute window, late rows included."""
    agg = Mo.zone_window_agg(_messages(spark, source_dir))
    return _keyed_and_read(spark, agg, ["PickupLocationId", "window_start"], "zone-windows", out)


def stream_late_rides(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Messages enqueued more than an hour after their pickup time."""
    return _append_and_read(spark, Mo.late_rides(_messages(spark, source_dir)), "late-rides", out)


def stream_bad_events_quarantine(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Messages without a usable ride id or pickup time, with their original text."""
    return _append_and_read(spark, Mo.bad_events(_messages(spark, source_dir)), "bad-events", out)


def stream_distinct_drivers_hourly_approx(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Approximate distinct drivers and cabs per pickup hour."""
    agg = Mo.distinct_drivers_hourly_agg(_messages(spark, source_dir))
    return _keyed_and_read(spark, agg, ["hour_start"], "drivers-hourly", out)


def stream_cab_last_position(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Per cab, its most recent pickup, kept as a keyed table fed by the stream."""
    agg = Mo.cab_last_position_agg(_messages(spark, source_dir))
    return _keyed_and_read(spark, agg, ["CabLicense"], "cab-positions", out)


def stream_partition_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broker partition: volume, redeliveries, lateness and undecodable messages."""
    return Mo.partition_health(message_archive(spark, table_path(source_dir, EVENTS)))


def driver_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and day: rides, passengers and zones from the processed rides."""
    return Mo.driver_daily_activity(message_archive(spark, table_path(source_dir, EVENTS)))


def rebuild_processed_from_raw(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Backfill: rebuild processed rides from the raw CSV zone into a Parquet folder."""
    root = run_dir(spark, out, "backfill").rstrip("/")
    q = start_raw_sink(raw_rides(_messages(spark, source_dir)), f"{root}/Raw", f"{root}/checkpointRaw", available_now=True)
    finish(q)
    rebuilt = processed_rides(read_raw_output(spark, f"{root}/Raw"))
    rebuilt.write.mode("overwrite").parquet(f"{root}/ProcessedBackfill")
    return spark.read.parquet(f"{root}/ProcessedBackfill")


def stream_rides_from_hubs(spark: SparkSession, hubs: list[Hub], out: str | None = None) -> DataFrame:
    """Processed rides of several message hubs, each read by its own format, options and payload column."""
    root = run_dir(spark, out, "hub-rides")
    finish(*start_hub_streams(spark, hubs, root, available_now=True))
    return read_hub_rides(spark, hubs, root)


def _int_field(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.{key}') AS INTEGER) END"


def _text_field(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


def _any_as_text(key: str) -> str:
    return f"json_extract_string(j, '$.{key}')"


_TIME_TEXT = _text_field("PickupTime")

DECODED_MESSAGES_SQL = f"""SELECT sequence_number, partition, enqueued_time, body,
  {_int_field('Id')} AS Id, {_int_field('VendorId')} AS VendorId,
  CASE WHEN regexp_matches({_TIME_TEXT}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?$')
       THEN TRY_CAST(replace(regexp_replace({_TIME_TEXT}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS PickupTime,
  {_any_as_text('CabLicense')} AS CabLicense, {_any_as_text('DriverLicense')} AS DriverLicense,
  {_int_field('PickupLocationId')} AS PickupLocationId, {_int_field('PassengerCount')} AS PassengerCount,
  {_int_field('RateCodeId')} AS RateCodeId
FROM (SELECT *, CASE WHEN json_valid(t) THEN t END AS j
      FROM (SELECT *, try(decode(body)) AS t FROM ride_events))"""

RAW_RIDES_SQL = f"""SELECT Id, VendorId, PickupTime, CabLicense, DriverLicense, PickupLocationId, PassengerCount, RateCodeId
FROM ({DECODED_MESSAGES_SQL})"""

_PROCESSED_SELECT = """Id, VendorId, PickupTime, CabLicense, DriverLicense, PickupLocationId, PassengerCount,
  CASE WHEN RateCodeId = 6 THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType"""

PROCESSED_WITH_SEQUENCE_SQL = f"""SELECT sequence_number, {_PROCESSED_SELECT}
FROM ({DECODED_MESSAGES_SQL}) WHERE PassengerCount > 0"""

PROCESSED_RIDES_SQL = f"""SELECT {_PROCESSED_SELECT} FROM ({DECODED_MESSAGES_SQL}) WHERE PassengerCount > 0"""

RIDE_OUTPUT_COUNTS_SQL = f"""SELECT 'RawTaxiQuery' AS query_name, count(*) AS rows FROM ride_events
UNION ALL SELECT 'ProcessedTaxiQuery', count(*) FROM ({PROCESSED_RIDES_SQL})"""

TRIP_TYPE_COUNTS_SQL = f"""SELECT TripType, count(*) AS rides, CAST(sum(PassengerCount) AS BIGINT) AS passengers
FROM ({PROCESSED_RIDES_SQL}) GROUP BY TripType"""

RIDES_WITH_ZONES_SQL = f"""SELECT p.*, z.Borough, z.Zone FROM ({PROCESSED_RIDES_SQL}) p
LEFT JOIN taxi_zones z ON p.PickupLocationId = z.LocationID"""

FIRST_DELIVERY_PER_RIDE_SQL = f"""SELECT Id, VendorId, PickupTime, CabLicense, DriverLicense, PickupLocationId, PassengerCount, TripType
FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY sequence_number) AS k
      FROM ({PROCESSED_WITH_SEQUENCE_SQL}) WHERE Id IS NOT NULL) WHERE k = 1"""

ZONE_WINDOW_COUNTS_SQL = f"""SELECT PickupLocationId, time_bucket(INTERVAL 15 MINUTE, PickupTime) AS window_start,
  time_bucket(INTERVAL 15 MINUTE, PickupTime) + INTERVAL 15 MINUTE AS window_end, count(*) AS rides,
  count(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_rides, CAST(sum(PassengerCount) AS BIGINT) AS passengers
FROM ({PROCESSED_RIDES_SQL}) WHERE PickupTime IS NOT NULL GROUP BY 1, 2"""

LATE_RIDES_SQL = f"""SELECT sequence_number, Id, PickupTime, enqueued_time,
  (epoch_us(enqueued_time) - epoch_us(PickupTime)) / 60000000.0 AS lag_minutes
FROM ({DECODED_MESSAGES_SQL})
WHERE PickupTime IS NOT NULL AND (epoch_us(enqueued_time) - epoch_us(PickupTime)) / 60000000.0 > 60"""

_ALL_NULL = " AND ".join(
    f"{c} IS NULL"
    for c in ("Id", "VendorId", "PickupTime", "CabLicense", "DriverLicense", "PickupLocationId", "PassengerCount", "RateCodeId")
)

BAD_EVENTS_SQL = f"""SELECT sequence_number, partition, enqueued_time, try(decode(body)) AS raw_text,
  CASE WHEN {_ALL_NULL} THEN 'unparsable' WHEN Id IS NULL THEN 'missing_id' ELSE 'bad_time' END AS reason
FROM ({DECODED_MESSAGES_SQL}) WHERE Id IS NULL OR PickupTime IS NULL"""

CAB_LAST_POSITION_SQL = f"""SELECT CabLicense, PickupTime, PickupLocationId, DriverLicense, Id, sequence_number FROM (
  SELECT *, row_number() OVER (PARTITION BY CabLicense ORDER BY PickupTime DESC, sequence_number DESC) AS k
  FROM ({DECODED_MESSAGES_SQL}) WHERE CabLicense IS NOT NULL AND PickupTime IS NOT NULL) WHERE k = 1"""

PARTITION_HEALTH_SQL = f"""SELECT partition, count(*) AS messages, count(DISTINCT body) AS distinct_bodies,
  count(*) FILTER (WHERE {_ALL_NULL}) AS undecodable,
  count(*) FILTER (WHERE PickupTime IS NOT NULL AND (epoch_us(enqueued_time) - epoch_us(PickupTime)) / 60000000.0 > 60) AS late,
  max((epoch_us(enqueued_time) - epoch_us(PickupTime)) / 60000000.0) AS max_lag_minutes,
  min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued
FROM ({DECODED_MESSAGES_SQL}) GROUP BY partition"""

DRIVER_DAILY_ACTIVITY_SQL = f"""WITH p AS (SELECT * FROM ({PROCESSED_WITH_SEQUENCE_SQL})
  WHERE DriverLicense IS NOT NULL AND PickupTime IS NOT NULL),
u AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY sequence_number) AS k
      FROM p WHERE Id IS NOT NULL) WHERE k = 1
      UNION ALL SELECT * FROM p WHERE Id IS NULL)
SELECT DriverLicense, CAST(PickupTime AS DATE) AS pickup_date, count(*) AS rides,
  CAST(sum(PassengerCount) AS BIGINT) AS passengers,
  count(DISTINCT PickupLocationId) AS zones, min(PickupTime) AS first_pickup, max(PickupTime) AS last_pickup
FROM u GROUP BY 1, 2"""

REBUILT_PROCESSED_RIDES_SQL = f"""SELECT Id, VendorId, date_trunc('millisecond', PickupTime) AS PickupTime,
  trim(CabLicense) AS CabLicense, trim(DriverLicense) AS DriverLicense, PickupLocationId, PassengerCount, TripType
FROM ({PROCESSED_RIDES_SQL})"""
