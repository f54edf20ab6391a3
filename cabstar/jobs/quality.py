"""Data-quality jobs: rejected rows, load accounting, stray months and registry checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cabstar.jobs.common import feed_inputs, latest_month, run_dir
from cabstar.plans import quality as Q
from cabstar.schemas import FEEDS, YELLOW
from cabstar.sources.tables import read_table


def quarantine_rejected_trips(
    spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Raw yellow rows of a month that the fact load rejects, with the reason.

    The rows are written to ``Quarantine/YellowTaxiRejects.parquet`` beside the
    facts under the warehouse root (the month's part replaced) and read back.
    """
    month = month or latest_month(spark, source_dir, "yellow_trips")
    root = run_dir(spark, warehouse, "warehouse").rstrip("/")
    rejected = Q.rejected_trips(read_table(spark, source_dir, "yellow_trips"), YELLOW, month)
    path = f"{root}/Quarantine/YellowTaxiRejects.parquet"
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_month")
        .parquet(path)
    )
    stored = spark.read.schema(rejected.schema).parquet(path)
    return stored.where(stored.file_month == month).select(*rejected.columns)


QUARANTINE_REJECTED_TRIPS_SQL = """SELECT *, CASE
    WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'no_passengers'
    WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'no_distance'
    ELSE 'missing_location' END AS reject_reason
FROM yellow_trips
WHERE file_month = (SELECT max(file_month) FROM yellow_trips)
  AND (passenger_count IS NULL OR passenger_count <= 0 OR trip_distance IS NULL OR trip_distance <= 0
       OR PULocationID IS NULL OR DOLocationID IS NULL)"""


def trip_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and file month: input rows, rejections, duplicates removed and rows kept."""
    raw = feed_inputs(spark, source_dir)
    parts = [Q.trip_quality_report(raw[name], FEEDS[name]) for name in ("yellow", "green", "fhv")]
    return reduce(DataFrame.unionByName, parts)


def _quality_sql(table: str, prefix: str | None) -> str:
    if prefix:
        pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
        reason = """CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'no_passengers'
            WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'no_distance'
            WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 'missing_location' END"""
        cols = "* REPLACE (coalesce(payment_type, 5) AS payment_type, coalesce(RatecodeID, 1) AS RatecodeID)"
        feed = "yellow" if prefix == "tpep" else "green"
    else:
        pickup, dropoff = "Pickup_DateTime", "DropOff_datetime"
        reason = "CASE WHEN PUlocationID IS NULL OR DOlocationID IS NULL THEN 'missing_location' END"
        cols = ("Pickup_DateTime, DropOff_datetime, PUlocationID, DOlocationID, SR_Flag, "
                "Dispatching_base_number, Dispatching_base_num, file_month")
        feed = "fhv"
    minutes = f"round(date_diff('second', date_trunc('second', {pickup}), date_trunc('second', {dropoff})) / 60)"
    return f"""SELECT '{feed}' AS feed, file_month, CAST(sum(n) AS BIGINT) AS input_rows,
  CAST(coalesce(sum(n) FILTER (WHERE r = 'no_passengers'), 0) AS BIGINT) AS rejected_passengers,
  CAST(coalesce(sum(n) FILTER (WHERE r = 'no_distance'), 0) AS BIGINT) AS rejected_distance,
  CAST(coalesce(sum(n) FILTER (WHERE r = 'missing_location'), 0) AS BIGINT) AS rejected_location,
  CAST(coalesce(sum(n - 1) FILTER (WHERE r IS NULL), 0) AS BIGINT) AS duplicates_removed,
  count(*) FILTER (WHERE r IS NULL) AS output_rows,
  count(*) FILTER (WHERE r IS NULL AND {minutes} < 0) AS negative_duration,
  count(*) FILTER (WHERE r IS NULL AND ({pickup} IS NULL OR strftime({pickup}, '%Y%m') <> file_month)) AS outside_month
FROM (SELECT *, count(*) AS n FROM (SELECT {cols}, {reason} AS r FROM {table}) GROUP BY ALL)
GROUP BY file_month"""


TRIP_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"({_quality_sql(t, p)})" for t, p in (("yellow_trips", "tpep"), ("green_trips", "lpep"), ("fhv_trips", None))
)


def out_of_month_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows whose pickup falls outside the month of their file."""
    raw = feed_inputs(spark, source_dir)
    parts = [Q.out_of_month_rows(raw[name], FEEDS[name]) for name in ("yellow", "green", "fhv")]
    return reduce(DataFrame.unionByName, parts)


OUT_OF_MONTH_TRIPS_SQL = " UNION ALL ".join(
    f"""(SELECT '{feed}' AS feed, file_month, strftime({col}, '%Y%m') AS pickup_month, count(*) AS rows
  FROM {table} WHERE {col} IS NULL OR strftime({col}, '%Y%m') <> file_month GROUP BY ALL)"""
    for feed, table, col in (
        ("yellow", "yellow_trips", "tpep_pickup_datetime"),
        ("green", "green_trips", "lpep_pickup_datetime"),
        ("fhv", "fhv_trips", "Pickup_DateTime"),
    )
)


def validate_fhv_bases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows of for-hire bases that break basic data rules."""
    return Q.validate_fhv_bases(read_table(spark, source_dir, "fhv_bases"))


VALIDATE_FHV_BASES_SQL = r"""WITH b AS (SELECT *, count(*) OVER (PARTITION BY license_number) AS copies FROM fhv_bases),
i AS (
  SELECT license_number, 'duplicate_license' AS issue FROM b WHERE copies > 1
  UNION ALL SELECT license_number, 'missing_name' FROM b WHERE entity_name IS NULL OR trim(entity_name) = ''
  UNION ALL SELECT license_number, 'missing_phone' FROM b WHERE telephone_number IS NULL
  UNION ALL SELECT license_number, 'missing_address' FROM b WHERE Address IS NULL
  UNION ALL SELECT license_number, 'bad_coordinates' FROM b WHERE NOT coalesce(
    GeoLocation IS NOT NULL
    AND regexp_matches(GeoLocation.Latitude, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$')
    AND regexp_matches(GeoLocation.Longitude, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$')
    AND abs(TRY_CAST(trim(GeoLocation.Latitude) AS DOUBLE)) <= 90
    AND abs(TRY_CAST(trim(GeoLocation.Longitude) AS DOUBLE)) <= 180, false))
SELECT license_number AS license, issue FROM i"""


DIMENSION_KEYS = [
    ("payment_types", "PaymentTypeID", "PaymentType"),
    ("rate_codes", "RateCodeID", "RateCode"),
    ("taxi_zones", "LocationID", "Zone"),
]


def validate_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows with a NULL or repeated key, or a missing name, before they are loaded."""
    parts = [Q.validate_dimension(read_table(spark, source_dir, t), t, k, n) for t, k, n in DIMENSION_KEYS]
    return reduce(DataFrame.unionByName, parts)


VALIDATE_DIMENSIONS_SQL = " UNION ALL ".join(
    f"""(WITH d AS (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})
  SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key, 'null_key' AS issue FROM d WHERE {key} IS NULL
  UNION ALL SELECT '{table}', CAST({key} AS VARCHAR), 'duplicate_key' FROM d WHERE {key} IS NOT NULL AND copies > 1
  UNION ALL SELECT '{table}', CAST({key} AS VARCHAR), 'missing_name' FROM d WHERE {name} IS NULL OR trim({name}) = '')"""
    for table, key, name in DIMENSION_KEYS
)
