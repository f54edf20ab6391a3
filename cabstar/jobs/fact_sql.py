"""DuckDB SQL for fact rows, shared by the SQL checks of the jobs.

These statements restate the fact rules in SQL over the delivered tables
(registered as views under their names). They serve as an independent check
of the Spark jobs; every fact query keeps ``file_month``.
"""

from __future__ import annotations


def _minutes(pickup: str, dropoff: str) -> str:
    return (
        f"round(date_diff('second', date_trunc('second', {pickup}), date_trunc('second', {dropoff})) / 60) + 0.0"
    )


def _date_parts(pickup: str) -> str:
    return (
        f"CAST(year({pickup}) AS INTEGER) AS TripYear, CAST(month({pickup}) AS INTEGER) AS TripMonth, "
        f"CAST(day({pickup}) AS INTEGER) AS TripDay"
    )


def _metered(table: str, prefix: str) -> str:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    return f"""SELECT VendorID, passenger_count AS PassengerCount, trip_distance AS TripDistance,
  {pickup} AS PickupTime, {dropoff} AS DropTime, PULocationID AS PickupLocationId,
  DOLocationID AS DropLocationId, total_amount AS TotalAmount, payment_type AS PaymentType,
  {_date_parts(pickup)}, {_minutes(pickup, dropoff)} AS TripTimeInMinutes,
  CASE WHEN RatecodeID = 6 THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType, file_month
FROM (SELECT DISTINCT * REPLACE (coalesce(payment_type, 5) AS payment_type, coalesce(RatecodeID, 1) AS RatecodeID)
      FROM {table}
      WHERE passenger_count > 0 AND trip_distance > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)"""


YELLOW_FACTS_SQL = _metered("yellow_trips", "tpep")
GREEN_FACTS_SQL = _metered("green_trips", "lpep")

FHV_FACTS_SQL = f"""SELECT Pickup_DateTime AS PickupTime, DropOff_datetime AS DropTime,
  PUlocationID AS PickupLocationId, DOlocationID AS DropLocationId,
  Dispatching_base_number AS BaseLicenseNumber, {_date_parts('Pickup_DateTime')},
  {_minutes('Pickup_DateTime', 'DropOff_datetime')} AS TripTimeInMinutes,
  CASE WHEN SR_Flag = 1 THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType, file_month
FROM (SELECT DISTINCT Pickup_DateTime, DropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
        Dispatching_base_number, Dispatching_base_num, file_month
      FROM fhv_trips WHERE PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL)"""

METERED_FACTS_SQL = f"""SELECT 'yellow' AS feed, * FROM ({YELLOW_FACTS_SQL})
UNION ALL SELECT 'green' AS feed, * FROM ({GREEN_FACTS_SQL})"""

UNIFIED_FACTS_SQL = f"""SELECT 'yellow' AS feed, PickupTime, DropTime, PickupLocationId, DropLocationId, TripYear,
  TripMonth, TripDay, TripTimeInMinutes, TripType, VendorID, PassengerCount, TripDistance, TotalAmount,
  PaymentType, CAST(NULL AS VARCHAR) AS BaseLicenseNumber, file_month FROM ({YELLOW_FACTS_SQL})
UNION ALL
SELECT 'green', PickupTime, DropTime, PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay,
  TripTimeInMinutes, TripType, VendorID, PassengerCount, TripDistance, TotalAmount, PaymentType,
  CAST(NULL AS VARCHAR), file_month FROM ({GREEN_FACTS_SQL})
UNION ALL
SELECT 'fhv', PickupTime, DropTime, PickupLocationId, DropLocationId, TripYear, TripMonth, TripDay,
  TripTimeInMinutes, TripType, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE),
  CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER), BaseLicenseNumber, file_month FROM ({FHV_FACTS_SQL})"""

METERED_FACT_SELECT = (
    "VendorID, PassengerCount, TripDistance, PickupTime, DropTime, PickupLocationId, DropLocationId, "
    "TotalAmount, PaymentType, TripYear, TripMonth, TripDay, TripTimeInMinutes, TripType"
)
FHV_FACT_SELECT = (
    "PickupTime, DropTime, PickupLocationId, DropLocationId, BaseLicenseNumber, TripYear, TripMonth, "
    "TripDay, TripTimeInMinutes, TripType"
)


def latest_month_of(table: str) -> str:
    return f"(SELECT max(file_month) FROM {table})"
