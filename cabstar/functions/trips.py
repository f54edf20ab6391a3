"""Derived trip columns: date parts, duration in minutes and trip type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARED_TRIP = "SharedTrip"
SOLO_TRIP = "SoloTrip"


def trip_date_parts(pickup: Column) -> list[Column]:
    """Year, month and day of month of the pickup time (NULL time gives NULLs)."""
    return [
        F.year(pickup).alias("TripYear"),
        F.month(pickup).alias("TripMonth"),
        F.dayofmonth(pickup).alias("TripDay"),
    ]


def trip_minutes(pickup: Column, dropoff: Column) -> Column:
    """Drop-off minus pickup in minutes, as a double rounded half away from zero.

    Each time is first cut to whole epoch seconds, so 29 s is 0.0, 30 s is 1.0
    and -30 s is -1.0. For zone-less timestamps the result does not depend on
    the session time zone.
    """
    seconds = F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)
    return F.round(seconds.cast("double") / F.lit(60.0))


def trip_type_rate_code(rate_code: Column, shared_code: int = 6) -> Column:
    """'SharedTrip' when the rate code is the group-ride code, else 'SoloTrip'."""
    return F.when(rate_code == F.lit(shared_code), F.lit(SHARED_TRIP)).otherwise(F.lit(SOLO_TRIP))


def trip_type_shared_flag(flag: Column, shared_value: int = 1) -> Column:
    """'SharedTrip' when the shared-ride flag is set, else 'SoloTrip' (NULL is solo)."""
    return F.when(flag == F.lit(shared_value), F.lit(SHARED_TRIP)).otherwise(F.lit(SOLO_TRIP))
