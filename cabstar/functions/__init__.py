"""Column expressions built from Spark's own functions (no Python UDFs)."""

from cabstar.functions.events import (
    decode_body,
    iso_utc_timestamp,
    ntz_as_utc,
    parse_ride_event,
    utc_date,
    utc_hour_start,
)
from cabstar.functions.trips import (
    trip_date_parts,
    trip_minutes,
    trip_type_rate_code,
    trip_type_shared_flag,
)

__all__ = [
    "decode_body",
    "iso_utc_timestamp",
    "ntz_as_utc",
    "parse_ride_event",
    "trip_date_parts",
    "trip_minutes",
    "trip_type_rate_code",
    "trip_type_shared_flag",
    "utc_date",
    "utc_hour_start",
]
