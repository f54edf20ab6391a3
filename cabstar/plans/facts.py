"""Cleaning of raw trip rows into fact rows, one transform for all three feeds.

The order of steps matters and is kept: filter, fill defaults, de-duplicate on
every input column, then project and derive. A row with a NULL payment type
therefore merges with its twin holding the default, while rows that differ
only in a column the fact does not keep (such as ``tip_amount``) both stay.
Nothing else is cleaned: negative durations and amounts, NULL times and trips
outside the file's month stay in the fact.

The only wide step is the de-duplication; it runs as a partial hash aggregate
before the shuffle, so repeated rows collapse map-side. Filters come first
and are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.trips import (
    trip_date_parts,
    trip_minutes,
    trip_type_rate_code,
    trip_type_shared_flag,
)
from cabstar.operators.cleaning import (
    conform_types,
    dedup_rows,
    drop_null_locations,
    fill_defaults,
    filter_distance,
    filter_passengers,
    first_failing_rule,
)
from cabstar.schemas import FHV, GREEN, METERED_COLUMN_TYPES, YELLOW, Feed

FILE_MONTH = "file_month"


def _month_filter(raw: DataFrame, month: str | None) -> DataFrame:
    if month is None:
        return raw
    return raw.where(F.col(FILE_MONTH) == F.lit(month))


def clean_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows that pass the feed's rules, with defaults filled, de-duplicated.

    All input columns are kept, so de-duplication compares every one of them.
    """
    df = raw
    if feed.positive_columns:
        df = filter_distance(filter_passengers(conform_types(df, METERED_COLUMN_TYPES)))
    df = drop_null_locations(df, [feed.pickup_location, feed.dropoff_location])
    df = fill_defaults(df, dict(feed.fill_defaults))
    return dedup_rows(df)


def project_fact(clean: DataFrame, feed: Feed, extra: list[str] | None = None) -> DataFrame:
    """Fact layout of cleaned rows; ``extra`` input columns are appended as they are."""
    if feed is FHV:
        return project_fhv(clean, extra)
    return project_metered(clean, feed, extra)


def _derived(feed: Feed, trip_type: Column) -> list[Column]:
    pickup, dropoff = F.col(feed.pickup), F.col(feed.dropoff)
    return trip_date_parts(pickup) + [
        trip_minutes(pickup, dropoff).alias("TripTimeInMinutes"),
        trip_type.alias("TripType"),
    ]


def project_metered(clean: DataFrame, feed: Feed, extra: list[str] | None = None) -> DataFrame:
    """Yellow or green layout: ten kept columns (eight renamed), then the derived ones.

    The rate code is used for the trip type and not kept.
    """
    cols = [
        F.col("VendorID"),
        F.col("passenger_count").alias("PassengerCount"),
        F.col("trip_distance").alias("TripDistance"),
        F.col(feed.pickup).alias("PickupTime"),
        F.col(feed.dropoff).alias("DropTime"),
        F.col(feed.pickup_location).alias("PickupLocationId"),
        F.col(feed.dropoff_location).alias("DropLocationId"),
        F.col("total_amount").alias("TotalAmount"),
        F.col("payment_type").alias("PaymentType"),
    ]
    trip_type = trip_type_rate_code(F.col(feed.shared_column), feed.shared_value)
    return clean.select(*cols, *_derived(feed, trip_type), *[F.col(c) for c in (extra or [])])


def project_fhv(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """For-hire layout: times, locations and the dispatching base (kept as it is), then
    the derived columns; the shared-ride flag gives the trip type and is not kept."""
    cols = [
        F.col(FHV.pickup).alias("PickupTime"),
        F.col(FHV.dropoff).alias("DropTime"),
        F.col(FHV.pickup_location).alias("PickupLocationId"),
        F.col(FHV.dropoff_location).alias("DropLocationId"),
        F.col("Dispatching_base_number").alias("BaseLicenseNumber"),
    ]
    trip_type = trip_type_shared_flag(F.col(FHV.shared_column), FHV.shared_value)
    return clean.select(*cols, *_derived(FHV, trip_type), *[F.col(c) for c in (extra or [])])


def fact_rows(raw: DataFrame, feed: Feed, month: str | None = None, extra: list[str] | None = None) -> DataFrame:
    """Fact rows of one feed: of month ``month``, or of every file month when None.

    Rows are de-duplicated within their file month, since ``file_month`` is one
    of the compared input columns.
    """
    return project_fact(clean_rows(_month_filter(raw, month), feed), feed, extra)


def yellow_fact(raw: DataFrame, month: str | None = None, extra: list[str] | None = None) -> DataFrame:
    return fact_rows(raw, YELLOW, month, extra)


def green_fact(raw: DataFrame, month: str | None = None, extra: list[str] | None = None) -> DataFrame:
    return fact_rows(raw, GREEN, month, extra)


def fhv_fact(raw: DataFrame, month: str | None = None, extra: list[str] | None = None) -> DataFrame:
    """For-hire fact rows; the raw rows are first cut to the seven declared columns."""
    declared = [
        "Pickup_DateTime",
        "DropOff_datetime",
        "PUlocationID",
        "DOlocationID",
        "SR_Flag",
        "Dispatching_base_number",
        "Dispatching_base_num",
    ]
    keep = declared + ([FILE_MONTH] if FILE_MONTH in raw.columns else [])
    return fact_rows(raw.select(*keep), FHV, month, extra)


def rejection_reason(feed: Feed) -> Column:
    """The first rule a raw row fails, in the order passengers, distance, location."""
    rules = []
    if feed.positive_columns:
        rules += [
            ("no_passengers", F.col("passenger_count") > 0),
            ("no_distance", F.col("trip_distance") > F.lit(0.0)),
        ]
    rules.append(
        (
            "missing_location",
            F.col(feed.pickup_location).isNotNull() & F.col(feed.dropoff_location).isNotNull(),
        )
    )
    return first_failing_rule(rules)


def unified_layout(yellow: DataFrame, green: DataFrame, fhv: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The three facts in one shared column layout, tagged by feed; ``extra`` columns are kept last."""
    extra = list(extra or [])
    metered_only = ["VendorID", "PassengerCount", "TripDistance", "TotalAmount", "PaymentType"]
    common = [
        "PickupTime",
        "DropTime",
        "PickupLocationId",
        "DropLocationId",
        "TripYear",
        "TripMonth",
        "TripDay",
        "TripTimeInMinutes",
        "TripType",
    ]

    def metered(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("feed"),
            *common,
            *metered_only,
            F.lit(None).cast("string").alias("BaseLicenseNumber"),
            *extra,
        )

    fhv_part = fhv.select(
        F.lit("fhv").alias("feed"),
        *common,
        F.lit(None).cast("int").alias("VendorID"),
        F.lit(None).cast("int").alias("PassengerCount"),
        F.lit(None).cast("double").alias("TripDistance"),
        F.lit(None).cast("double").alias("TotalAmount"),
        F.lit(None).cast("int").alias("PaymentType"),
        "BaseLicenseNumber",
        *extra,
    )
    return metered(yellow, "yellow").unionByName(metered(green, "green")).unionByName(fhv_part)


def metered_layout(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow and green fact rows tagged by feed."""
    return yellow.withColumn("feed", F.lit("yellow")).unionByName(green.withColumn("feed", F.lit("green")))
