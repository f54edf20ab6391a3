"""Declared schemas, output layouts and the description of each trip feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Types of the metered (yellow and green) trip columns the fact load uses.
# Delivered text files are read with inferred types; any of these columns that
# arrives as text is converted to the type below (bad values become NULL).
METERED_COLUMN_TYPES = {
    "VendorID": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "RatecodeID": "int",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "int",
    "total_amount": "double",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
}

# For-hire trip files: columns bind by position, header names are ignored.
FHV_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("Pickup_DateTime", T.TimestampNTZType()),
        T.StructField("DropOff_datetime", T.TimestampNTZType()),
        T.StructField("PUlocationID", T.IntegerType()),
        T.StructField("DOlocationID", T.IntegerType()),
        T.StructField("SR_Flag", T.IntegerType()),
        T.StructField("Dispatching_base_number", T.StringType()),
        T.StructField("Dispatching_base_num", T.StringType()),
    ]
)

# The base registry as delivered: one multi-line JSON document with spaces in
# its top-level names and two nested structs.
FHV_BASES_JSON_SCHEMA = T.StructType(
    [
        T.StructField("License Number", T.StringType()),
        T.StructField("Entity Name", T.StringType()),
        T.StructField("Telephone Number", T.LongType()),
        T.StructField("SHL Endorsed", T.StringType()),
        T.StructField("Type of Base", T.StringType()),
        T.StructField(
            "Address",
            T.StructType(
                [
                    T.StructField("Building", T.StringType()),
                    T.StructField("Street", T.StringType()),
                    T.StructField("City", T.StringType()),
                    T.StructField("State", T.StringType()),
                    T.StructField("Postcode", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "GeoLocation",
            T.StructType(
                [
                    T.StructField("Latitude", T.StringType()),
                    T.StructField("Longitude", T.StringType()),
                    T.StructField("Location", T.StringType()),
                ]
            ),
        ),
    ]
)

# The eight fields of one ride message, with their types.
RIDE_EVENT_FIELDS = [
    ("Id", "int"),
    ("VendorId", "int"),
    ("PickupTime", "timestamp"),
    ("CabLicense", "string"),
    ("DriverLicense", "string"),
    ("PickupLocationId", "int"),
    ("PassengerCount", "int"),
    ("RateCodeId", "int"),
]

_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType(), "timestamp": T.TimestampType()}

RAW_RIDE_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in RIDE_EVENT_FIELDS])

# Messages as a broker delivers them: payload bytes plus broker metadata.
RIDE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("enqueued_time", T.TimestampNTZType()),
        T.StructField("body", T.BinaryType()),
    ]
)

METERED_FACT_COLUMNS = [
    "VendorID",
    "PassengerCount",
    "TripDistance",
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "TotalAmount",
    "PaymentType",
    "TripYear",
    "TripMonth",
    "TripDay",
    "TripTimeInMinutes",
    "TripType",
]

FHV_FACT_COLUMNS = [
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "BaseLicenseNumber",
    "TripYear",
    "TripMonth",
    "TripDay",
    "TripTimeInMinutes",
    "TripType",
]

FHV_BASES_DIM_COLUMNS = [
    "BaseLicenseNumber",
    "EntityName",
    "TelephoneNumber",
    "ShlEndorsed",
    "BaseType",
    "AddressBuilding",
    "AddressStreet",
    "AddressCity",
    "AddressState",
    "AddressPostCode",
    "GeoLocationLatitude",
    "GeoLocationLongitude",
    "GeoLocationLocation",
]

MOVIE_COLUMNS = ["movie", "title", "genres", "year", "Rating"]

WAREHOUSE_DATABASE = "TaxiServiceWarehouse"
MOVIES_DATABASE = "adb_sftp_source"
MOVIES_TABLE = "Movies_DB"


@dataclass(frozen=True)
class Feed:
    """How one trip feed is cleaned and where its fact table lives."""

    name: str
    table: str
    fact_path: str
    pickup: str
    dropoff: str
    pickup_location: str
    dropoff_location: str
    positive_columns: tuple[str, ...]
    fill_defaults: tuple[tuple[str, int], ...]
    shared_column: str
    shared_value: int
    write_mode: str


YELLOW = Feed(
    name="yellow",
    table="FactYellowTaxiTripData",
    fact_path="Facts/YellowTaxiFact.parquet",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    positive_columns=("passenger_count", "trip_distance"),
    fill_defaults=(("payment_type", 5), ("RatecodeID", 1)),
    shared_column="RatecodeID",
    shared_value=6,
    write_mode="append",
)

GREEN = Feed(
    name="green",
    table="FactGreenTaxiTripData",
    fact_path="Facts/GreenTaxiFact.parquet",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_location="PULocationID",
    dropoff_location="DOLocationID",
    positive_columns=("passenger_count", "trip_distance"),
    fill_defaults=(("payment_type", 5), ("RatecodeID", 1)),
    shared_column="RatecodeID",
    shared_value=6,
    write_mode="overwrite",
)

FHV = Feed(
    name="fhv",
    table="FactFhvTaxiTripData",
    fact_path="Facts/FhvTaxiFact.parquet",
    pickup="Pickup_DateTime",
    dropoff="DropOff_datetime",
    pickup_location="PUlocationID",
    dropoff_location="DOlocationID",
    positive_columns=(),
    fill_defaults=(),
    shared_column="SR_Flag",
    shared_value=1,
    write_mode="overwrite",
)

FEEDS = {f.name: f for f in (YELLOW, GREEN, FHV)}

# Dimension tables: catalog name and path under the warehouse root.
DIMENSIONS = {
    "payment_types": ("DimPaymentTypes", "Dimensions/PaymentTypesDimension.parquet"),
    "fhv_bases": ("DimFHVBases", "Dimensions/FHVBasesDimension.parquet"),
    "rate_codes": ("DimRateCodes", "Dimensions/RateCodesDimension.parquet"),
    "taxi_zones": ("DimTaxiZones", "Dimensions/TaxiZonesDimension.parquet"),
}
