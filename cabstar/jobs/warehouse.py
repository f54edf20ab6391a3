"""Warehouse jobs: fact and dimension loads into database TaxiServiceWarehouse.

``month`` is the file month (``yyyyMM``) to load; by default the newest month
delivered. ``warehouse`` is the warehouse root folder; by default a fresh
folder under the application's shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cabstar.jobs.common import feed_inputs, latest_month, read_inputs, run_dir
from cabstar.jobs.fact_sql import (
    FHV_FACT_SELECT,
    FHV_FACTS_SQL,
    GREEN_FACTS_SQL,
    METERED_FACT_SELECT,
    UNIFIED_FACTS_SQL,
    YELLOW_FACTS_SQL,
    latest_month_of,
)
from cabstar.plans import warehouse as wh
from cabstar.plans.facts import unified_layout
from cabstar.plans.movies import load_movies
from cabstar.schemas import (
    DIMENSIONS,
    FEEDS,
    FHV_BASES_JSON_SCHEMA,
    FHV_TRIP_SCHEMA,
    MOVIES_DATABASE,
    MOVIES_TABLE,
    WAREHOUSE_DATABASE,
    YELLOW,
)
from cabstar.sinks.catalog import ensure_managed_database, qualified, sink_managed_overwrite
from cabstar.sources.files import (
    scan_csv_glob,
    scan_csv_inferred,
    scan_csv_table,
    scan_json_lines,
    scan_json_multiline,
    scan_text_month,
)
from cabstar.sources.tables import read_table

DIMENSION_TABLES = ["payment_types", "fhv_bases", "rate_codes", "taxi_zones"]


def load_yellow_fact(spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Append one month of yellow trips to the yellow fact; returns the rows written."""
    month = month or latest_month(spark, source_dir, "yellow_trips")
    raw = read_table(spark, source_dir, "yellow_trips")
    return wh.load_yellow_fact(spark, raw, month, run_dir(spark, warehouse, "warehouse"))


def load_green_fact(spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Replace the green fact with one month of green trips; returns the table."""
    month = month or latest_month(spark, source_dir, "green_trips")
    raw = read_table(spark, source_dir, "green_trips")
    return wh.load_green_fact(spark, raw, month, run_dir(spark, warehouse, "warehouse"))


def load_fhv_fact(spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Replace the for-hire fact with one month of for-hire trips; returns the table."""
    month = month or latest_month(spark, source_dir, "fhv_trips")
    raw = read_table(spark, source_dir, "fhv_trips")
    return wh.load_fhv_fact(spark, raw, month, run_dir(spark, warehouse, "warehouse"))


def load_facts(spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None) -> DataFrame:
    """For-hire, green and yellow loads of one month; rows held by each table."""
    month = month or latest_month(spark, source_dir)
    return wh.load_facts(spark, feed_inputs(spark, source_dir), month, run_dir(spark, warehouse, "warehouse"))


def load_payment_types_dim(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reload the payment types dimension in full, as delivered."""
    return wh.load_dimension(spark, "payment_types", read_table(spark, source_dir, "payment_types"), run_dir(spark, warehouse, "warehouse"))


def load_rate_codes_dim(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reload the rate codes dimension in full, as delivered (its own table)."""
    return wh.load_dimension(spark, "rate_codes", read_table(spark, source_dir, "rate_codes"), run_dir(spark, warehouse, "warehouse"))


def load_taxi_zones_dim(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reload the zones dimension in full, as delivered."""
    return wh.load_dimension(spark, "taxi_zones", read_table(spark, source_dir, "taxi_zones"), run_dir(spark, warehouse, "warehouse"))


def load_fhv_bases_dim(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reload the for-hire base registry, flattened into 13 columns."""
    return wh.load_dimension(spark, "fhv_bases", read_table(spark, source_dir, "fhv_bases"), run_dir(spark, warehouse, "warehouse"))


def load_dimensions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """All four dimensions reloaded in full; rows held by each table."""
    inputs = read_inputs(spark, source_dir, DIMENSION_TABLES)
    return wh.load_dimensions(spark, inputs, run_dir(spark, warehouse, "warehouse"))


def load_warehouse(spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Dimensions, then the three facts of one month; rows held by each of the seven tables."""
    month = month or latest_month(spark, source_dir)
    inputs = read_inputs(spark, source_dir, DIMENSION_TABLES)
    inputs.update(feed_inputs(spark, source_dir))
    return wh.load_warehouse(spark, inputs, month, run_dir(spark, warehouse, "warehouse"))


def rerun_yellow_fact_append(
    spark: SparkSession, source_dir: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load a yellow month, forget the catalog entry, load it again; the table keeps both loads.

    A new process with an in-memory catalog starts without the table; the
    second load must register the files already at the path before appending.
    """
    month = month or latest_month(spark, source_dir, "yellow_trips")
    root = run_dir(spark, warehouse, "warehouse")
    raw = read_table(spark, source_dir, "yellow_trips")
    wh.load_yellow_fact(spark, raw, month, root)
    wh.forget_table(spark, YELLOW.table)
    wh.load_yellow_fact(spark, raw, month, root)
    return spark.table(qualified(WAREHOUSE_DATABASE, YELLOW.table))


def load_trip_files(spark: SparkSession, templates: dict[str, str], month: str, warehouse: str | None = None) -> DataFrame:
    """Load one month of the three feeds from delivered text files into the three fact tables.

    ``templates`` has a path for each of ``yellow``, ``green`` (tab-delimited) and ``fhv``
    (comma-delimited, any number of files), with ``{month}`` where the month stands. Returns
    the loaded rows in the layout shared by the feeds.
    """
    root = run_dir(spark, warehouse, "warehouse")
    raw = {feed: scan_text_month(spark, templates[feed], month) for feed in ("yellow", "green")}
    raw["fhv"] = scan_csv_glob(spark, templates["fhv"], month, FHV_TRIP_SCHEMA)
    stored = {feed: wh.load_fact(spark, raw[feed], FEEDS[feed], None, root) for feed in ("fhv", "green", "yellow")}
    return unified_layout(stored["yellow"], stored["green"], stored["fhv"])


REFERENCE_CSV_SCHEMAS = {
    "taxi_zones": "LocationID int, Borough string, Zone string, service_zone string",
    "movies": "movie bigint, title string, genres string, year int, Rating double, studio string",
}


def load_reference_files(spark: SparkSession, files: dict[str, str], warehouse: str | None = None) -> DataFrame:
    """Load the four dimensions and the movie table from delivered JSON and CSV files.

    ``files`` has the path of payment_types and rate_codes (a JSON object per line), fhv_bases
    (one JSON array) and taxi_zones and movies (CSV with a header). Returns how many rows of
    each loaded table have each value in each column: table_name, column_name, value, row_count.
    """
    root = run_dir(spark, warehouse, "warehouse")
    inputs = {name: scan_json_lines(spark, files[name]) for name in ("payment_types", "rate_codes")}
    inputs["fhv_bases"] = scan_json_multiline(spark, files["fhv_bases"], FHV_BASES_JSON_SCHEMA)
    inputs |= {name: scan_csv_table(spark, files[name], schema) for name, schema in REFERENCE_CSV_SCHEMAS.items()}
    tables = {DIMENSIONS[name][0]: wh.load_dimension(spark, name, inputs[name], root) for name in DIMENSION_TABLES}
    tables[MOVIES_TABLE] = load_movies(spark, inputs["movies"], warehouse)
    return reduce(DataFrame.unionByName, (wh.value_counts(table, name) for name, table in tables.items()))


def load_landed_files(spark: SparkSession, files: dict[str, str], warehouse: str | None = None) -> DataFrame:
    """Load comma-delimited files of any columns into managed tables, with types found from the values.

    ``files`` has the path of each table. The tables replace earlier ones in the database of delivered
    files; the caller's current database stays as it is. Returns a profile of every column.
    """
    ensure_managed_database(spark, MOVIES_DATABASE, warehouse)
    profiles = []
    for name, path in files.items():
        sink_managed_overwrite(scan_csv_inferred(spark, path), MOVIES_DATABASE, name)
        profiles.append(wh.column_profile(spark.table(qualified(MOVIES_DATABASE, name)), name, {"timestamp_ntz": "timestamp"}))
    return reduce(DataFrame.unionByName, profiles)


def delivered_months(spark: SparkSession, source_dir: str, table: str = "yellow_trips") -> list[str]:
    """File months present in a trip table, in order (a handful of values)."""
    rows = read_table(spark, source_dir, table).select("file_month").distinct().orderBy("file_month").collect()
    return [r[0] for r in rows]


def replace_fact_month(
    spark: SparkSession, source_dir: str, months: list[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load a sequence of yellow months into a table partitioned by load month.

    Each load replaces only its own month. By default every delivered month is
    loaded in order and then the earliest month is loaded again, which must
    leave the table unchanged.
    """
    if months is None:
        delivered = delivered_months(spark, source_dir)
        months = delivered + delivered[:1]
    root = run_dir(spark, warehouse, "warehouse")
    raw = read_table(spark, source_dir, "yellow_trips")
    table = None
    for m in months:
        table = wh.replace_fact_month(spark, raw, YELLOW, m, root)
    return table


def load_fact_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the facts of every delivered month of the three feeds, partitioned by load month.

    Each feed is cleaned once and written with dynamic partition overwrite, so
    reloading a month replaces only that month. Returns the stored rows of the
    three feeds in one layout, with the feed and load month; reports can be run
    over these stored facts instead of the raw trips.
    """
    root = run_dir(spark, warehouse, "warehouse")
    raw = feed_inputs(spark, source_dir)
    stored = {name: wh.store_fact_history(spark, raw[name], FEEDS[name], root) for name in ("yellow", "green", "fhv")}
    return unified_layout(stored["yellow"], stored["green"], stored["fhv"], extra=["LoadMonth"])


AUDITED_MONTHS = ("202401", "202402", "202401")


def fact_load_audit_history(
    spark: SparkSession, source_dir: str, months: tuple[str, ...] = AUDITED_MONTHS, warehouse: str | None = None
) -> DataFrame:
    """Load the three facts of each month in turn; returns the lasting audit table, a row per load."""
    root = run_dir(spark, warehouse, "warehouse")
    raw = feed_inputs(spark, source_dir)
    delivered = {feed: wh.delivered_rows(rows, FEEDS[feed], months) for feed, rows in raw.items()}
    audit = None
    for month in months:
        for feed in ("fhv", "green", "yellow"):
            audit = wh.audited_load(spark, raw[feed], FEEDS[feed], month, root, delivered[feed][month])
    return audit


YELLOW_FACT_OF_LATEST_MONTH_SQL = (
    f"SELECT {METERED_FACT_SELECT} FROM ({YELLOW_FACTS_SQL}) WHERE file_month = {latest_month_of('yellow_trips')}"
)
GREEN_FACT_OF_LATEST_MONTH_SQL = (
    f"SELECT {METERED_FACT_SELECT} FROM ({GREEN_FACTS_SQL}) WHERE file_month = {latest_month_of('green_trips')}"
)
FHV_FACT_OF_LATEST_MONTH_SQL = (
    f"SELECT {FHV_FACT_SELECT} FROM ({FHV_FACTS_SQL}) WHERE file_month = {latest_month_of('fhv_trips')}"
)

_MONTH = latest_month_of("yellow_trips")
FACT_COUNTS_OF_LATEST_MONTH_SQL = f"""SELECT 'FactFhvTaxiTripData' AS table_name, count(*) AS row_count
  FROM ({FHV_FACTS_SQL}) WHERE file_month = {_MONTH}
UNION ALL SELECT 'FactGreenTaxiTripData', count(*) FROM ({GREEN_FACTS_SQL}) WHERE file_month = {_MONTH}
UNION ALL SELECT 'FactYellowTaxiTripData', count(*) FROM ({YELLOW_FACTS_SQL}) WHERE file_month = {_MONTH}"""

DIMENSION_COUNTS_SQL = """SELECT 'DimPaymentTypes' AS table_name, count(*) AS row_count FROM payment_types
UNION ALL SELECT 'DimFHVBases', count(*) FROM fhv_bases
UNION ALL SELECT 'DimRateCodes', count(*) FROM rate_codes
UNION ALL SELECT 'DimTaxiZones', count(*) FROM taxi_zones"""

WAREHOUSE_COUNTS_SQL = f"{DIMENSION_COUNTS_SQL} UNION ALL {FACT_COUNTS_OF_LATEST_MONTH_SQL}"

PAYMENT_TYPES_DIM_SQL = "SELECT PaymentTypeID, PaymentType FROM payment_types"
RATE_CODES_DIM_SQL = "SELECT RateCodeID, RateCode FROM rate_codes"
TAXI_ZONES_DIM_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"
FHV_BASES_DIM_SQL = """SELECT license_number AS BaseLicenseNumber, entity_name AS EntityName,
  telephone_number AS TelephoneNumber, shl_endorsed AS ShlEndorsed, type_of_base AS BaseType,
  Address.Building AS AddressBuilding, Address.Street AS AddressStreet, Address.City AS AddressCity,
  Address.State AS AddressState, Address.Postcode AS AddressPostCode,
  GeoLocation.Latitude AS GeoLocationLatitude, GeoLocation.Longitude AS GeoLocationLongitude,
  GeoLocation.Location AS GeoLocationLocation
FROM fhv_bases"""

YELLOW_FACT_TWICE_SQL = f"""SELECT * FROM ({YELLOW_FACT_OF_LATEST_MONTH_SQL})
UNION ALL SELECT * FROM ({YELLOW_FACT_OF_LATEST_MONTH_SQL})"""

YELLOW_FACT_BY_LOAD_MONTH_SQL = f"SELECT {METERED_FACT_SELECT}, file_month AS LoadMonth FROM ({YELLOW_FACTS_SQL})"

FACT_HISTORY_SQL = f"SELECT * EXCLUDE (file_month), file_month AS LoadMonth FROM ({UNIFIED_FACTS_SQL})"
