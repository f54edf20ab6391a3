"""Data-quality checks: rejected rows, load accounting, stray months, registry rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.trips import trip_minutes
from cabstar.operators.cleaning import conform_types, fill_defaults
from cabstar.plans.facts import FILE_MONTH, rejection_reason
from cabstar.schemas import FHV, METERED_COLUMN_TYPES, Feed


def rejected_trips(raw: DataFrame, feed: Feed, month: str | None = None) -> DataFrame:
    """Raw rows of a month that the fact load rejects, with the first failing rule."""
    df = raw if month is None else raw.where(F.col(FILE_MONTH) == F.lit(month))
    if feed.positive_columns:
        df = conform_types(df, METERED_COLUMN_TYPES)
    return df.withColumn("reject_reason", rejection_reason(feed)).where(F.col("reject_reason").isNotNull())


def _outside_month(pickup: Column) -> Column:
    return pickup.isNull() | (F.date_format(pickup, "yyyyMM") != F.col(FILE_MONTH))


def trip_quality_report(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per file month: input rows, each rejection, duplicates removed, rows kept,
    negative durations and pickups outside the file's month.

    One pass: every raw row is tagged with its rejection (if any), defaults are
    filled, and rows are grouped on all input columns plus the tag. The groups
    of passing rows are the fact rows, so their count is the output, and the
    surplus of their sizes is what de-duplication removed.
    """
    df = raw
    if feed is FHV:
        df = df.select(
            "Pickup_DateTime", "DropOff_datetime", "PUlocationID", "DOlocationID", "SR_Flag",
            "Dispatching_base_number", "Dispatching_base_num", FILE_MONTH,
        )
    else:
        df = conform_types(df, METERED_COLUMN_TYPES)
    tagged = df.withColumn("__reason", rejection_reason(feed))
    tagged = fill_defaults(tagged, dict(feed.fill_defaults))
    groups = tagged.groupBy(*df.columns, "__reason").agg(F.count(F.lit(1)).alias("__n"))
    kept = F.col("__reason").isNull()
    minutes = trip_minutes(F.col(feed.pickup), F.col(feed.dropoff))
    out = groups.groupBy(FILE_MONTH).agg(
        F.sum("__n").alias("input_rows"),
        F.sum(F.when(F.col("__reason") == "no_passengers", F.col("__n")).otherwise(0)).alias("rejected_passengers"),
        F.sum(F.when(F.col("__reason") == "no_distance", F.col("__n")).otherwise(0)).alias("rejected_distance"),
        F.sum(F.when(F.col("__reason") == "missing_location", F.col("__n")).otherwise(0)).alias("rejected_location"),
        F.sum(F.when(kept, F.col("__n") - 1).otherwise(0)).alias("duplicates_removed"),
        F.count_if(kept).alias("output_rows"),
        F.count_if(kept & (minutes < 0)).alias("negative_duration"),
        F.count_if(kept & _outside_month(F.col(feed.pickup))).alias("outside_month"),
    )
    return out.select(F.lit(feed.name).alias("feed"), "*")


def out_of_month_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows per file month whose pickup month differs from it (or is unknown)."""
    pickup_month = F.date_format(F.col(feed.pickup), "yyyyMM")
    return (
        raw.select(F.col(FILE_MONTH), pickup_month.alias("pickup_month"))
        .where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col(FILE_MONTH)))
        .groupBy(FILE_MONTH, "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed.name).alias("feed"), FILE_MONTH, "pickup_month", "rows")
    )


_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _coordinate_ok(text: Column, limit: float) -> Column:
    value = F.trim(text).try_cast("double")
    return F.coalesce(text.rlike(_DECIMAL) & (F.abs(value) <= F.lit(limit)), F.lit(False))


def validate_fhv_bases(bases: DataFrame) -> DataFrame:
    """One row per registry row and rule it breaks: license and issue."""
    per_license = bases.groupBy(F.col("license_number").alias("__l")).agg(F.count(F.lit(1)).alias("__copies"))
    rows = bases.join(per_license, bases.license_number == per_license.__l, "left")
    geo_ok = (
        F.col("GeoLocation").isNotNull()
        & _coordinate_ok(F.col("GeoLocation.Latitude"), 90.0)
        & _coordinate_ok(F.col("GeoLocation.Longitude"), 180.0)
    )
    issues = F.array(
        F.when(F.col("__copies") > 1, F.lit("duplicate_license")),
        F.when(F.col("entity_name").isNull() | (F.trim(F.col("entity_name")) == ""), F.lit("missing_name")),
        F.when(F.col("telephone_number").isNull(), F.lit("missing_phone")),
        F.when(F.col("Address").isNull(), F.lit("missing_address")),
        F.when(~geo_ok, F.lit("bad_coordinates")),
    )
    return (
        rows.select(F.col("license_number").alias("license"), F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def validate_dimension(df: DataFrame, table: str, key: str, name: str) -> DataFrame:
    """Rows of a dimension whose key is NULL or repeated, or whose name is missing.

    One row per offending row and issue: table_name, key (as text), issue.
    """
    per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__copies"))
    rows = df.join(per_key, df[key].eqNullSafe(per_key["__k"]), "left")
    issues = F.array(
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col(key).isNotNull() & (F.col("__copies") > 1), F.lit("duplicate_key")),
        F.when(F.col(name).isNull() | (F.trim(F.col(name)) == ""), F.lit("missing_name")),
    )
    return (
        rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"), F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )
