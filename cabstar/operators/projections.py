"""Projections that rename raw columns into warehouse layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_movies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the delivered movie columns, in order, without renaming."""
    return df.select(*columns)


def flatten_bases(df: DataFrame, nested_names: bool = False) -> DataFrame:
    """Flatten the base registry: rename top-level fields, lift struct fields.

    ``nested_names`` selects the names of the delivered JSON document
    ('License Number', ...); otherwise the snake-case table names are used.
    A NULL struct gives NULL in all of its columns.
    """
    if nested_names:
        top = ["License Number", "Entity Name", "Telephone Number", "SHL Endorsed", "Type of Base"]
    else:
        top = ["license_number", "entity_name", "telephone_number", "shl_endorsed", "type_of_base"]
    names = ["BaseLicenseNumber", "EntityName", "TelephoneNumber", "ShlEndorsed", "BaseType"]
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in zip(top, names)]
    cols += [
        F.col("Address.Building").alias("AddressBuilding"),
        F.col("Address.Street").alias("AddressStreet"),
        F.col("Address.City").alias("AddressCity"),
        F.col("Address.State").alias("AddressState"),
        F.col("Address.Postcode").alias("AddressPostCode"),
        F.col("GeoLocation.Latitude").alias("GeoLocationLatitude"),
        F.col("GeoLocation.Longitude").alias("GeoLocationLongitude"),
        F.col("GeoLocation.Location").alias("GeoLocationLocation"),
    ]
    return df.select(*cols)


def expand_struct(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Turn the fields of a struct column into top-level columns."""
    return df.select(*(keep or []), f"{column}.*")
