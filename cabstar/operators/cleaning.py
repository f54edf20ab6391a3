"""Row filters, default filling, type conformance and whole-row de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Keep rows with a passenger count above zero (NULL fails)."""
    return df.where(F.col(column) > 0)


def filter_distance(df: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Keep rows with a distance above zero (NULL fails; NaN passes as greater)."""
    return df.where(F.col(column) > F.lit(0.0))


def drop_null_locations(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop a row when any of the location columns is NULL.

    Written as IS NOT NULL predicates (same result as ``dropna``) so that they
    reach the parquet scan and can skip row groups by their null counts.
    """
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the named columns by their default values."""
    return df.fillna(dict(defaults)) if defaults else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in all columns (NULLs compare equal).

    Planned as a partial hash aggregate before the shuffle and a final one
    after it, so a large group of exact copies collapses map-side.
    """
    return df.dropDuplicates()


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns that are no longer needed."""
    return df.drop(*columns)


def conform_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert named columns that arrived as text to their expected type.

    Inferred schemas turn a column with one junk value into a string column;
    converting with ``try_cast`` keeps the good values and makes bad ones NULL.
    Columns already of another type are left as they are.
    """
    by_lower = {k.lower(): v for k, v in types.items()}
    out = []
    for f in df.schema.fields:
        target = by_lower.get(f.name.lower())
        if target and f.dataType.simpleString() == "string":
            out.append(F.col(f"`{f.name}`").try_cast(target).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def first_failing_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose 'passes' condition is not true, else NULL."""
    expr = None
    for name, passes in reversed(rules):
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, F.lit(name)) if expr is None else F.when(fails, F.lit(name)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")
