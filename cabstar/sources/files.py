"""Readers for files as they are delivered to the landing zone.

All readers use Spark's permissive mode: a bad value becomes NULL and the row
is kept. A month selects files by name; it never filters rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# What the CSV reader gives for quoted empty text, to tell it from a missing value.
EMPTY_TEXT = "\u0001"


def month_path(template: str, month: str) -> str:
    """Fill the month (``yyyyMM``) into a path template holding ``{month}``."""
    return template.format(month=month)


def scan_tsv_month(
    spark: SparkSession, template: str, month: str, sep: str = "\t", schema: StructType | None = None
) -> DataFrame:
    """One month's delimited file with a header; types inferred unless a schema is given."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(month_path(template, month))


def _texts_as_written(df: DataFrame) -> DataFrame:
    """Turn the reader's stand-in for quoted empty text into empty text."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *(F.when(F.col(f"`{c}`") != EMPTY_TEXT, F.col(f"`{c}`")).when(F.col(f"`{c}`") == EMPTY_TEXT, "").alias(c)
          if c in texts else F.col(f"`{c}`") for c in df.columns)
    )


def scan_text_month(spark: SparkSession, template: str, month: str, sep: str = "\t") -> DataFrame:
    """One month's delimited files with a header, every value as the text that was delivered.

    Spaces are kept and quoted empty text differs from a missing value, so rows can be
    compared as delivered; the fact loads convert the columns that they use.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("emptyValue", EMPTY_TEXT)
    return _texts_as_written(reader.csv(month_path(template, month)))


def scan_csv_glob(spark: SparkSession, template: str, month: str, schema: StructType) -> DataFrame:
    """All of a month's CSV files as one table, bound by position to ``schema``.

    Header names are ignored, bad values become NULL, short rows are padded
    with NULL and extra fields are dropped. Quoted empty text differs from NULL.
    """
    reader = spark.read.schema(schema).option("header", True).option("emptyValue", EMPTY_TEXT)
    return _texts_as_written(reader.csv(month_path(template, month)))


def scan_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A small comma-delimited table with a header and declared types; texts may hold line breaks.

    Quotes within quoted text are doubled. A value that is not of its type is NULL.
    """
    reader = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', emptyValue=EMPTY_TEXT)
    return _texts_as_written(reader.csv(path))


# How the text of a value looks for each type, in the order in which types are tried.
VALUE_PATTERNS = {
    "int": r"^[+-]?\d+$",
    "bigint": r"^[+-]?\d+$",
    "double": r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN)$",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$",
    "boolean": r"^(?i)(true|false)$",
}


def typed_by_values(texts: DataFrame) -> DataFrame:
    """Give each text column of ``texts`` the first type that all its values have, in one pass over them.

    A column stays text if a single value fits no other type, or if all are NULL. So no value is lost.
    """
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in texts.columns]
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("at"), c.alias("text")) for i, c in enumerate(columns))))
    text = F.col("cell.text")
    fits = (F.bool_and(text.rlike(pattern) & text.try_cast(kind).isNotNull()).alias(kind) for kind, pattern in VALUE_PATTERNS.items())
    found = texts.select(cells.alias("cell")).where(text.isNotNull()).groupBy("cell.at").agg(*fits).collect()
    kinds = {r["at"]: next((kind for kind in VALUE_PATTERNS if r[kind]), "string") for r in found}
    return texts.select(*(c.cast(kinds.get(i, "string")).alias(texts.columns[i]) for i, c in enumerate(columns)))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-delimited files with a header, of any columns; types are found from all values.

    Texts stay exact: spaces and line breaks are kept, and quoted empty text differs from NULL.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', emptyValue=EMPTY_TEXT)
    return typed_by_values(_texts_as_written(reader.csv(path)))


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One JSON object per line, schema inferred."""
    return spark.read.json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A multi-line JSON document (a top-level array of objects) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
