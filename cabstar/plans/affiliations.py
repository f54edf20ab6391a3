"""Which affiliated bases each for-hire base worked with, as periods of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabstar.schemas import WAREHOUSE_DATABASE
from cabstar.sinks.catalog import ensure_database, qualified, sink_external_overwrite

HISTORY_TABLE = "BaseAffiliationHistory"
MONTH = r"^\d{4}(0[1-9]|1[0-2])$"
_MONTHS = "base string, affiliate string, trips long, file_month string"


def affiliations(trips: DataFrame) -> DataFrame:
    """Trips per base and affiliated base. Licenses are trimmed and in upper case; empty ones don't count."""
    names = {"base": "Dispatching_base_number", "affiliate": "Dispatching_base_num"}
    cleaned = trips.select(*(F.upper(F.trim(column)).alias(name) for name, column in names.items()))
    return cleaned.where("base <> '' and affiliate <> ''").groupBy("base", "affiliate").agg(F.count(F.lit(1)).alias("trips"))


def periods(months: DataFrame) -> DataFrame:
    """Unbroken runs of months per base and affiliate: valid_from and valid_to (first days of months), trips."""
    first_day = F.make_date(F.left("file_month", F.lit(4)).cast("int"), F.right("file_month", F.lit(2)).cast("int"), F.lit(1))
    number = F.year(first_day) * 12 + F.month(first_day)
    order = Window.partitionBy("base", "affiliate").orderBy("file_month")
    # Within a run, months and places in the order grow alike.
    return months.withColumn("run", number - F.row_number().over(order)).groupBy("base", "affiliate", "run").agg(
        F.min(first_day).alias("valid_from"), F.max(first_day).alias("valid_to"), F.sum("trips").alias("trips")
    ).drop("run")


def load_affiliation_month(spark: SparkSession, trips: DataFrame, month: str, warehouse: str) -> DataFrame:
    """Update the stored history by the raw for-hire trips of one file month, and return it.

    The pairs of a month are stored in a folder of their own, which a repeated load replaces; the periods follow from
    all months stored. So the order of loads doesn't matter, and a late month can join two periods.
    """
    root = warehouse.rstrip("/")
    affiliations(trips.where(F.col("file_month") == month)).write.mode("overwrite").parquet(f"{root}/AffiliationMonths/file_month={month}")
    months = spark.read.schema(_MONTHS).parquet(f"{root}/AffiliationMonths")
    ensure_database(spark, WAREHOUSE_DATABASE)
    sink_external_overwrite(periods(months), WAREHOUSE_DATABASE, HISTORY_TABLE, f"{root}/{HISTORY_TABLE}")
    return spark.table(qualified(WAREHOUSE_DATABASE, HISTORY_TABLE))
