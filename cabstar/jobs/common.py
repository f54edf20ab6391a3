"""Helpers shared by the jobs: reading inputs and choosing defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.plans.facts import fhv_fact, green_fact, unified_layout, yellow_fact
from cabstar.plans.warehouse import stored_facts
from cabstar.schemas import FEEDS
from cabstar.session import new_run_dir
from cabstar.sources.tables import read_table

TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def read_inputs(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def feed_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Raw trip tables keyed by feed name."""
    return {feed: read_table(spark, source_dir, table) for feed, table in TRIP_TABLES.items()}


def latest_month(spark: SparkSession, source_dir: str, table: str = "yellow_trips") -> str:
    """The newest file month delivered in a trip table (one value, read from Spark)."""
    return read_table(spark, source_dir, table).agg(F.max("file_month")).first()[0]


def run_dir(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return warehouse or new_run_dir(spark, name)


def all_facts(
    spark: SparkSession, source_dir: str, fact_warehouse: str | None = None, extra: list[str] | None = None
) -> dict[str, DataFrame]:
    """Fact rows of every file month of the three feeds, keyed by feed name.

    By default the raw trips are cleaned for it. ``fact_warehouse`` names a warehouse root
    that ``load_fact_history`` has filled; its stored facts are then read as they are.
    """
    if fact_warehouse is not None:
        return {name: stored_facts(spark, feed, fact_warehouse, extra) for name, feed in FEEDS.items()}
    raw = feed_inputs(spark, source_dir)
    return {
        "yellow": yellow_fact(raw["yellow"], extra=extra),
        "green": green_fact(raw["green"], extra=extra),
        "fhv": fhv_fact(raw["fhv"], extra=extra),
    }


def unified_facts(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    facts = all_facts(spark, source_dir, fact_warehouse)
    return unified_layout(facts["yellow"], facts["green"], facts["fhv"])
