"""Model jobs: learn from five months of metered facts, predict the sixth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.jobs.common import all_facts
from cabstar.plans import models as Md
from cabstar.plans.facts import metered_layout
from cabstar.session import checkpoint_reliably


def _metered_facts(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    facts = all_facts(spark, source_dir, fact_warehouse)
    metered = metered_layout(facts["yellow"], facts["green"]).drop("feed")
    return metered.where((F.col("TripYear") == 2024) & F.col("TripMonth").between(1, 6))


def fare_amount_model(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Predicted total amount for every June 2024 metered trip, trained on January to May.

    The facts are cleaned once and checkpointed, since training and scoring both read them.
    """
    return Md.fare_amount_model(checkpoint_reliably(_metered_facts(spark, source_dir, fact_warehouse)))


def trip_duration_model(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Predicted trip minutes for every June 2024 metered trip, trained on January to May.

    The facts are cleaned once and checkpointed, since training and scoring both read them.
    """
    return Md.trip_duration_model(checkpoint_reliably(_metered_facts(spark, source_dir, fact_warehouse)))
