"""Held-out accuracy of the fare and duration models."""

import pytest
from pyspark.sql import functions as F

from cabstar.jobs.models import _metered_facts, fare_amount_model, trip_duration_model
from cabstar.plans.models import mean_absolute_errors


def _training_median(facts, label, ok):
    train = (F.col("TripYear") == 2024) & F.col("TripMonth").between(1, 5)
    return facts.where(train & ok).agg(F.percentile(label, 0.5)).first()[0]


@pytest.mark.parametrize(
    "job,label,prediction,ok,limit",
    [
        (
            fare_amount_model,
            "TotalAmount",
            "predicted_amount",
            lambda: (F.col("TripDistance") > 0) & (F.col("TripDistance") < 100) & (F.col("TotalAmount") > 0) & (F.col("TotalAmount") < 500),
            0.5,
        ),
        (
            trip_duration_model,
            "TripTimeInMinutes",
            "predicted_minutes",
            lambda: (F.col("TripTimeInMinutes") > 0) & (F.col("TripTimeInMinutes") < 180) & (F.col("TripDistance") > 0) & (F.col("TripDistance") < 60),
            0.75,
        ),
    ],
    ids=["fare", "duration"],
)
def test_model_beats_median_baseline(spark, sf001, job, label, prediction, ok, limit):
    scored = job(spark, sf001).cache()
    facts = _metered_facts(spark, sf001)
    june = facts.where((F.col("TripYear") == 2024) & (F.col("TripMonth") == 6))
    assert scored.count() == june.count()
    assert scored.where(F.col(prediction).isNull()).count() == 0
    model_mae, baseline_mae = mean_absolute_errors(scored, label, prediction, ok(), _training_median(facts, label, ok()))
    assert model_mae <= limit * baseline_mae
