"""Learned predictions over metered fact rows: total amount and trip duration.

Models are Spark ML gradient-boosted trees trained on the rows of the first
months and applied to a held-out month. Features are built from fact columns
with built-in expressions; NULL, NaN and absurd values are clipped to a
neutral value so every row gets a prediction. Training uses every row of its
months that has a label; labels beyond a plausible range are clamped to it, so
that refunds and broken meters do not pull the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clip(c: Column, low: float, high: float) -> Column:
    finite = c.isNotNull() & ~F.isnan(c)
    return F.when(finite, F.least(F.greatest(c.cast("double"), F.lit(low)), F.lit(high))).otherwise(F.lit(low))


def _feature_columns(with_minutes: bool, with_amount: bool) -> list[tuple[str, Column]]:
    pickup = F.col("PickupTime")
    feats = [
        ("f_distance", _clip(F.col("TripDistance"), 0.0, 100.0)),
        ("f_pickup_zone", F.coalesce(F.col("PickupLocationId"), F.lit(0)).cast("double")),
        ("f_drop_zone", F.coalesce(F.col("DropLocationId"), F.lit(0)).cast("double")),
        ("f_hour", F.coalesce(F.hour(pickup), F.lit(0)).cast("double")),
        ("f_weekday", F.coalesce(F.dayofweek(pickup), F.lit(0)).cast("double")),
        ("f_passengers", F.coalesce(F.col("PassengerCount"), F.lit(0)).cast("double")),
        ("f_payment", F.coalesce(F.col("PaymentType"), F.lit(0)).cast("double")),
        ("f_vendor", F.coalesce(F.col("VendorID"), F.lit(0)).cast("double")),
        ("f_shared", (F.col("TripType") == F.lit("SharedTrip")).cast("double")),
        ("f_same_zone", F.coalesce((F.col("PickupLocationId") == F.col("DropLocationId")).cast("double"), F.lit(0.0))),
    ]
    if with_minutes:
        feats.append(("f_minutes", _clip(F.col("TripTimeInMinutes"), 0.0, 300.0)))
    if with_amount:
        feats.append(("f_amount", _clip(F.col("TotalAmount"), 0.0, 500.0)))
    return feats


def _with_features(df: DataFrame, feats: list[tuple[str, Column]]) -> DataFrame:
    return df.select("*", *[expr.alias(name) for name, expr in feats])


def train_and_predict(
    facts: DataFrame,
    label: str,
    prediction: str,
    train_where: Column,
    eval_where: Column,
    label_range: tuple[float, float],
    feats: list[tuple[str, Column]],
    seed: int = 7,
    max_iter: int = 20,
    max_depth: int = 5,
) -> DataFrame:
    """Fit gradient-boosted trees on training rows and predict every evaluation row."""
    names = [n for n, _ in feats]
    has_label = F.col(label).isNotNull() & ~F.isnan(F.col(label).cast("double"))
    train = _with_features(facts.where(train_where & has_label), feats).withColumn("__label", _clip(F.col(label), *label_range))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="__features"),
            GBTRegressor(
                featuresCol="__features",
                labelCol="__label",
                predictionCol="__prediction",
                maxIter=max_iter,
                maxDepth=max_depth,
                maxBins=64,
                stepSize=0.1,
                seed=seed,
            ),
        ]
    ).fit(train)
    evaluated = model.transform(_with_features(facts.where(eval_where), feats))
    return evaluated.select(*facts.columns, F.col("__prediction").alias(prediction))


def _months(year: int, first: int, last: int) -> Column:
    return (F.col("TripYear") == F.lit(year)) & F.col("TripMonth").between(first, last)


def fare_amount_model(metered: DataFrame, year: int = 2024, train_months: tuple[int, int] = (1, 5), eval_month: int = 6) -> DataFrame:
    """Predicted total amount of every held-out-month trip, learned from the earlier months."""
    return train_and_predict(
        metered,
        "TotalAmount",
        "predicted_amount",
        _months(year, *train_months),
        _months(year, eval_month, eval_month),
        (0.0, 500.0),
        _feature_columns(with_minutes=True, with_amount=False),
    )


def trip_duration_model(metered: DataFrame, year: int = 2024, train_months: tuple[int, int] = (1, 5), eval_month: int = 6) -> DataFrame:
    """Predicted minutes of every held-out-month trip, learned from the earlier months."""
    return train_and_predict(
        metered,
        "TripTimeInMinutes",
        "predicted_minutes",
        _months(year, *train_months),
        _months(year, eval_month, eval_month),
        (0.0, 180.0),
        _feature_columns(with_minutes=False, with_amount=True),
    )


def mean_absolute_errors(scored: DataFrame, label: str, prediction: str, ok: Column, baseline: float) -> tuple[float, float]:
    """(model MAE, constant-baseline MAE) over rows satisfying ``ok``."""
    row = (
        scored.where(ok)
        .agg(
            F.avg(F.abs(F.col(prediction) - F.col(label))).alias("model"),
            F.avg(F.abs(F.lit(baseline) - F.col(label))).alias("baseline"),
        )
        .first()
    )
    return row["model"], row["baseline"]
