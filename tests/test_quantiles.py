"""Exact percentiles by selection agree with Spark's exact percentile."""

import random

import pytest
from pyspark.sql import functions as F

from cabstar.operators.quantiles import exact_percentiles


def reference(df, probs):
    return {
        r["g"]: [r[f"p{i}"] for i in range(len(probs))]
        for r in df.groupBy("g").agg(*[F.percentile("x", p).alias(f"p{i}") for i, p in enumerate(probs)]).collect()
    }


@pytest.mark.parametrize("max_candidates", [1_000_000, 50])
def test_matches_spark_percentile_with_hot_group_and_ties(spark, max_candidates):
    rnd = random.Random(5)
    rows = [("hot", rnd.random() * 100) for _ in range(6000)]
    rows += [("hot", 42.0)] * 900
    rows += [("small", float(v)) for v in (3, 1, 2)]
    rows += [("one", 7.5), ("nulls", None), (None, 1.0), (None, 3.0)]
    rows += [("ties", 5.0)] * 400
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75, 0.99]
    got = {
        r["g"]: [r[f"q{i}"] for i in range(len(probs))]
        for r in exact_percentiles(df, ["g"], "x", probs, accuracy=100, max_candidates=max_candidates, buckets=8).collect()
    }
    want = reference(df, probs)
    want.pop("nulls")
    assert set(got) == set(want)
    for g, values in want.items():
        for a, b in zip(got[g], values):
            assert a == pytest.approx(b, rel=1e-12, abs=1e-12), (g, a, b)
