"""Approximate and sampled outputs checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from cabstar.jobs.common import all_facts, unified_facts
from cabstar.jobs.reports import heavy_hitter_zone_pairs_approx, sample_trips_stratified, trip_duration_quantiles_approx


def test_quantiles_are_values_within_one_percent_of_exact_rank(spark, sf001):
    got = {r["PickupLocationId"]: r for r in trip_duration_quantiles_approx(spark, sf001).collect()}
    values = {}
    for r in unified_facts(spark, sf001).where(F.col("TripTimeInMinutes").isNotNull()).select(
        "PickupLocationId", "TripTimeInMinutes"
    ).collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for zone, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[zone]["trips"] == n
        for p, col in ((50, "p50"), (90, "p90"), (99, "p99")):
            target = math.ceil(p / 100 * n)
            v = got[zone][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (zone, col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0), (zone, col, v)


def test_heavy_hitters_bounds(spark, sf001):
    facts = unified_facts(spark, sf001)
    n = facts.count()
    exact = {(r[0], r[1]): r[2] for r in facts.groupBy("PickupLocationId", "DropLocationId").count().collect()}
    got = {(r[0], r[1]): r[2] for r in heavy_hitter_zone_pairs_approx(spark, sf001).collect()}
    for pair, count in exact.items():
        if count >= 0.005 * n:
            assert pair in got
        if count < 0.0025 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.0005 * n


def test_sample_is_seeded_subset_with_per_month_bounds(spark, sf001):
    first = sample_trips_stratified(spark, sf001, seed=11)
    again = sample_trips_stratified(spark, sf001, seed=11)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, again.collect()), key=str)
    facts = all_facts(spark, sf001)["yellow"]
    fact_counts = {}
    for r in facts.collect():
        fact_counts[tuple(r)] = fact_counts.get(tuple(r), 0) + 1
    sample_counts = {}
    for r in rows:
        sample_counts[r] = sample_counts.get(r, 0) + 1
    assert all(fact_counts.get(r, 0) >= c for r, c in sample_counts.items())
    strata = {(r["TripYear"], r["TripMonth"]): r["count"] for r in facts.groupBy("TripYear", "TripMonth").count().collect()}
    kept = {(r["TripYear"], r["TripMonth"]): r["count"] for r in first.groupBy("TripYear", "TripMonth").count().collect()}
    for key, n in strata.items():
        k = kept.get(key, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (key, n, k)


def test_heavy_hitters_on_skewed_pairs(spark):
    from cabstar.plans.reports import heavy_hitter_zone_pairs

    # Made-up trips: one pair holds 1% of trips, one 0.2%, the rest are spread thin.
    rows = [(1, 2)] * 100 + [(5, 6)] * 20 + [(i % 97 + 10, i % 89 + 200) for i in range(9880)]
    trips = spark.createDataFrame(rows, "PickupLocationId int, DropLocationId int")
    got = {(r[0], r[1]): r[2] for r in heavy_hitter_zone_pairs(trips).collect()}
    assert got.get((1, 2)) == 100
    assert (5, 6) not in got
