"""Travel times against Dijkstra, communities against planted groups, affiliation periods in any order of loads."""

import heapq
import random
from collections import Counter
from itertools import permutations
from statistics import median

import numpy as np

from cabstar.plans import zones as Z
from cabstar.plans.affiliations import load_affiliation_month

TRIP = "PickupLocationId int, DropLocationId int, TripTimeInMinutes double"


def fastest(legs, start):
    best, queue = {}, [((0.0, 0), start)]
    while queue:
        cost, zone = heapq.heappop(queue)
        if zone in best:
            continue
        best[zone] = cost
        for (a, b), minutes in legs.items():
            if a == zone:
                heapq.heappush(queue, ((cost[0] + minutes, cost[1] + 1), b))
    return best


def test_routes_equal_dijkstra(spark, workdir):
    rng = random.Random(4)
    trips = [(a, a + 1, 5.0) for a in range(30, 45)]  # a long chain
    for _ in range(400):
        trips.append((rng.randrange(20), rng.choice([*range(20), None]), rng.choice([None, -3.0, 0.0, 1.0, 2.0, 9.0, 40.0, 41.0])))
    times = {}
    for a, b, minutes in trips:
        if b is not None and a != b and minutes and minutes > 0:
            times.setdefault((a, b), []).append(minutes)
    legs = {pair: median(values) for pair, values in times.items()}
    wanted = sorted((a, b, *cost, legs.get((a, b))) for a in {p for p, _ in legs} for b, cost in fastest(legs, a).items() if a != b)
    found = Z.fastest_routes(Z.median_legs(spark.createDataFrame(trips, TRIP)), workdir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def quality(counts, groups):
    trips, inside, ends = sum(counts.values()), Counter(), Counter()
    for (a, b), n in counts.items():
        inside[groups[a]] += n * (groups[a] == groups[b])
        ends[groups[a]] += n
        ends[groups[b]] += n
    return sum(inside[g] / trips - (ends[g] / (2 * trips)) ** 2 for g in ends)


def test_communities_cannot_be_improved(spark):
    rng = random.Random(8)
    planted = {z: z % 3 for z in range(1, 25)}
    trips = [(a, b) for a in planted for b in planted for _ in range(6 if planted[a] == planted[b] else 1) if rng.random() < 0.7]
    table = spark.createDataFrame([(a, b, 1.0) for a, b in [*trips, (90, 90)]], TRIP)
    rows = Z.zone_communities(table).collect()
    groups = {r.LocationID: r.group_id for r in rows}
    assert {z: g for z, g in groups.items() if z < 90} == {z: p or 3 for z, p in planted.items()} and groups[90] == 90
    assert all(r.group_size == Counter(groups.values())[r.group_id] for r in rows)
    assert groups == {r.LocationID: r.group_id for r in Z.zone_communities(table.orderBy("DropLocationId").repartition(7)).collect()}
    for noise in range(3):
        counts = Counter((rng.randrange(14), int(rng.gauss(7, 4)) % 14) for _ in range(150 + noise))
        table = spark.createDataFrame([(a, b, 1.0) for (a, b), n in counts.items() for _ in range(n)], TRIP)
        groups = {r.LocationID: r.group_id for r in Z.zone_communities(table).collect()}
        best = quality(counts, groups) + 1e-6
        assert all(quality(counts, groups | {z: g}) <= best for z in groups for g in {*groups.values(), -1})
        assert all(quality(counts, {z: a if g == b else g for z, g in groups.items()}) <= best for a, b in permutations(set(groups.values()), 2))


def test_modularity_of_no_trips(spark):
    assert Z.zone_communities(spark.createDataFrame([], TRIP)).count() == 0
    assert Z._divide(np.array([[0.0, 2.0], [2.0, 0.0]])).tolist() in ([0, 0], [1, 1])


def test_affiliations_in_any_order(spark, workdir):
    # Trips made up for the test: base, affiliate and the months with their numbers of trips.
    pairs = {("b1", " B2 "): {"202311": 1, "202312": 2, "202401": 1, "202403": 5}, ("B1", "B1"): {"202312": 1}, ("B3", ""): {"202312": 4}}
    rows = [(base, other, month) for (base, other), months in pairs.items() for month, n in months.items() for _ in range(n)]
    trips = spark.createDataFrame(rows, "Dispatching_base_number string, Dispatching_base_num string, file_month string")
    for run, months in enumerate((["202311", "202312", "202401", "202403"], ["202403", "202401", "202311", "202401", "202312"])):
        for month in months:
            history = load_affiliation_month(spark, trips, month, f"{workdir}/{run}")
        assert sorted((r.base, r.affiliate, str(r.valid_from), str(r.valid_to), r.trips) for r in history.collect()) == [
            ("B1", "B1", "2023-12-01", "2023-12-01", 1), ("B1", "B2", "2023-11-01", "2024-01-01", 4), ("B1", "B2", "2024-03-01", "2024-03-01", 5),
        ]
