"""Travel times between zones by way of others, and groups of zones that exchange trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Zones are reference data. The trips between them are compared in the driver up to this number.
MOST_ZONES = 4000
# A division of the zones is kept when no change improves its quality by more than this.
LEAST_GAIN = 5e-7

PICKUP, DROP = "PickupLocationId", "DropLocationId"


def median_legs(trips: DataFrame) -> DataFrame:
    """Exact median minutes of the trips between each ordered pair of different zones: direct_minutes.

    Trips of no or negative duration don't count. Trips are first counted per minute, so a busy pair
    has one row for each duration.
    """
    counts = trips.where((F.col("TripTimeInMinutes") > 0) & (F.col(PICKUP) != F.col(DROP))).groupBy(PICKUP, DROP, "TripTimeInMinutes").count()
    pair = Window.partitionBy(PICKUP, DROP)
    upto = F.sum("count").over(pair.orderBy("TripTimeInMinutes"))
    placed = counts.select(PICKUP, DROP, "TripTimeInMinutes", upto.alias("upto"), F.sum("count").over(pair).alias("all"))
    # The middle two trips, which are the same one for an odd number.
    middle = (F.min(F.when(F.col("upto") * 2 >= F.col("all") + more, F.col("TripTimeInMinutes"))) for more in (0, 1))
    return placed.groupBy(PICKUP, DROP).agg((sum(middle) / 2).alias("direct_minutes"))


def fastest_routes(legs: DataFrame, folder: str) -> DataFrame:
    """Fastest route between all ordered pairs of zones: minutes, legs (the fewest of equally fast ones), direct_minutes.

    Each round adds a leg to the routes that the round before has found or improved, until there
    are none. Rounds are kept in ``folder``.
    """
    spark, step = legs.sparkSession, 0
    leg = legs.select(F.col(PICKUP).alias("over"), F.col(DROP).alias("to"), F.col("direct_minutes").alias("more"))
    routes = legs.select(PICKUP, DROP, F.struct(F.col("direct_minutes").alias("minutes"), F.lit(1).alias("legs"), F.lit(True).alias("fresh")).alias("best"))
    while step == 0 or not routes.where("best.fresh").isEmpty():
        longer = F.struct((F.col("best.minutes") + F.col("more")).alias("minutes"), (F.col("best.legs") + 1).alias("legs"), F.lit(True).alias("fresh"))
        joined = routes.where("best.fresh").join(leg, F.col(DROP) == F.col("over")).where(F.col(PICKUP) != F.col("to"))
        # Of equally good routes the known one stays, which isn't fresh any more.
        known = routes.withColumn("best", F.col("best").withField("fresh", F.lit(False)))
        found = known.unionByName(joined.select(PICKUP, F.col("to").alias(DROP), longer.alias("best")))
        found.groupBy(PICKUP, DROP).agg(F.min("best").alias("best")).write.parquet(f"{folder}/{step}")
        routes, step = spark.read.parquet(f"{folder}/{step}"), step + 1
    return routes.select(PICKUP, DROP, "best.minutes", "best.legs").join(legs, [PICKUP, DROP], "left")


def _divide(between: np.ndarray) -> np.ndarray:
    """Group of each zone. ``between`` has the trips of each pair of zones in both directions, twice those within a zone.

    Zones are moved one by one to the group that gains most; then the two groups that gain most are merged.
    """
    ends, total = between.sum(axis=1), between.sum()  # every trip has two ends
    apart = between - np.diag(np.diag(between))
    groups = np.arange(len(between))
    while True:
        moved = True
        while moved:
            moved = False
            for zone in range(len(between)):
                links = np.bincount(groups, apart[zone], len(between))
                sizes = np.bincount(groups, ends, len(between))
                sizes[groups[zone]] -= ends[zone]
                value = 2 * links / total - 2 * ends[zone] * sizes / total**2
                best = int(np.argmax(value))
                if value[best] - value[groups[zone]] > LEAST_GAIN:
                    groups[zone], moved = best, True
        members = np.eye(len(between))[groups]
        sizes = members.T @ ends
        gain = 2 * (members.T @ between @ members) / total - 2 * np.outer(sizes, sizes) / total**2
        np.fill_diagonal(gain, 0)
        one, other = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[one, other] <= LEAST_GAIN:
            return groups
        groups[groups == other] = one


def zone_communities(trips: DataFrame) -> DataFrame:
    """Divide the zones into groups that mostly exchange trips among themselves: LocationID, group_id, group_size.

    The division has a high modularity: no move of a zone and no merge of two groups improves it.
    Only the trip counts of zone pairs reach the driver. More than ``MOST_ZONES`` zones are an error.
    """
    spark, ends = trips.sparkSession, F.array_sort(F.array(PICKUP, DROP))
    pairs = trips.groupBy(ends[0].alias("a"), ends[1].alias("b")).count()
    pairs = pairs.where("a is not null and b is not null")
    zones = pairs.select(F.explode(F.array("a", "b")).alias("zone")).distinct()
    if zones.limit(MOST_ZONES + 1).count() > MOST_ZONES:
        raise ValueError(f"more than {MOST_ZONES} zones")
    table = pairs.toPandas()
    ids = np.unique(table[["a", "b"]].to_numpy())
    a, b = np.searchsorted(ids, table["a"]), np.searchsorted(ids, table["b"])
    between = np.zeros((len(ids), len(ids)))
    np.add.at(between, (a, b), table["count"].to_numpy(float))
    groups = _divide(between + between.T) if len(ids) else ids
    first = {g: int(ids[groups == g].min()) for g in np.unique(groups)}
    rows = [(int(i), first[g], int((groups == g).sum())) for i, g in zip(ids, groups, strict=True)]
    return spark.createDataFrame(rows, "LocationID int, group_id int, group_size long")
