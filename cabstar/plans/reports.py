"""Reports over fact rows: volumes, revenue, durations, zones and ranks.

Every report takes fact DataFrames (as produced by ``cabstar.plans.facts``)
and aggregates before any join or ranking, so the wide steps move aggregated
rows; partial aggregation collapses hot keys (a busy zone, a busy base)
map-side. Dimension tables are joined only after aggregation, broadcast when
their size has been checked.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions.events import ntz_as_utc, utc_date
from cabstar.functions.trips import SHARED_TRIP, SOLO_TRIP
from cabstar.operators.joins import broadcast_if_small
from cabstar.operators.quantiles import exact_percentiles
from cabstar.operators.ranking import top_k_per_group, with_group_share
from cabstar.plans.facts import clean_rows, project_fact
from cabstar.session import checkpoint_reliably
from cabstar.schemas import YELLOW, Feed

# Trips are put in order together over so many times the span within which they can share a cab: a day for five minutes.
SPANS_PER_BLOCK = 288


def _shared() -> F.Column:
    return (F.col("TripType") == F.lit(SHARED_TRIP)).cast("long")


def _finite(c: str) -> F.Column:
    return ~F.isnan(F.col(c)) & (F.abs(F.col(c)) != F.lit(float("inf")))


def vendor_monthly_summary(metered: DataFrame) -> DataFrame:
    """Trips, revenue, mean finite distance and mean passengers per feed, vendor and month."""
    return metered.groupBy("feed", "VendorID", "TripYear", "TripMonth").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("TotalAmount").alias("revenue"),
        F.avg(F.when(_finite("TripDistance"), F.col("TripDistance"))).alias("avg_distance"),
        F.avg("PassengerCount").alias("avg_passengers"),
    )


def passenger_count_distribution(metered: DataFrame) -> DataFrame:
    """Trips per passenger count within feed and month, with its share of the month."""
    counts = metered.groupBy("feed", "TripYear", "TripMonth", "PassengerCount").agg(F.count(F.lit(1)).alias("trips"))
    return with_group_share(counts, ["feed", "TripYear", "TripMonth"], "trips")


def top_destinations_per_zone(unified: DataFrame, k: int = 3) -> DataFrame:
    """The k most common drop-off zones of each pickup zone, with their share."""
    pairs = unified.groupBy("PickupLocationId", "DropLocationId").agg(F.count(F.lit(1)).alias("trips"))
    pairs = with_group_share(pairs, ["PickupLocationId"], "trips")
    top = top_k_per_group(pairs, ["PickupLocationId"], [F.col("trips").desc(), F.col("DropLocationId").asc()], k)
    return top.select("PickupLocationId", F.col("rank").cast("int"), "DropLocationId", "trips", "share")


def surviving_twin_trips(facts_with_month: DataFrame, fact_columns: list[str]) -> DataFrame:
    """Per feed and file month: fact rows, distinct fact rows and their difference."""
    distinct_rows = facts_with_month.groupBy("feed", "file_month", *fact_columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("feed", "file_month")
        .agg(F.sum("n").alias("fact_rows"), F.count(F.lit(1)).alias("distinct_fact_rows"))
        .withColumn("twin_rows", F.col("fact_rows") - F.col("distinct_fact_rows"))
    )


def daily_trip_summary(unified: DataFrame) -> DataFrame:
    """Trips, shared trips, revenue, mean distance and mean minutes per feed and day."""
    return unified.groupBy("feed", "TripYear", "TripMonth", "TripDay").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_shared()).alias("shared_trips"),
        F.sum("TotalAmount").alias("revenue"),
        F.avg("TripDistance").alias("avg_distance"),
        F.avg("TripTimeInMinutes").alias("avg_minutes"),
    )


def monthly_kpis_by_feed(unified: DataFrame) -> DataFrame:
    """Trips, shared share, revenue, negative durations and pickup zones per feed and month."""
    return unified.groupBy("feed", "TripYear", "TripMonth").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum(_shared()) / F.count(F.lit(1))).alias("shared_share"),
        F.sum("TotalAmount").alias("revenue"),
        F.count_if(F.col("TripTimeInMinutes") < 0).alias("negative_duration_trips"),
        F.count_distinct("PickupLocationId").alias("pickup_zones"),
    )


def zone_pickup_dropoff_matrix(unified: DataFrame) -> DataFrame:
    """Trips per feed and mean minutes for every pickup and drop-off zone pair."""
    return unified.groupBy("PickupLocationId", "DropLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("feed") == "yellow").alias("yellow_trips"),
        F.count_if(F.col("feed") == "green").alias("green_trips"),
        F.count_if(F.col("feed") == "fhv").alias("fhv_trips"),
        F.avg("TripTimeInMinutes").alias("avg_minutes"),
    )


def top_pickup_zones_by_borough(metered: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest pickup zones of each borough and month (zones without a match dropped)."""
    counts = (
        metered.where(F.col("TripYear").isNotNull() & F.col("TripMonth").isNotNull())
        .groupBy("PickupLocationId", "TripYear", "TripMonth")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    z = broadcast_if_small(zones.select("LocationID", "Borough", "Zone"))
    joined = counts.join(z, counts.PickupLocationId == z.LocationID, "inner")
    top = top_k_per_group(
        joined, ["Borough", "TripYear", "TripMonth"], [F.col("trips").desc(), F.col("LocationID").asc()], k
    )
    return top.select("Borough", "TripYear", "TripMonth", F.col("rank").cast("int"), "LocationID", "Zone", "trips")


def hourly_demand_by_zone(unified: DataFrame) -> DataFrame:
    """Trips, active days and trips per active day per pickup zone and hour of day."""
    per_day = (
        unified.where(F.col("PickupTime").isNotNull())
        .groupBy("PickupLocationId", F.hour("PickupTime").alias("hour_of_day"), F.to_date("PickupTime").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_day.groupBy("PickupLocationId", "hour_of_day")
        .agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_trips_per_day", F.col("trips") / F.col("days"))
    )


def payment_mix_by_month(metered: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Trips, revenue and share per payment type and month, with the payment type name."""
    counts = metered.groupBy("TripYear", "TripMonth", "PaymentType").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("TotalAmount").alias("revenue")
    )
    counts = with_group_share(counts, ["TripYear", "TripMonth"], "trips")
    names = broadcast_if_small(
        payment_types.groupBy("PaymentTypeID").agg(F.min("PaymentType").alias("PaymentTypeName"))
    )
    joined = counts.join(names, counts.PaymentType == names.PaymentTypeID, "left")
    return joined.select("TripYear", "TripMonth", "PaymentType", "PaymentTypeName", "trips", "revenue", "share")


def fact_enriched_with_zones(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows with borough and zone names of both ends (NULL when unknown)."""
    z = broadcast_if_small(zones.select("LocationID", "Borough", "Zone"))
    pick = z.select(F.col("LocationID").alias("__pu"), F.col("Borough").alias("PickupBorough"), F.col("Zone").alias("PickupZone"))
    drop = z.select(F.col("LocationID").alias("__do"), F.col("Borough").alias("DropBorough"), F.col("Zone").alias("DropZone"))
    out = fact.join(pick, fact.PickupLocationId == pick.__pu, "left").join(drop, F.col("DropLocationId") == drop.__do, "left")
    return out.drop("__pu", "__do")


def running_daily_revenue(metered: DataFrame) -> DataFrame:
    """Daily revenue per feed and its running total within the month."""
    daily = (
        metered.where(F.col("TripDay").isNotNull())
        .groupBy("feed", "TripYear", "TripMonth", "TripDay")
        .agg(F.sum("TotalAmount").alias("revenue"))
    )
    w = Window.partitionBy("feed", "TripYear", "TripMonth").orderBy("TripDay").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("month_to_date", F.sum("revenue").over(w))


def zone_revenue_rank(metered: DataFrame) -> DataFrame:
    """Pickup zones ranked by revenue within each month (ties share a rank)."""
    per_zone = (
        metered.where(F.col("TripYear").isNotNull() & F.col("TripMonth").isNotNull())
        .groupBy("TripYear", "TripMonth", "PickupLocationId")
        .agg(F.sum("TotalAmount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    )
    # Revenue is compared at micro-dollar precision, so that float summation
    # order cannot split a tie.
    w = Window.partitionBy("TripYear", "TripMonth").orderBy(F.round("revenue", 6).desc())
    return per_zone.withColumn("rank", F.rank().over(w).cast("int"))


def negative_duration_trips(unified: DataFrame) -> DataFrame:
    """Fact rows whose drop-off precedes the pickup."""
    return unified.where(F.col("TripTimeInMinutes") < 0).select(
        "feed", "PickupTime", "DropTime", "PickupLocationId", "DropLocationId", "TripTimeInMinutes", "VendorID", "BaseLicenseNumber"
    )


def trip_duration_median_by_zone(fact: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum duration per pickup zone.

    The (zone, minutes) pairs are computed once and checkpointed; the median is
    found by selection (see ``exact_percentiles``), so a busy zone with many
    distinct durations -- stray years give millions of them -- is spread over
    all tasks instead of being held in one.
    """
    narrow = checkpoint_reliably(
        fact.where(F.col("TripTimeInMinutes").isNotNull()).select("PickupLocationId", "TripTimeInMinutes")
    )
    medians = exact_percentiles(narrow, ["PickupLocationId"], "TripTimeInMinutes", [0.5], materialize=False)
    stats = narrow.groupBy("PickupLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("TripTimeInMinutes").alias("min_minutes"),
        F.max("TripTimeInMinutes").alias("max_minutes"),
    )
    m = medians.select(F.col("PickupLocationId").alias("__zone"), F.col("q0").alias("median_minutes"))
    joined = stats.join(m, stats.PickupLocationId.eqNullSafe(m.__zone), "left")
    return joined.select("PickupLocationId", "trips", "median_minutes", "min_minutes", "max_minutes")


def trip_duration_quantiles_approx(unified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per pickup zone.

    A mergeable quantile sketch per zone: rank error at most trips / accuracy.
    """
    q = F.percentile_approx("TripTimeInMinutes", [0.5, 0.9, 0.99], accuracy)
    return (
        unified.where(F.col("TripTimeInMinutes").isNotNull())
        .groupBy("PickupLocationId")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("PickupLocationId", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitter_zone_pairs(unified: DataFrame, report_share: float = 0.00375) -> DataFrame:
    """Zone pairs holding at least ``report_share`` of all trips, with their trip count.

    Pairs are counted exactly with a partially aggregated group-by (the number
    of pairs is bounded by the square of the zone count), so every pair at or
    above 0.5% of trips is reported, none below 0.25%, and counts are exact.
    """
    pairs = unified.groupBy("PickupLocationId", "DropLocationId").agg(F.count(F.lit(1)).alias("trips"))
    # The total is summed from the aggregated pairs, so the scalar subquery can
    # reuse the pairs' shuffle instead of cleaning the trips a second time.
    total = pairs.select(F.sum("trips")).scalar()
    return pairs.where(F.col("trips") >= total * F.lit(report_share))


def fare_outliers(fact: DataFrame, fence: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies beyond ``fence`` inter-quartile ranges of their zone.

    Quartiles are exact (linear interpolation between neighbouring values) and
    computed by selection, so a busy zone with many distinct fares is spread
    over all tasks.
    """
    rated = checkpoint_reliably(
        fact.where((F.col("TripDistance") > 0) & _finite("TripDistance") & F.col("TotalAmount").isNotNull()).withColumn(
            "fare_per_mile", F.col("TotalAmount") / F.col("TripDistance")
        )
    )
    quartiles = checkpoint_reliably(
        exact_percentiles(rated, ["PickupLocationId"], "fare_per_mile", [0.25, 0.75], materialize=False)
    )
    bounds = broadcast_if_small(
        quartiles.select(F.col("PickupLocationId").alias("__zone"), F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    )
    joined = rated.join(bounds, rated.PickupLocationId.eqNullSafe(bounds.__zone), "inner").drop("__zone")
    iqr = F.col("q3") - F.col("q1")
    return joined.where(
        (F.col("fare_per_mile") < F.col("q1") - F.lit(fence) * iqr) | (F.col("fare_per_mile") > F.col("q3") + F.lit(fence) * iqr)
    )


def avg_speed_by_zone_hour(metered: DataFrame) -> DataFrame:
    """Mean speed (total miles over total hours) per pickup zone and hour of day."""
    usable = metered.where(
        (F.col("TripTimeInMinutes") > 0)
        & _finite("TripDistance")
        & (F.col("TripDistance") >= 0)
        & (F.col("TripDistance") <= 200)
        & F.col("PickupTime").isNotNull()
    )
    return (
        usable.groupBy("PickupLocationId", F.hour("PickupTime").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("TripDistance").alias("__miles"), F.sum("TripTimeInMinutes").alias("__minutes"))
        .select("PickupLocationId", "hour_of_day", "trips", (F.col("__miles") / (F.col("__minutes") / F.lit(60.0))).alias("avg_mph"))
    )


def port_terminal_trips(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips from, to and between airport zones per feed."""
    airports = broadcast_if_small(
        zones.where(F.col("service_zone") == F.lit("Airports")).select(F.col("LocationID").alias("__airport")).distinct()
    )
    flagged = (
        unified.join(airports.withColumnRenamed("__airport", "__pu"), F.col("PickupLocationId") == F.col("__pu"), "left")
        .join(airports.withColumnRenamed("__airport", "__do"), F.col("DropLocationId") == F.col("__do"), "left")
    )
    from_airport = F.col("__pu").isNotNull()
    to_airport = F.col("__do").isNotNull()
    direction = (
        F.when(from_airport & to_airport, F.lit("both"))
        .when(from_airport, F.lit("from"))
        .when(to_airport, F.lit("to"))
    )
    return (
        flagged.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("feed", "TripYear", "TripMonth", "direction")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("TripTimeInMinutes").alias("avg_minutes"))
    )


def trips_unknown_zone(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Per feed, zone ids used by trips that the zone table does not know, with trip counts."""
    ends = unified.select(
        "feed",
        F.explode(
            F.array(
                F.struct(F.col("PickupLocationId").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col("DropLocationId").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        ).alias("e"),
    ).select("feed", "e.*")
    counts = (
        ends.where(F.col("location_id").isNotNull())
        .groupBy("feed", "location_id")
        .agg(F.sum("pu").cast("long").alias("pickup_trips"), F.sum("do").cast("long").alias("dropoff_trips"))
    )
    known = broadcast_if_small(zones.select(F.col("LocationID").alias("location_id")).distinct())
    return counts.join(known, "location_id", "left_anti").select("feed", "location_id", "pickup_trips", "dropoff_trips")


def normalised_license(c: F.Column) -> F.Column:
    return F.upper(F.trim(c))


def fhv_trips_by_base(fhv: DataFrame, bases: DataFrame) -> DataFrame:
    """Monthly for-hire trips and shared rides per base, with its registered operator name."""
    counts = (
        fhv.withColumn("base", normalised_license(F.col("BaseLicenseNumber")))
        .groupBy("base", "TripYear", "TripMonth")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_shared()).alias("shared_trips"))
    )
    registry = broadcast_if_small(
        bases.where(F.col("license_number").isNotNull())
        .groupBy(normalised_license(F.col("license_number")).alias("__license"))
        .agg(F.min("entity_name").alias("EntityName"))
    )
    joined = counts.join(registry, counts.base == registry.__license, "left")
    return joined.select(
        "base", "TripYear", "TripMonth", "trips", "shared_trips", F.col("__license").isNotNull().alias("registered"), "EntityName"
    )


def fhv_trips_unknown_base(fhv: DataFrame, bases: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base that no registry license matches."""
    registry = broadcast_if_small(
        bases.where(F.col("license_number").isNotNull()).select(normalised_license(F.col("license_number")).alias("__license")).distinct()
    )
    # Counted per base first, so that a busy base is one row when it meets the registry.
    counts = fhv.groupBy("BaseLicenseNumber").agg(
        F.count(F.lit(1)).alias("trips"), F.min("PickupTime").alias("first_pickup"), F.max("PickupTime").alias("last_pickup")
    )
    return counts.join(registry, normalised_license(counts.BaseLicenseNumber) == registry.__license, "left_anti")


def sample_facts(raw: DataFrame, fraction: float, seed: int, feed: Feed = YELLOW) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``.

    The draw is a seeded hash of the whole cleaned input row (unique after
    de-duplication) and of its pickup month, so it needs no shuffle, does not
    depend on partitioning or task order, and a rerun with the same seed keeps
    the same rows. Every stratum (pickup month) is thereby sampled on its own
    at the same rate.
    """
    clean = clean_rows(raw, feed)
    scale = 1 << 30
    stratum = [F.year(F.col(feed.pickup)), F.month(F.col(feed.pickup))]
    draw = F.pmod(F.xxhash64(F.lit(seed), *stratum, *[F.col(f"`{c}`") for c in clean.columns]), F.lit(scale))
    return project_fact(clean.where(draw < F.lit(int(fraction * scale))), feed)


def shareable_solo_trips(metered: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Per zone pair: solo trips, and those with another solo trip's pickup at most ``within_minutes`` away.

    ``metered`` has the fact columns and ``feed``; identical rows of a feed are one trip. Trips are shuffled
    and sorted once, by zone pair and block of about a day, and those at the edge of a block are also known to
    the next one. In that order copies of a trip stand together, and a trip needs only the nearest pickup
    before and after its own. No task holds all trips of a busy zone pair.
    """
    width = within_minutes * 60_000_000
    pair = ["PickupLocationId", "DropLocationId"]
    solo = metered.where((F.col("TripType") == SOLO_TRIP) & F.col("PickupTime").isNotNull())
    trips = solo.withColumn("at", F.unix_micros(ntz_as_utc(F.col("PickupTime")))).drop("PickupTime", "TripType")
    own, before, after = (F.floor((F.col("at") + step) / (width * SPANS_PER_BLOCK)) for step in (0, -width, width))
    known = trips.select("*", F.explode(F.array_distinct(F.array(own, before, after))).alias("block"))
    details = ["at", *(c for c in trips.columns if c not in (*pair, "at"))]
    ordered = Window.partitionBy(*pair, "block").orderBy(*details)
    is_copy = reduce(and_, (F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in details))
    distinct = known.withColumn("is_copy", is_copy).where(~F.col("is_copy"))
    # The same window again, so that the rows stay as they are sorted.
    near = distinct.withColumn("since", F.col("at") - F.lag("at").over(ordered)).withColumn("until", F.lead("at").over(ordered) - F.col("at"))
    totals = near.where(own == F.col("block")).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("solo_trips"), F.count_if((F.col("since") <= width) | (F.col("until") <= width)).alias("shareable_trips")
    )
    return totals.withColumn("shareable_share", F.col("shareable_trips") / F.col("solo_trips"))


def reconcile_rides(streamed: DataFrame, metered: DataFrame) -> DataFrame:
    """Rides seen in the stream against filed trips, per pickup day and zone.

    Rows without a pickup time are left out; a NULL zone is a group of its own. The day of a
    streamed ride is that in UTC, that of a filed trip is as written.
    """
    sides = [
        rows.where(F.col("PickupTime").isNotNull())
        .groupBy(day.alias("pickup_date"), "PickupLocationId")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("pickup_date", "PickupLocationId", (F.col("n") * a).alias("streamed"), (F.col("n") * b).alias("filed"))
        for rows, day, a, b in (
            (streamed, utc_date(F.col("PickupTime")), 1, 0),
            (metered, F.to_date("PickupTime"), 0, 1),
        )
    ]
    both = sides[0].unionByName(sides[1]).groupBy("pickup_date", "PickupLocationId")
    counts = both.agg(F.sum("streamed").alias("streamed_rides"), F.sum("filed").alias("filed_trips"))
    return counts.withColumn("missing_rides", F.col("filed_trips") - F.col("streamed_rides"))
