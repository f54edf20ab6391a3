"""Report jobs over the fact rows of every delivered file month.

Each job cleans the raw trip tables by the fact rules (per file month) and
aggregates them; nothing is written. The ``*_SQL`` constants restate each
report in DuckDB SQL over the delivered tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.jobs.common import all_facts, feed_inputs, unified_facts
from cabstar.jobs.fact_sql import (
    FHV_FACTS_SQL,
    METERED_FACT_SELECT,
    METERED_FACTS_SQL,
    UNIFIED_FACTS_SQL,
    YELLOW_FACTS_SQL,
)
from cabstar.jobs.streams import FIRST_DELIVERY_PER_RIDE_SQL, stream_dedup_rides
from cabstar.plans import reports as R
from cabstar.plans.facts import metered_layout, yellow_fact
from cabstar.schemas import FHV_FACT_COLUMNS, METERED_FACT_COLUMNS
from cabstar.sources.tables import read_table


def _metered(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    facts = all_facts(spark, source_dir, fact_warehouse)
    return metered_layout(facts["yellow"], facts["green"])


def vendor_monthly_summary(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Monthly trips, revenue and distance per meter vendor, metered feeds."""
    return R.vendor_monthly_summary(_metered(spark, source_dir, fact_warehouse))


VENDOR_MONTHLY_SUMMARY_SQL = f"""SELECT feed, VendorID, TripYear, TripMonth, count(*) AS trips,
  sum(TotalAmount) AS revenue, avg(CASE WHEN isfinite(TripDistance) THEN TripDistance END) AS avg_distance,
  avg(PassengerCount) AS avg_passengers
FROM ({METERED_FACTS_SQL}) GROUP BY ALL"""


def passenger_count_distribution(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Share of trips by passenger count within each feed and month."""
    return R.passenger_count_distribution(_metered(spark, source_dir, fact_warehouse))


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""SELECT feed, TripYear, TripMonth, PassengerCount, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY feed, TripYear, TripMonth) AS share
FROM ({METERED_FACTS_SQL}) GROUP BY feed, TripYear, TripMonth, PassengerCount"""


def top_destinations_per_zone(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Three most common drop-off zones of every pickup zone, all feeds."""
    return R.top_destinations_per_zone(unified_facts(spark, source_dir, fact_warehouse))


TOP_DESTINATIONS_PER_ZONE_SQL = f"""SELECT PickupLocationId, CAST(rank AS INTEGER) AS rank, DropLocationId, trips, share FROM (
  SELECT PickupLocationId, DropLocationId, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY PickupLocationId) AS share,
    row_number() OVER (PARTITION BY PickupLocationId ORDER BY count(*) DESC, DropLocationId) AS rank
  FROM ({UNIFIED_FACTS_SQL}) GROUP BY PickupLocationId, DropLocationId) WHERE rank <= 3"""


def surviving_twin_trips(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Fact rows that are identical after projection, per feed and file month."""
    facts = all_facts(spark, source_dir, fact_warehouse, extra=["file_month"])
    metered = R.surviving_twin_trips(
        facts["yellow"].withColumn("feed", F.lit("yellow")).unionByName(facts["green"].withColumn("feed", F.lit("green"))),
        METERED_FACT_COLUMNS,
    )
    fhv = R.surviving_twin_trips(facts["fhv"].withColumn("feed", F.lit("fhv")), FHV_FACT_COLUMNS)
    return metered.unionByName(fhv)


SURVIVING_TWIN_TRIPS_SQL = f"""WITH f AS (
  SELECT feed, file_month, {METERED_FACT_SELECT}, NULL AS BaseLicenseNumber FROM ({METERED_FACTS_SQL})
  UNION ALL SELECT 'fhv', file_month, NULL, NULL, NULL, PickupTime, DropTime, PickupLocationId, DropLocationId,
    NULL, NULL, TripYear, TripMonth, TripDay, TripTimeInMinutes, TripType, BaseLicenseNumber FROM ({FHV_FACTS_SQL}))
SELECT feed, file_month, CAST(sum(n) AS BIGINT) AS fact_rows, count(*) AS distinct_fact_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS twin_rows
FROM (SELECT *, count(*) AS n FROM f GROUP BY ALL) GROUP BY feed, file_month"""


def unified_trips(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """One trip table across the three feeds in a shared column layout."""
    return unified_facts(spark, source_dir, fact_warehouse)


UNIFIED_TRIPS_SQL = f"SELECT * EXCLUDE (file_month) FROM ({UNIFIED_FACTS_SQL})"


def daily_trip_summary(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Daily trips, shared trips, revenue, distance and duration per feed."""
    return R.daily_trip_summary(unified_facts(spark, source_dir, fact_warehouse))


DAILY_TRIP_SUMMARY_SQL = f"""SELECT feed, TripYear, TripMonth, TripDay, count(*) AS trips,
  count(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_trips, sum(TotalAmount) AS revenue,
  avg(TripDistance) AS avg_distance, avg(TripTimeInMinutes) AS avg_minutes
FROM ({UNIFIED_FACTS_SQL}) GROUP BY ALL"""


def monthly_kpis_by_feed(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Monthly trips, shared share, revenue, negative durations and pickup zones per feed."""
    return R.monthly_kpis_by_feed(unified_facts(spark, source_dir, fact_warehouse))


MONTHLY_KPIS_BY_FEED_SQL = f"""SELECT feed, TripYear, TripMonth, count(*) AS trips,
  count(*) FILTER (WHERE TripType = 'SharedTrip') / count(*) AS shared_share, sum(TotalAmount) AS revenue,
  count(*) FILTER (WHERE TripTimeInMinutes < 0) AS negative_duration_trips,
  count(DISTINCT PickupLocationId) AS pickup_zones
FROM ({UNIFIED_FACTS_SQL}) GROUP BY ALL"""


def zone_pickup_dropoff_matrix(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Trips and mean minutes for every pickup and drop-off zone pair, all feeds."""
    return R.zone_pickup_dropoff_matrix(unified_facts(spark, source_dir, fact_warehouse))


ZONE_PICKUP_DROPOFF_MATRIX_SQL = f"""SELECT PickupLocationId, DropLocationId, count(*) AS trips,
  count(*) FILTER (WHERE feed = 'yellow') AS yellow_trips, count(*) FILTER (WHERE feed = 'green') AS green_trips,
  count(*) FILTER (WHERE feed = 'fhv') AS fhv_trips, avg(TripTimeInMinutes) AS avg_minutes
FROM ({UNIFIED_FACTS_SQL}) GROUP BY ALL"""


def top_pickup_zones_by_borough(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Five busiest pickup zones per borough and month, metered feeds."""
    return R.top_pickup_zones_by_borough(_metered(spark, source_dir, fact_warehouse), read_table(spark, source_dir, "taxi_zones"))


TOP_PICKUP_ZONES_BY_BOROUGH_SQL = f"""SELECT Borough, TripYear, TripMonth, CAST(rank AS INTEGER) AS rank, LocationID, Zone, trips FROM (
  SELECT z.Borough, f.TripYear, f.TripMonth, z.LocationID, z.Zone, count(*) AS trips,
    row_number() OVER (PARTITION BY z.Borough, f.TripYear, f.TripMonth ORDER BY count(*) DESC, z.LocationID) AS rank
  FROM ({METERED_FACTS_SQL}) f JOIN taxi_zones z ON f.PickupLocationId = z.LocationID
  WHERE f.TripYear IS NOT NULL AND f.TripMonth IS NOT NULL
  GROUP BY z.Borough, f.TripYear, f.TripMonth, z.LocationID, z.Zone) WHERE rank <= 5"""


def hourly_demand_by_zone(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Trips per pickup zone and hour of day, with active days, all feeds."""
    return R.hourly_demand_by_zone(unified_facts(spark, source_dir, fact_warehouse))


HOURLY_DEMAND_BY_ZONE_SQL = f"""SELECT PickupLocationId, CAST(hour(PickupTime) AS INTEGER) AS hour_of_day, count(*) AS trips,
  count(DISTINCT CAST(PickupTime AS DATE)) AS days, count(*) / count(DISTINCT CAST(PickupTime AS DATE)) AS avg_trips_per_day
FROM ({UNIFIED_FACTS_SQL}) WHERE PickupTime IS NOT NULL GROUP BY ALL"""


def payment_mix_by_month(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Trips, revenue and share per payment type and month, with the type's name."""
    return R.payment_mix_by_month(_metered(spark, source_dir, fact_warehouse), read_table(spark, source_dir, "payment_types"))


PAYMENT_MIX_BY_MONTH_SQL = f"""SELECT f.TripYear, f.TripMonth, f.PaymentType, p.PaymentType AS PaymentTypeName,
  count(*) AS trips, sum(f.TotalAmount) AS revenue,
  count(*) / sum(count(*)) OVER (PARTITION BY f.TripYear, f.TripMonth) AS share
FROM ({METERED_FACTS_SQL}) f LEFT JOIN payment_types p ON f.PaymentType = p.PaymentTypeID
GROUP BY f.TripYear, f.TripMonth, f.PaymentType, p.PaymentType"""


def fact_enriched_with_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow fact rows with borough and zone names of both ends."""
    raw = feed_inputs(spark, source_dir)["yellow"]
    return R.fact_enriched_with_zones(yellow_fact(raw), read_table(spark, source_dir, "taxi_zones"))


FACT_ENRICHED_WITH_ZONES_SQL = f"""SELECT {', '.join('f.' + c for c in METERED_FACT_SELECT.split(', '))},
  pz.Borough AS PickupBorough, pz.Zone AS PickupZone, dz.Borough AS DropBorough, dz.Zone AS DropZone
FROM ({YELLOW_FACTS_SQL}) f LEFT JOIN taxi_zones pz ON f.PickupLocationId = pz.LocationID
LEFT JOIN taxi_zones dz ON f.DropLocationId = dz.LocationID"""


def fhv_trips_by_base(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Monthly for-hire trips and shared rides per dispatching base, with its operator name."""
    facts = all_facts(spark, source_dir, fact_warehouse)
    return R.fhv_trips_by_base(facts["fhv"], read_table(spark, source_dir, "fhv_bases"))


FHV_TRIPS_BY_BASE_SQL = f"""WITH reg AS (SELECT upper(trim(license_number)) AS l, min(entity_name) AS EntityName
  FROM fhv_bases WHERE license_number IS NOT NULL GROUP BY 1),
c AS (SELECT upper(trim(BaseLicenseNumber)) AS base, TripYear, TripMonth, count(*) AS trips,
  count(*) FILTER (WHERE TripType = 'SharedTrip') AS shared_trips FROM ({FHV_FACTS_SQL}) GROUP BY ALL)
SELECT c.base, c.TripYear, c.TripMonth, c.trips, c.shared_trips, reg.l IS NOT NULL AS registered, reg.EntityName
FROM c LEFT JOIN reg ON c.base = reg.l"""


def running_daily_revenue(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Daily revenue and month-to-date running revenue per metered feed."""
    return R.running_daily_revenue(_metered(spark, source_dir, fact_warehouse))


RUNNING_DAILY_REVENUE_SQL = f"""SELECT feed, TripYear, TripMonth, TripDay, sum(TotalAmount) AS revenue,
  sum(sum(TotalAmount)) OVER (PARTITION BY feed, TripYear, TripMonth ORDER BY TripDay
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM ({METERED_FACTS_SQL}) WHERE TripDay IS NOT NULL GROUP BY feed, TripYear, TripMonth, TripDay"""


def zone_revenue_rank(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Pickup zones ranked by metered revenue within each month."""
    return R.zone_revenue_rank(_metered(spark, source_dir, fact_warehouse))


ZONE_REVENUE_RANK_SQL = f"""SELECT TripYear, TripMonth, PickupLocationId, sum(TotalAmount) AS revenue, count(*) AS trips,
  CAST(rank() OVER (PARTITION BY TripYear, TripMonth ORDER BY round(sum(TotalAmount), 6) DESC) AS INTEGER) AS rank
FROM ({METERED_FACTS_SQL}) WHERE TripYear IS NOT NULL AND TripMonth IS NOT NULL
GROUP BY TripYear, TripMonth, PickupLocationId"""


def negative_duration_trips(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Fact trips whose drop-off precedes the pickup, all feeds."""
    return R.negative_duration_trips(unified_facts(spark, source_dir, fact_warehouse))


NEGATIVE_DURATION_TRIPS_SQL = f"""SELECT feed, PickupTime, DropTime, PickupLocationId, DropLocationId, TripTimeInMinutes,
  VendorID, BaseLicenseNumber FROM ({UNIFIED_FACTS_SQL}) WHERE TripTimeInMinutes < 0"""


def trip_duration_median_by_zone(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Exact median trip duration per pickup zone, yellow trips."""
    return R.trip_duration_median_by_zone(all_facts(spark, source_dir, fact_warehouse)["yellow"])


TRIP_DURATION_MEDIAN_BY_ZONE_SQL = f"""SELECT PickupLocationId, count(*) AS trips,
  quantile_cont(TripTimeInMinutes, 0.5) AS median_minutes, min(TripTimeInMinutes) AS min_minutes,
  max(TripTimeInMinutes) AS max_minutes
FROM ({YELLOW_FACTS_SQL}) WHERE TripTimeInMinutes IS NOT NULL GROUP BY PickupLocationId"""


def trip_duration_quantiles_approx(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per pickup zone, all feeds."""
    return R.trip_duration_quantiles_approx(unified_facts(spark, source_dir, fact_warehouse))


def heavy_hitter_zone_pairs_approx(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Zone pairs holding a large share of all trips, with their trip counts."""
    return R.heavy_hitter_zone_pairs(unified_facts(spark, source_dir, fact_warehouse))


def fare_outliers(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Yellow trips whose fare per mile is far outside their pickup zone's usual range."""
    return R.fare_outliers(all_facts(spark, source_dir, fact_warehouse)["yellow"])


FARE_OUTLIERS_SQL = f"""WITH r AS (SELECT {METERED_FACT_SELECT}, TotalAmount / TripDistance AS fare_per_mile
  FROM ({YELLOW_FACTS_SQL}) WHERE TripDistance > 0 AND isfinite(TripDistance) AND TotalAmount IS NOT NULL),
b AS (SELECT PickupLocationId, quantile_cont(fare_per_mile, 0.25) AS q1, quantile_cont(fare_per_mile, 0.75) AS q3
  FROM r GROUP BY PickupLocationId)
SELECT r.*, b.q1, b.q3 FROM r JOIN b USING (PickupLocationId)
WHERE r.fare_per_mile < b.q1 - 3 * (b.q3 - b.q1) OR r.fare_per_mile > b.q3 + 3 * (b.q3 - b.q1)"""


def avg_speed_by_zone_hour(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Mean trip speed per pickup zone and hour of day, metered trips."""
    return R.avg_speed_by_zone_hour(_metered(spark, source_dir, fact_warehouse))


AVG_SPEED_BY_ZONE_HOUR_SQL = f"""SELECT PickupLocationId, CAST(hour(PickupTime) AS INTEGER) AS hour_of_day, count(*) AS trips,
  sum(TripDistance) / (sum(TripTimeInMinutes) / 60.0) AS avg_mph
FROM ({METERED_FACTS_SQL})
WHERE TripTimeInMinutes > 0 AND isfinite(TripDistance) AND TripDistance BETWEEN 0 AND 200 AND PickupTime IS NOT NULL
GROUP BY ALL"""


def port_terminal_trips(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Monthly trips to, from and between airport zones, per feed."""
    return R.port_terminal_trips(unified_facts(spark, source_dir, fact_warehouse), read_table(spark, source_dir, "taxi_zones"))


PORT_TERMINAL_TRIPS_SQL = f"""WITH a AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
f AS (SELECT feed, TripYear, TripMonth, TripTimeInMinutes,
  PickupLocationId IN (SELECT LocationID FROM a) AS pu, DropLocationId IN (SELECT LocationID FROM a) AS dz
  FROM ({UNIFIED_FACTS_SQL}))
SELECT feed, TripYear, TripMonth,
  CASE WHEN pu AND dz THEN 'both' WHEN pu THEN 'from' ELSE 'to' END AS direction,
  count(*) AS trips, avg(TripTimeInMinutes) AS avg_minutes
FROM f WHERE pu OR dz GROUP BY ALL"""


def trips_unknown_zone(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Zone ids used by fact trips that the zone table does not know, per feed."""
    return R.trips_unknown_zone(unified_facts(spark, source_dir, fact_warehouse), read_table(spark, source_dir, "taxi_zones"))


TRIPS_UNKNOWN_ZONE_SQL = f"""WITH e AS (
  SELECT feed, PickupLocationId AS location_id, 1 AS pu, 0 AS dz FROM ({UNIFIED_FACTS_SQL})
  UNION ALL SELECT feed, DropLocationId, 0, 1 FROM ({UNIFIED_FACTS_SQL}))
SELECT feed, location_id, CAST(sum(pu) AS BIGINT) AS pickup_trips, CAST(sum(dz) AS BIGINT) AS dropoff_trips
FROM e WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY feed, location_id"""


def fhv_trips_unknown_base(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """For-hire trips whose dispatching base is missing from the base registry."""
    return R.fhv_trips_unknown_base(all_facts(spark, source_dir, fact_warehouse)["fhv"], read_table(spark, source_dir, "fhv_bases"))


FHV_TRIPS_UNKNOWN_BASE_SQL = f"""SELECT BaseLicenseNumber, count(*) AS trips, min(PickupTime) AS first_pickup, max(PickupTime) AS last_pickup
FROM ({FHV_FACTS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM fhv_bases b WHERE upper(trim(b.license_number)) = upper(trim(f.BaseLicenseNumber)))
GROUP BY BaseLicenseNumber"""


def sample_trips_stratified(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded one-percent Bernoulli sample of yellow fact trips within each pickup month."""
    raw = feed_inputs(spark, source_dir)["yellow"]
    return R.sample_facts(raw, fraction, seed)


def shareable_solo_trips(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Solo metered trips per zone pair, and how many could have shared a cab within five minutes."""
    return R.shareable_solo_trips(_metered(spark, source_dir, fact_warehouse))


SHAREABLE_SOLO_TRIPS_SQL = f"""WITH t AS (
  SELECT PickupLocationId, DropLocationId, PickupTime,
    lag(PickupTime) OVER w AS before, lead(PickupTime) OVER w AS after
  FROM (SELECT DISTINCT feed, {METERED_FACT_SELECT} FROM ({METERED_FACTS_SQL})
        WHERE TripType = 'SoloTrip' AND PickupTime IS NOT NULL)
  WINDOW w AS (PARTITION BY PickupLocationId, DropLocationId ORDER BY PickupTime))
SELECT PickupLocationId, DropLocationId, count(*) AS solo_trips,
  count(*) FILTER (WHERE PickupTime - before <= INTERVAL 5 MINUTE OR after - PickupTime <= INTERVAL 5 MINUTE) AS shareable_trips,
  shareable_trips / solo_trips AS shareable_share
FROM t GROUP BY PickupLocationId, DropLocationId"""


def reconcile_stream_with_trip_files(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Streamed rides, each counted once, against the metered trips filed later, per day and zone."""
    return R.reconcile_rides(stream_dedup_rides(spark, source_dir), _metered(spark, source_dir, fact_warehouse))


STREAM_AGAINST_TRIP_FILES_SQL = f"""SELECT pickup_date, PickupLocationId, CAST(sum(s) AS BIGINT) AS streamed_rides,
  CAST(sum(f) AS BIGINT) AS filed_trips, CAST(sum(f) - sum(s) AS BIGINT) AS missing_rides
FROM (SELECT CAST(PickupTime AS DATE) AS pickup_date, PickupLocationId, 1 AS s, 0 AS f FROM ({FIRST_DELIVERY_PER_RIDE_SQL})
      UNION ALL SELECT CAST(PickupTime AS DATE), PickupLocationId, 0, 1 FROM ({METERED_FACTS_SQL}))
WHERE pickup_date IS NOT NULL GROUP BY pickup_date, PickupLocationId"""
