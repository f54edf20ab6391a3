"""Graph jobs over trips: ranks, travel times and communities of zones, and affiliations of bases."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cabstar.jobs.common import run_dir, unified_facts
from cabstar.jobs.warehouse import delivered_months
from cabstar.plans import affiliations as A
from cabstar.plans import graphs as G
from cabstar.plans import zones as Z
from cabstar.session import checkpoint_reliably, new_run_dir
from cabstar.sources.tables import read_table


def zone_flow_pagerank(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Zones ranked by trip flow with PageRank over the zone-to-zone trip graph."""
    return G.zone_flow_pagerank(unified_facts(spark, source_dir, fact_warehouse))


def base_affiliation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispatching bases grouped into components linked by affiliated-base references."""
    return G.base_affiliation_groups(read_table(spark, source_dir, "fhv_trips"))


def base_affiliation_history(
    spark: SparkSession, source_dir: str, months: Iterable[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Periods in which each for-hire base worked with an affiliated base, loaded month by month into a stored table."""
    root, trips = run_dir(spark, warehouse, "affiliations"), read_table(spark, source_dir, "fhv_trips")
    for month in months or [m for m in delivered_months(spark, source_dir, "fhv_trips") if re.match(A.MONTH, m)]:
        history = A.load_affiliation_month(spark, trips, month, root)
    return history


def zone_travel_times(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Fastest travel time between all pairs of zones that trips connect, also by way of other zones."""
    legs = checkpoint_reliably(Z.median_legs(unified_facts(spark, source_dir, fact_warehouse)))
    return Z.fastest_routes(legs, new_run_dir(spark, "travel-times"))


def zone_communities(spark: SparkSession, source_dir: str, fact_warehouse: str | None = None) -> DataFrame:
    """Zones in groups that mostly exchange trips among themselves."""
    return Z.zone_communities(unified_facts(spark, source_dir, fact_warehouse))


BASE_AFFILIATION_HISTORY_SQL = """WITH m AS (
  SELECT upper(trim(Dispatching_base_number)) AS base, upper(trim(Dispatching_base_num)) AS affiliate, strptime(file_month, '%Y%m') AS month, count(*) AS trips
  FROM fhv_trips WHERE trim(Dispatching_base_number) <> '' AND trim(Dispatching_base_num) <> '' GROUP BY ALL)
SELECT base, affiliate, CAST(min(month) AS DATE) AS valid_from, CAST(max(month) AS DATE) AS valid_to, CAST(sum(trips) AS BIGINT) AS trips
FROM (SELECT *, month - INTERVAL 1 MONTH * row_number() OVER (PARTITION BY base, affiliate ORDER BY month) AS run FROM m)
GROUP BY base, affiliate, run"""

BASE_AFFILIATION_GROUPS_SQL = """WITH RECURSIVE
p AS (SELECT DISTINCT upper(trim(Dispatching_base_number)) AS a, upper(trim(Dispatching_base_num)) AS b FROM fhv_trips),
n AS (SELECT a AS node FROM p WHERE a IS NOT NULL AND a <> '' UNION SELECT b FROM p WHERE b IS NOT NULL AND b <> ''),
e AS (SELECT a, b FROM p WHERE a <> '' AND b <> '' AND a <> b UNION SELECT b, a FROM p WHERE a <> '' AND b <> '' AND a <> b),
reach(node, r) AS (SELECT node, node FROM n UNION SELECT e.b, reach.r FROM reach JOIN e ON e.a = reach.node),
g AS (SELECT node, min(r) AS group_id FROM reach GROUP BY node)
SELECT node AS license, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""
