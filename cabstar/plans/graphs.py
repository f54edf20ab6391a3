"""Graph reports: zone flow PageRank and dispatching-base affiliation groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.graph import connected_components, pagerank
from cabstar.plans.reports import normalised_license
from cabstar.session import checkpoint_reliably


def zone_flow_pagerank(unified: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones over the trip graph (edge weight = trips from pickup to drop-off)."""
    edges = unified.groupBy(F.col("PickupLocationId").alias("src"), F.col("DropLocationId").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    ranks = pagerank(edges, damping=damping)
    return ranks.select(
        F.col("node").cast("int").alias("LocationID"),
        "pagerank",
        F.col("out_weight").alias("out_trips"),
        F.col("in_weight").alias("in_trips"),
    )


def base_affiliation_groups(fhv_raw: DataFrame) -> DataFrame:
    """Connected groups of bases linked by a trip's dispatching and affiliated base."""
    pairs = fhv_raw.select(
        normalised_license(F.col("Dispatching_base_number")).alias("a"),
        normalised_license(F.col("Dispatching_base_num")).alias("b"),
    )
    valid_a = F.col("a").isNotNull() & (F.col("a") != "")
    valid_b = F.col("b").isNotNull() & (F.col("b") != "")
    # Distinct (base, affiliated base) pairs, computed once for both the node and the edge list.
    ends = checkpoint_reliably(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    nodes = (
        ends.where(valid_a)
        .select(F.col("a").alias("node"))
        .union(ends.where(valid_b).select(F.col("b").alias("node")))
        .distinct()
    )
    edges = ends.where(valid_a & valid_b & (F.col("a") != F.col("b"))).select("a", "b")
    labels = checkpoint_reliably(connected_components(edges, nodes))
    sizes = labels.groupBy(F.col("label").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, labels.label == sizes.group_id).select(
        F.col("node").alias("license"), "group_id", "group_size"
    )
