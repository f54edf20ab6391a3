"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_cols: list[str] | None = None,
    salt_buckets: int = 0,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order).

    With ``salt_buckets`` > 0 the ranking runs in two stages: first the top k
    within (group, hash of ``salt_cols`` modulo buckets), then the top k of
    those candidates per group. The result is exact -- the k best of a group
    are among the k best of each of its parts -- while no single task has to
    sort a hot group in full.
    """
    if salt_buckets and salt_cols:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
        part = df.withColumn("__salt", salt)
        w_part = Window.partitionBy(*group_cols, "__salt").orderBy(*order_cols)
        df = part.withColumn("__r", F.row_number().over(w_part)).where(F.col("__r") <= k).drop("__r", "__salt")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_group_share(df: DataFrame, group_cols: list[str], count_col: str, share_col: str = "share") -> DataFrame:
    """Add count / total count of the row's group (for already aggregated rows)."""
    w = Window.partitionBy(*group_cols)
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))
