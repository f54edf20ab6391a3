"""Exact percentiles per group whose memory per task stays bounded.

Spark's ``percentile`` keeps a count per distinct value of a group in one
task, which does not hold for a hot group of continuous values. This
operator gives the same result (linear interpolation between the values at
0-based positions floor((n-1)p) and ceil((n-1)p)) by selection:

1. A mergeable quantile sketch brackets each target rank between two values.
2. Counting rows below and inside every bracket checks it (a bracket that
   does not hold the target rank falls back to the group's full range).
3. While a bracket holds more than ``max_candidates`` rows, a histogram of
   its values (an aggregation with a partial stage) narrows it to the
   bucket holding the target rank.
4. The few remaining candidates of each target are sorted and the values at
   the target ranks are read off.

Every step is a join with the small per-target table or an aggregation, so a
group holding a third of all rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.session import checkpoint_reliably, shared_root


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    accuracy: int = 10_000,
    max_candidates: int = 200_000,
    buckets: int = 1024,
    materialize: bool = True,
) -> DataFrame:
    """One row per group: ``keys`` and ``q0, q1, ...`` for ``probs`` (NULL values skipped).

    With ``materialize`` the narrow (keys, value) projection is checkpointed
    once, so every pass reads it instead of re-running the plan that produced
    the values; pass False when ``df`` is already materialized.
    """
    shared_root(df.sparkSession)
    base = df.select(*keys, F.col(value).cast("double").alias("__x")).where(F.col("__x").isNotNull())
    if materialize:
        base = checkpoint_reliably(base)
    eps = 3.0 / accuracy
    bracket_probs = []
    for p in probs:
        bracket_probs += [max(0.0, p - eps), min(1.0, p + eps)]
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("__x").alias("__min"),
        F.max("__x").alias("__max"),
        F.percentile_approx("__x", bracket_probs, accuracy).alias("__br"),
    )
    targets = stats.select(
        *keys,
        "__n",
        "__min",
        "__max",
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("__pid", "__p"),
        "__br",
    )
    pos = (F.col("__n") - 1) * F.col("__p")
    targets = targets.select(
        *keys,
        "__pid",
        "__n",
        "__min",
        "__max",
        F.floor(pos).cast("long").alias("__lo"),
        F.ceil(pos).cast("long").alias("__hi"),
        (pos - F.floor(pos)).alias("__frac"),
        F.element_at("__br", 2 * F.col("__pid") + 1).alias("__L"),
        F.element_at("__br", 2 * F.col("__pid") + 2).alias("__U"),
    )
    # A group no larger than the candidate limit needs no bracket: its full
    # range holds every target rank, with nothing below and all rows inside.
    small = F.col("__n") <= F.lit(max_candidates)
    targets = targets.select(
        *keys, "__pid", "__n", "__min", "__max", "__lo", "__hi", "__frac",
        F.when(small, F.col("__min")).otherwise(F.col("__L")).alias("__L"),
        F.when(small, F.col("__max")).otherwise(F.col("__U")).alias("__U"),
        F.when(small, F.lit(0)).cast("long").alias("__below"),
        F.when(small, F.col("__n")).alias("__inside"),
    )
    targets = checkpoint_reliably(targets)  # a few rows per group
    key_cols = [*keys, "__pid"]
    # Each pass leaves a bracket the width of one bucket, down to a single value.
    while True:
        unchecked = targets.where(F.col("__inside").isNull())
        if unchecked.limit(1).count() > 0:
            t = broadcast_if_small(unchecked)
            joined = base.join(t, [base[k].eqNullSafe(t[k]) for k in keys]).drop(*[t[k] for k in keys])
            inside = (F.col("__x") >= F.col("__L")) & (F.col("__x") <= F.col("__U"))
            counts = joined.groupBy(*key_cols).agg(
                F.count_if(F.col("__x") < F.col("__L")).alias("__below"),
                F.count_if(inside).alias("__inside"),
            )
            counted = _join_on(unchecked.drop("__below", "__inside"), counts, key_cols)
            valid = (F.col("__below") <= F.col("__lo")) & (F.col("__below") + F.col("__inside") >= F.col("__hi") + 1)
            # A bracket that misses its target rank falls back to the group's full
            # range, whose counts are known: nothing below, all rows inside.
            checked = counted.select(
                *key_cols, "__n", "__min", "__max", "__lo", "__hi", "__frac",
                F.when(valid, F.col("__L")).otherwise(F.col("__min")).alias("__L"),
                F.when(valid, F.col("__U")).otherwise(F.col("__max")).alias("__U"),
                F.when(valid, F.col("__below")).otherwise(F.lit(0)).alias("__below"),
                F.when(valid, F.col("__inside")).otherwise(F.col("__n")).alias("__inside"),
            )
            targets = targets.where(F.col("__inside").isNotNull()).unionByName(checked)
            targets = checkpoint_reliably(targets)
        if targets.where(_too_wide(max_candidates)).limit(1).count() == 0:
            break
        targets = checkpoint_reliably(_narrow(base, targets, keys, buckets, max_candidates))
    return _read_off(base, targets, keys, len(probs))


def _too_wide(max_candidates: int) -> F.Column:
    """A bracket still to narrow: unchecked, or holding too many rows of more than one value."""
    return F.col("__inside").isNull() | ((F.col("__inside") > max_candidates) & (F.col("__L") < F.col("__U")))


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on equal columns where NULL keys match each other (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    return left.join(renamed, cond).drop(*[f"__r_{c}" for c in cols])


def _narrow(base: DataFrame, targets: DataFrame, keys: list[str], buckets: int, max_candidates: int) -> DataFrame:
    """Shrink brackets holding too many rows to the histogram buckets of the target ranks."""
    key_cols = [*keys, "__pid"]
    wide = targets.where(_too_wide(max_candidates))
    t = broadcast_if_small(wide)
    joined = base.join(t, [base[k].eqNullSafe(t[k]) for k in keys]).drop(*[t[k] for k in keys])
    span = F.col("__U") - F.col("__L")
    bucket = F.when(span > 0, F.least(F.floor((F.col("__x") - F.col("__L")) / span * buckets), F.lit(buckets - 1))).otherwise(0)
    hist = (
        joined.where((F.col("__x") >= F.col("__L")) & (F.col("__x") <= F.col("__U")))
        .groupBy(*key_cols, bucket.cast("int").alias("__b"))
        .agg(F.count(F.lit(1)).alias("__c"), F.min("__x").alias("__bmin"), F.max("__x").alias("__bmax"))
    )
    w = Window.partitionBy(*key_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
    h = _join_on(hist, wide.select(*key_cols, "__below", "__lo", "__hi"), key_cols)
    start = F.col("__below") + F.col("__before")
    has_lo = (start <= F.col("__lo")) & (F.col("__lo") < start + F.col("__c"))
    has_hi = (start <= F.col("__hi")) & (F.col("__hi") < start + F.col("__c"))
    lo_b = h.where(has_lo).select(*key_cols, F.col("__bmin").alias("__nL"), start.alias("__nbelow"))
    hi_b = h.where(has_hi).select(*key_cols, F.col("__bmax").alias("__nU"))
    narrowed = (
        _join_on(_join_on(wide, lo_b, key_cols), hi_b, key_cols)
        .select(*key_cols, "__n", "__min", "__max", "__lo", "__hi", "__frac", F.col("__nL").alias("__L"), F.col("__nU").alias("__U"),
                F.col("__nbelow").alias("__below"), F.lit(None).cast("long").alias("__inside"))
    )
    done = targets.where(~_too_wide(max_candidates))
    return done.unionByName(narrowed)


def _read_off(base: DataFrame, targets: DataFrame, keys: list[str], count: int) -> DataFrame:
    key_cols = [*keys, "__pid"]
    single = targets.where(F.col("__L") == F.col("__U")).select(*keys, "__pid", F.col("__L").alias("__q"))
    t = broadcast_if_small(targets.where(F.col("__L") < F.col("__U")))
    joined = base.join(t, [base[k].eqNullSafe(t[k]) for k in keys]).drop(*[t[k] for k in keys])
    cands = joined.where((F.col("__x") >= F.col("__L")) & (F.col("__x") <= F.col("__U")))
    w = Window.partitionBy(*key_cols).orderBy("__x")
    ranked = cands.withColumn("__r", F.col("__below") + F.row_number().over(w) - 1)
    picked = ranked.where((F.col("__r") == F.col("__lo")) | (F.col("__r") == F.col("__hi"))).groupBy(*key_cols).agg(
        F.max(F.when(F.col("__r") == F.col("__lo"), F.col("__x"))).alias("__vlo"),
        F.max(F.when(F.col("__r") == F.col("__hi"), F.col("__x"))).alias("__vhi"),
        F.first("__frac").alias("__frac"),
    )
    value = F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))
    per_target = picked.select(*keys, "__pid", value.alias("__q")).unionByName(single)
    wide = per_target.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__pid") == i, F.col("__q"))).alias(f"q{i}") for i in range(count)]
    )
    return wide
