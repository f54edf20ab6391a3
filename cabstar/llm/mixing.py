"""Mixing sources to target weights by weighted random order.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis); taking documents of a source by rising key is a
weighted sample without replacement. A source's budget of words is first spent on
complete passes over the source; the rest goes to the first documents in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.session import checkpoint_reliably

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MOST_PASSES = 3.0
# Key ranges per doubling of the key; a range holds about a thousandth of a source at most.
RANGES_PER_DOUBLING = 256


def text_quality(text: Column) -> Column:
    """A cheap quality weight from 0.01 to 1: high for varied words of letters, low for symbols, digits, capitals and repeated words.

    The number of distinct words counts by its logarithm against that of all words, so long texts lose nothing. The
    fourth power makes a poor text several times less likely to be taken early.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    variety = F.try_divide(F.log(F.size(F.array_distinct(words)) + F.lit(1.0)), F.log(F.size(words) + F.lit(1.0)))
    letters = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{Ll}\p{Lo}\p{M}]+", "")), F.length(text))
    return F.coalesce(F.greatest(F.lit(0.01), F.pow(letters * variety * variety, F.lit(4.0))), F.lit(0.01))


def sampling_key(quality: Column, seed: int) -> Column:
    """The exponential key of a document; documents with small keys are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE, most: float = MOST_PASSES) -> DataFrame:
    """Words to take from each source, given (source, source_size) with one row per source.

    Sources in code point order, null last, have the weights of ``cycle`` in turn and
    share the words of all sources. No target exceeds ``most`` times its source; what is
    cut off is shared by the others by weight. The windows run over the sources alone.
    """
    order = W.orderBy(F.col("source").isNull(), F.col("source"))
    weights = F.array(*map(F.lit, cycle))
    ranked = sizes.withColumn("weight", F.get(weights, (F.row_number().over(order) - 1) % len(cycle)))
    ranked = ranked.withColumn("cap", F.lit(most) * F.col("source_size"))
    # Sources reach their cap in the order of cap / weight as the common level rises.
    rising = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = W.partitionBy()
    before, after = rising.rowsBetween(W.unboundedPreceding, -1), rising.rowsBetween(0, W.unboundedFollowing)
    levels = ranked.select(
        "*",
        (
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / F.sum("weight").over(after)
        ).alias("level"),
    )
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    levels = levels.withColumn("shared_level", F.max(open_level).over(everything))
    target = F.coalesce(F.least(F.col("shared_level") * F.col("weight"), F.col("cap")), F.col("cap"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` needs doc_id, text and source. ``quality`` is a positive weight of a
    document; the default is `text_quality`. A null text has no words, and null is a
    source of its own.

    Returns one row per document: doc_id, source, size, source_size, target (both of its
    source), passes (times the document is taken) and taken (passes times size). The
    last document of a source is taken when that brings the source nearer to its target.
    Equal inputs give equal mixes: keys derive from ``seed``, doc_id and text.
    """
    quality = text_quality(F.col("text")) if quality is None else quality
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        sampling_key(quality, seed).alias("key"),
    ).withColumn("range", F.floor(F.log2("key") * RANGES_PER_DOUBLING))
    rows = checkpoint_reliably(rows)  # the texts are read once; what follows needs these columns only
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    in_order = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    targets = targets.withColumn(
        "whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    placed = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(in_order), F.lit(0)))
    placed = placed.withColumnsRenamed({"source": "s", "range": "r"})
    placed = broadcast_if_small(targets).join(placed, F.col("source").eqNullSafe(F.col("s"))).drop("source")
    ends = F.col("before") + F.col("range_size")
    placed = placed.withColumn("state", F.when(ends <= F.col("rest"), 1).when(F.col("before") >= F.col("rest"), 0))
    joined = rows.join(
        broadcast_if_small(placed), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))
    )
    # Only the one range per source in which its budget ends needs the order of its documents.
    split = joined.where(F.col("state").isNull())
    order = W.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(order)
    split = split.withColumn("extra", (reached - F.col("size") / 2 <= F.col("rest")).cast("int"))
    whole = joined.where(F.col("state").isNotNull()).withColumn("extra", F.col("state"))
    passes = (F.col("whole") + F.col("extra")).cast("int")
    return whole.unionByName(split).select(
        "doc_id", "source", "size", "source_size", "target",
        passes.alias("passes"), (passes * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, numbered by ``epoch`` from 1.

    A column of ``docs`` with that name is replaced. Rows that repeat a doc_id are taken
    equally often; rows without one are left out.
    """
    passes = mix_sources(docs).where("passes > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("passes").alias("passes"))
    mix = passes.select("mixed_id", F.explode(F.sequence(F.lit(1), F.col("passes"))).alias("epoch"))
    rows = docs.drop("epoch")
    return rows.join(mix, rows.doc_id == mix.mixed_id).drop(mix.mixed_id)
