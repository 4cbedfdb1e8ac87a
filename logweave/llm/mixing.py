"""Mix sources to target weights by nested hash thresholds.

Every document has a fixed pseudo-random hash of its id. A source whose
target is ``q`` times its size takes each of its documents ``floor(q)`` times,
and those below a hash threshold once more, so a smaller budget always takes
a subset of what a larger one takes. The threshold comes from a histogram of
sizes by source and hash bucket. Only the bucket that the budget ends in is
cut into finer buckets, level after level. Nothing is sorted, and the rows
that a level reads shrink by a factor of 4096 each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.text import n_words
from logweave.session import stored

HASH_BITS = 60
LEVEL_BITS = 12


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """(source, weight): sources in code-point order, null last, take the weights of ``cycle`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    nth = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (rank - 1) % len(cycle) + 1)
    return docs.select("source").distinct().select("source", nth.alias("weight"))


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    The targets share ``share`` times the total size by weight. None exceeds
    ``max_repeats`` times its source's size: the excess goes to the others by
    weight until none is above. With sources ordered by the level at which
    they are full, the level of the rest is the largest one met on the way.
    The table has one row per source, so its windows hold little.
    """
    every = Window.partitionBy()
    in_turn = Window.orderBy("full_at", F.col("source").asc_nulls_first())
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    capped = sizes.where("weight > 0").withColumn("cap", cap).withColumn("full_at", cap / F.col("weight"))
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(in_turn.rowsBetween(0, Window.unboundedFollowing))
    level = capped.withColumn("level", left / weight_left)
    target = F.least(F.col("cap"), F.max("level").over(every) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    """The leading bits of the hash that name a bucket of this level."""
    return F.shiftrightunsigned("hash", HASH_BITS - LEVEL_BITS * (level + 1))


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, threshold) for documents given as (source, size, hash).

    A document is taken ``whole`` times, and once more if its hash is below
    ``threshold``. The last boundary bucket, mostly a single document, is
    taken if at least half of it fits.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    edges = stored(
        targets.withColumn("whole", F.floor(ratio)).withColumn("budget", budget).withColumn("prefix", F.lit(0).cast("long")),
        "mixing-edges",
    )
    for level in range(HASH_BITS // LEVEL_BITS):
        e = edges.select(F.col("source").alias("of"), "budget", "prefix", "source_size", "target", "whole")
        rows = sized.join(e, F.col("source").eqNullSafe(F.col("of")))
        if level:
            rows = rows.where(_bucket(level - 1) == F.col("prefix"))
        histogram = rows.groupBy("source", "source_size", "target", "whole", "budget", _bucket(level).alias("prefix")).agg(
            F.sum("size").alias("held"), F.count("*").alias("docs")
        )
        along = Window.partitionBy("source").orderBy("prefix").rowsBetween(Window.unboundedPreceding, 0)
        room = F.col("budget") - F.sum("held").over(along) + F.col("held")
        edges = stored(
            histogram.withColumn("room", room)
            .where("room >= 0 and room < held")
            .select("source", "source_size", "target", "whole", F.col("room").alias("budget"), "prefix", "held", "docs"),
            "mixing-edges",
        )
        if edges.where("docs > 1").isEmpty():
            break
    upper = F.col("prefix") + F.when(F.col("budget") * 2 >= F.col("held"), 1).otherwise(0)
    threshold = F.shiftleft(upper, HASH_BITS - LEVEL_BITS * (level + 1))
    return edges.select("source", "source_size", "target", "whole", threshold.alias("threshold"))


ADDED = ("size", "source_size", "target", "repeats")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0, seed: int = 7) -> DataFrame:
    """Add to each document its ``size`` in words, ``source_size``, ``target`` and how often the mix ``repeats`` it.

    ``docs`` has doc_id, text and source; ``weights`` has source and weight.
    Columns of ``docs`` with the names of the added ones are replaced. A null
    text has size 0. Null is a source like any other. Sources without a
    positive weight, and those that hold no words, have target 0 and repeats
    0. Rows that share a doc_id are taken or left together. An empty table
    gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ADDED]
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - HASH_BITS)
    sized = stored(docs.select("source", n_words(F.col("text")).alias("size"), hashed.alias("hash")), "mixing-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("of"), "weight")
    weighed = totals.join(w, F.col("source").eqNullSafe(F.col("of"))).select("source", "source_size", "weight")
    found = stored(hash_thresholds(sized, source_targets(weighed, share, max_repeats)), "mixing-thresholds")
    t = found.select(F.col("source").alias("_of"), "source_size", "target", F.col("whole").alias("_whole"), F.col("threshold").alias("_threshold"))
    joined = docs.select(*kept, n_words(F.col("text")).alias("size"), hashed.alias("_hash")).join(
        t, F.col("source").eqNullSafe(F.col("_of")), "left"
    )
    repeats = F.coalesce(F.col("_whole") + F.when(F.col("_hash") < F.col("_threshold"), 1).otherwise(0), F.lit(0))
    return joined.select(
        *kept,
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        repeats.cast("int").alias("repeats"),
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """The documents of the mix, in the columns of ``docs``: each row as often as the mix repeats it.

    Columns of ``docs`` named like those that ``mix`` adds keep their values.
    """
    own = {c: f"_own_{c}" for c in ADDED if c in docs.columns}
    mixed = mix(docs.withColumnsRenamed(own), weights, share, max_repeats)
    again = F.explode(F.sequence(F.lit(1), F.col("repeats")))
    return mixed.where("repeats > 0").withColumn("_nth", again).select(
        *[F.col(own.get(c, c)).alias(c) for c in docs.columns]
    )
