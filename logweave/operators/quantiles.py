"""Exact nearest-rank quantiles per group without gathering a group in one task.

A group can hold a large share of all rows, so its values are never
collected. Instead the quantile is found in two counting passes:

1. count values per (group, coarse bucket) with a partial aggregate and
   find, from cumulative counts, the bucket that holds each wanted rank;
2. count the exact values inside only those buckets and pick the value at
   the remaining rank.

Both passes are hash aggregates; the only ordered windows run over bucket
counts, whose number is bounded by the value range divided by the bucket
width, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(
    df: DataFrame, group: str, value: str, percents: dict[str, int], bucket_width: int
) -> DataFrame:
    """For each group, the smallest value v such that at least N percent of its values are <= v.

    ``value`` must be an integral column; ``bucket_width`` is the width of the
    first-pass buckets in the same unit. Returns ``group`` plus one column per
    entry of ``percents`` (name -> N in 1..100). Ranks use integer arithmetic,
    so 99 percent of 100 values is rank 99 exactly.
    """
    rows = df.select(group, F.col(value).alias("v")).withColumn("b", F.floor(F.col("v") / bucket_width))
    buckets = rows.groupBy(group, "b").agg(F.count("*").alias("n"))
    order = Window.partitionBy(group).orderBy("b")
    cumulative = buckets.withColumn("upto", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "total", F.sum("n").over(Window.partitionBy(group))
    )
    wanted = cumulative.select(
        group,
        "b",
        "n",
        "upto",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("q"), F.lit(pct).alias("p")) for name, pct in percents.items()])
        ).alias("w"),
        "total",
    ).select(
        group,
        "b",
        "n",
        "upto",
        F.col("w.q").alias("q"),
        F.greatest(F.expr("(w.p * total + 99) div 100"), F.lit(1)).alias("rank"),
    )
    hit = wanted.where((F.col("upto") - F.col("n") < F.col("rank")) & (F.col("rank") <= F.col("upto"))).select(
        group, "b", "q", (F.col("rank") - (F.col("upto") - F.col("n"))).alias("r")
    )
    # Second pass: exact values only inside the chosen buckets (at most one per group and quantile).
    chosen = hit.select(group, "b").distinct()
    inside = rows.join(chosen, [group, "b"], "left_semi").groupBy(group, "b", "v").agg(F.count("*").alias("m"))
    within = Window.partitionBy(group, "b").orderBy("v")
    ranked = inside.withColumn("upto_v", F.sum("m").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (
        ranked.join(hit, [group, "b"])
        .where((F.col("upto_v") - F.col("m") < F.col("r")) & (F.col("r") <= F.col("upto_v")))
        .groupBy(group)
        .pivot("q", list(percents))
        .agg(F.first("v"))
    )
    return picked
