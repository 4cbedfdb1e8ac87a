"""Approximate answers in bounded memory: distinct counts, heavy hitters and quantiles.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed
  number of registers per group, merged across tasks.
* Heavy hitters run in two passes. The first finds candidates with
  ``freqItems``, which keeps at most ``1/support`` counters per task
  (Misra-Gries) and misses no value at or above the support. The second
  counts only those candidates, a map-side combined aggregate of at most
  ``1/support`` groups, so the counts reported are exact.
* Quantiles use ``percentile_approx``, whose summaries hold about
  ``accuracy`` entries per group and whose rank error is ``1/accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import utc_day

DEFAULT_RSD = 0.01


def approx_distinct_per_day(reqs: DataFrame, column: str = "host", rsd: float = DEFAULT_RSD) -> DataFrame:
    est = F.approx_count_distinct(column, rsd)
    return reqs.groupBy(utc_day("ts").alias("day")).agg(F.greatest(est, F.lit(1)).cast("bigint").alias("visitors"))


def approx_distinct(values: DataFrame, column: str, alias: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    return values.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


def heavy_hitters(values: DataFrame, column: str, report_share: float, alias: str) -> DataFrame:
    """Values holding at least ``report_share`` of all rows, with their counts.

    Candidates are all values at or above half that share, so every value
    at ``report_share`` or more is reported and none under half of it.
    Null values are never reported.
    """
    support = report_share / 2
    found = values.select(column).where(F.col(column).isNotNull()).freqItems([column], support).first()
    candidates = list(found[0]) if found is not None else []
    if not candidates:
        return values.sparkSession.createDataFrame([], f"{column} string, {alias} bigint")
    tagged = values.select(F.when(F.col(column).isin(candidates), F.col(column)).alias(column))
    counted = tagged.groupBy(column).agg(F.count("*").alias(alias))
    shares = counted.withColumn("_total", F.sum(alias).over(Window.partitionBy()))
    return shares.where(F.col(column).isNotNull() & (F.col(alias) >= F.col("_total") * support * 1.5)).select(column, alias)


def quantiles_per_day(reqs: DataFrame, column: str = "bytes", accuracy: int = 1000) -> DataFrame:
    q = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy)
    per_day = reqs.groupBy(utc_day("ts").alias("day")).agg(q.alias("q"))
    return per_day.select(
        "day",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
