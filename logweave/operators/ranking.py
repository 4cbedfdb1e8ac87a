"""Top-k with a stable order, and the first second of a peak.

``orderBy(...).limit(k)`` plans as a bounded per-task top-k followed by one
merge of at most k rows per task, so the data never gathers in one place.
Ranks are then numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """First k rows by ``measure`` descending, then ``key`` ascending, with ``rank`` 1..k."""
    order = [F.col(measure).desc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, measure: str, key: str, k: int) -> DataFrame:
    """As ``top_k``, but within each value of ``group``. Every task cuts its rows down to k a group before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc()))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def earliest_peak(n: str, second: str) -> Column:
    """Aggregate: the earliest ``second`` (a timestamp) among those with the largest count ``n``.

    Count and second are compared as one number, which a hash aggregate can
    hold; the maximum of a struct would sort the rows. Seconds of the years
    1 to 9999 stay well below ``10**12``.
    """
    counts = F.lit(10**12).cast("decimal(13,0)")
    best = F.max(F.col(n).cast("decimal(19,0)") * counts - F.unix_seconds(second).cast("decimal(19,0)"))
    return F.timestamp_seconds((F.max(n).cast("decimal(19,0)") * counts - best).cast("long"))
