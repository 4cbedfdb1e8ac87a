"""Late requests: those that arrive after a watermark already closed their UTC day.

A request is late when some request that arrived strictly before it (in
``collected_at``, then ``line_id`` order) has a time at or after the end of
the late request's UTC day plus the watermark delay. Equivalently, when the
largest time seen before it, ``seen_ts``, reaches that bound.

``seen_ts`` is an exclusive running maximum in arrival order. It is built from
running maxima over the days, over the seconds of a day, over blocks of lines
within a second and over the rows of a block. So no task sorts the whole log,
nor a bulk delivery that arrives in one second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import SECONDS_PER_DAY, day_start, utc_day

BLOCK_LINES = 50_000


def seen_before(rows: DataFrame) -> DataFrame:
    """Add ``seen_ts``: the largest ``ts`` among rows that arrived strictly earlier."""
    def earlier(order: list[str], *within: str):
        return Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    keyed = rows.withColumn("_block", F.floor(F.col("line_id") / BLOCK_LINES))
    second = F.unix_seconds("collected_at")
    blocks = keyed.groupBy("collected_at", "_block").agg(F.max("ts").alias("_top")).withColumn("_second", second)
    seconds = blocks.groupBy("_second").agg(F.max("_top").alias("_top")).withColumn("_day", F.floor(F.col("_second") / SECONDS_PER_DAY))
    days = seconds.groupBy("_day").agg(F.max("_top").alias("_top"))
    of_day = days.select("_day", F.max("_top").over(earlier(["_day"])).alias("_before_day"))
    of_second = seconds.withColumn("_in_day", F.max("_top").over(earlier(["_second"], "_day"))).join(of_day, "_day").select(
        "_second", F.greatest("_in_day", "_before_day").alias("_before_second")
    )
    in_second = F.max("_top").over(earlier(["collected_at", "_block"], "_second"))
    of_block = blocks.withColumn("_in_second", in_second).join(of_second, "_second").select(
        "collected_at", "_block", F.greatest("_in_second", "_before_second").alias("_before")
    )
    inside = F.max("ts").over(earlier(["line_id"], "collected_at", "_block"))
    joined = keyed.withColumn("_inside", inside).join(of_block, ["collected_at", "_block"])
    return joined.select(*rows.columns, F.greatest("_inside", "_before").alias("seen_ts"))


def late_requests(reqs: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """Requests whose UTC day plus ``delay_seconds`` had been passed by an earlier arrival."""
    seen = seen_before(reqs.select("line_id", "server", "ts", "collected_at"))
    closes = F.timestamp_seconds(
        F.unix_seconds(day_start(utc_day("ts"))) + F.lit(SECONDS_PER_DAY + delay_seconds)
    )
    return seen.where(F.col("seen_ts") >= closes)
