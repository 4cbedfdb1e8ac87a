"""Per-host views: activity, peak seconds, top lists, labels and burst episodes.

A dominant host (a crawler can make a large share of all requests) never
becomes one task's problem: every per-host figure is built from per
(host, second) or (host, day) partial aggregates first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import SECONDS_PER_DAY, utc_day, utc_second
from logweave.operators.ranking import earliest_peak, top_k
from logweave.operators.traffic import BURST_THRESHOLD, ERROR_FLOOR


def host_daily_activity(reqs: DataFrame, floor: int = ERROR_FLOOR) -> DataFrame:
    return reqs.groupBy("host", utc_day("ts").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") >= floor).alias("errors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def host_seconds(reqs: DataFrame) -> DataFrame:
    """Requests per host and epoch-aligned second."""
    return reqs.groupBy("host", utc_second("ts").alias("second")).agg(F.count("*").alias("n"))


def host_peak_second(reqs: DataFrame) -> DataFrame:
    """Per host: total requests, the largest count in one second and the earliest such second."""
    return host_seconds(reqs).groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.max("n").alias("peak_requests"),
        earliest_peak("n", "second").alias("peak_second"),
    )


def top_hosts(reqs: DataFrame, k: int = 20) -> DataFrame:
    counts = reqs.groupBy("host").agg(F.count("*").alias("requests"))
    total = reqs.agg(F.count("*")).scalar()
    ranked = top_k(counts, "requests", "host", k)
    return ranked.select("rank", "host", "requests", (F.col("requests") / total).alias("share"))


def top_resources(reqs: DataFrame, k: int = 20) -> DataFrame:
    counts = reqs.groupBy("resource").agg(F.count("*").alias("requests"), F.count_distinct("host").alias("visitors"))
    return top_k(counts, "requests", "resource", k).select("rank", "resource", "requests", "visitors")


def labelled_host_traffic(labels: DataFrame, reqs: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Each label row next to its host's requests, active days, alerts and peak second count.

    All figures come from the counts per host and second, and the join moves
    one row per host on each side.
    """
    per_host = host_seconds(reqs).groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.count_distinct(utc_day("second")).alias("active_days"),
        F.count_if(F.col("n") >= threshold).alias("alerts"),
        F.max("n").alias("peak_requests"),
    )
    out = labels.select("host", "label").join(per_host, "host", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "host",
        "label",
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("active_days", zero).alias("active_days"),
        F.coalesce("alerts", zero).alias("alerts"),
        F.coalesce("peak_requests", zero).alias("peak_requests"),
    )


def burst_rule_vs_labels(labels: DataFrame, suspicious: DataFrame) -> DataFrame:
    flagged = labels.join(suspicious.withColumn("flag", F.lit(True)), "host", "left").select(
        "label", F.coalesce("flag", F.lit(False)).alias("flagged")
    )
    return flagged.groupBy("label", "flagged").agg(F.count("*").alias("hosts"))


def burst_episodes(bursts: DataFrame) -> DataFrame:
    """Merge a host's alerts in consecutive seconds into episodes.

    Runs are found inside (host, UTC day) groups, which bound every window
    partition to one day of one host, so a host that alerts all the time
    cannot pile its alerts into one task. Only runs that touch midnight can go
    on in the next day; these, two a day at most, are joined in one order per
    host.
    """
    secs = bursts.select("host", F.unix_seconds("window_start").alias("s"), "requests").withColumn(
        "d", F.floor(F.col("s") / SECONDS_PER_DAY)
    )
    in_day = Window.partitionBy("host", "d").orderBy("s")
    runs = (
        secs.withColumn("run", F.col("s") - F.row_number().over(in_day))
        .groupBy("host", "d", "run")
        .agg(
            F.min("s").alias("first"),
            F.max("s").alias("last"),
            F.count("*").alias("seconds"),
            F.sum("requests").alias("requests"),
        )
    )
    touches = (F.col("first") % SECONDS_PER_DAY == 0) | ((F.col("last") + 1) % SECONDS_PER_DAY == 0)
    by_host = Window.partitionBy("host", "part").orderBy("first")
    chained = (
        runs.withColumn("part", F.when(~touches, F.col("d")))
        .withColumn("prev_last", F.lag("last").over(by_host))
        .withColumn("starts", F.coalesce(F.col("prev_last") != F.col("first") - 1, F.lit(True)).cast("int"))
        .withColumn("episode", F.sum("starts").over(by_host.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("host", "part", "episode")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("seconds").alias("seconds"),
            F.sum("requests").alias("requests"),
        )
        .drop("part", "episode")
    )
    return chained.select(
        "host",
        F.timestamp_seconds("first").alias("start"),
        F.timestamp_seconds(F.col("last") + 1).alias("end"),
        F.col("seconds").cast("int").alias("seconds"),
        F.col("requests").cast("bigint").alias("requests"),
    )
