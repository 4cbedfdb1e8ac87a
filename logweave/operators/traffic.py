"""Traffic windows over parsed requests: days, hours, periods and bursts.

All of these are hash aggregates with map-side partial aggregation, so a
host or a day that holds a large share of the rows is combined inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import period_index, period_label, utc_day, utc_hour, utc_second
from logweave.operators.ranking import earliest_peak

BURST_THRESHOLD = 10
ERROR_FLOOR = 500


def requests_per_day(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy(utc_day("ts").alias("day")).agg(F.count("*").alias("requests"))


def unique_visitors_per_day(reqs: DataFrame) -> DataFrame:
    """Exact distinct hosts per UTC day; copies of a line cannot change it."""
    return reqs.groupBy(utc_day("ts").alias("day")).agg(F.count_distinct("host").alias("visitors"))


def server_errors_per_period(reqs: DataFrame, floor: int = ERROR_FLOOR) -> DataFrame:
    errors = reqs.where(F.col("status") >= floor)
    counted = errors.groupBy(period_index("ts").alias("p")).agg(F.count("*").alias("errors"))
    return counted.select(period_label(F.col("p")).alias("period"), "errors")


def request_bursts(reqs: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """One alert per host and clock second with at least ``threshold`` requests."""
    per_second = reqs.groupBy("host", utc_second("ts").alias("window_start")).agg(F.count("*").alias("requests"))
    return per_second.where(F.col("requests") >= threshold)


def suspicious_hosts(bursts: DataFrame) -> DataFrame:
    return bursts.select("host").distinct()


def requests_per_hour(reqs: DataFrame, floor: int = ERROR_FLOOR) -> DataFrame:
    return reqs.groupBy(utc_hour("ts").alias("hour_start")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= floor).alias("errors")
    )


def requests_per_server_day(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy("server", utc_day("ts").alias("day")).agg(F.count("*").alias("requests"))


def server_errors_per_day(reqs: DataFrame, floor: int = ERROR_FLOOR) -> DataFrame:
    return (
        reqs.where(F.col("status") >= floor)
        .groupBy("server", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("errors"))
    )


def status_counts_per_day(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy(utc_day("ts").alias("day"), "status").agg(F.count("*").alias("requests"))


def bytes_per_day(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy(utc_day("ts").alias("day")).agg(
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("requests"),
        F.count_if(F.col("bytes") == 0).alias("zero_byte_requests"),
    )


def error_rate_per_day(reqs: DataFrame, floor: int = ERROR_FLOOR) -> DataFrame:
    counted = reqs.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= floor).alias("errors")
    )
    return counted.withColumn("error_rate", F.col("errors") / F.col("requests"))


def unique_visitors_per_period(reqs: DataFrame) -> DataFrame:
    counted = reqs.groupBy(period_index("ts").alias("p")).agg(
        F.count_distinct("host").alias("visitors"), F.count("*").alias("requests")
    )
    return counted.select(period_label(F.col("p")).alias("period"), "visitors", "requests")


def unique_visitors_total(hosts: DataFrame) -> DataFrame:
    return hosts.agg(F.count_distinct("host").alias("visitors"))


def method_counts(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy("method").agg(F.count("*").alias("requests"), F.count_distinct("host").alias("visitors"))


def peak_second_per_day(reqs: DataFrame) -> DataFrame:
    """Busiest clock second of each UTC day, all hosts together; earliest on ties."""
    per_second = reqs.groupBy(utc_second("ts").alias("second")).agg(F.count("*").alias("n"))
    return per_second.groupBy(utc_day("second").alias("day")).agg(
        F.max("n").alias("peak_requests"), earliest_peak("n", "second").alias("peak_second")
    )


def burst_alerts_per_day(bursts: DataFrame) -> DataFrame:
    return bursts.groupBy(utc_day("window_start").alias("day")).agg(
        F.count("*").alias("alerts"),
        F.count_distinct("host").alias("hosts"),
        F.sum("requests").alias("requests"),
    )


def new_visitors_per_day(hosts_ts: DataFrame) -> DataFrame:
    """Distinct hosts per day, and those of them whose first day it is.

    Both come from one table of distinct hosts and days, in which a host has
    no more rows than the log has days.
    """
    seen = hosts_ts.select("host", utc_day("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("host"))
    return seen.withColumn("first", first).groupBy("day").agg(
        F.count("*").alias("visitors"), F.count_if(F.col("day") == F.col("first")).alias("new_visitors")
    )
