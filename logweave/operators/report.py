"""The summary report: second-level aggregates over the traffic results.

Each figure is a global aggregate over an already aggregated table (days,
periods, alerts), so the final single-row steps touch little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_METRICS = [
    "avg_requests_per_day",
    "min_daily_visitors",
    "max_daily_visitors",
    "suspicious_hosts",
    "corrupt_lines",
    "server_errors",
]


def avg_requests_per_day(daily: DataFrame) -> DataFrame:
    """Mean requests over days with traffic, rounded down; null with no days."""
    return daily.agg(F.expr("sum(requests) div nullif(count(*), 0)").cast("bigint").alias("avg_requests"))


def unique_visitor_range(daily_visitors: DataFrame) -> DataFrame:
    return daily_visitors.agg(
        F.min("visitors").cast("bigint").alias("min_visitors"),
        F.max("visitors").cast("bigint").alias("max_visitors"),
    )


def corrupt_line_count(quarantine: DataFrame) -> DataFrame:
    return quarantine.agg(F.count("*").alias("corrupt_lines"))


def suspicious_host_list(hosts: DataFrame) -> DataFrame:
    """Distinct alerting hosts sorted by code point and joined with ', '."""
    distinct = hosts.select("host").distinct()
    return distinct.agg(F.coalesce(F.array_join(F.array_sort(F.collect_list("host")), ", "), F.lit("")).alias("hosts"))


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.select(F.lit(name).alias("metric"), F.lit(None).cast("string").alias("period"), value.cast("string").alias("value"))


def traffic_report(
    daily_requests: DataFrame,
    daily_visitors: DataFrame,
    errors_per_period: DataFrame,
    bursts: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """One table of metric, period and value rows; period is set only for server errors."""
    avg = avg_requests_per_day(daily_requests)
    span = unique_visitor_range(daily_visitors)
    parts = [
        _metric(avg, "avg_requests_per_day", F.col("avg_requests")),
        _metric(span, "min_daily_visitors", F.col("min_visitors")),
        _metric(span, "max_daily_visitors", F.col("max_visitors")),
        _metric(suspicious_host_list(bursts), "suspicious_hosts", F.col("hosts")),
        _metric(corrupt_line_count(quarantine), "corrupt_lines", F.col("corrupt_lines")),
        errors_per_period.select(
            F.lit("server_errors").alias("metric"), "period", F.col("errors").cast("string").alias("value")
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def daily_request_anomalies(daily: DataFrame, limit: float = 3.0) -> DataFrame:
    """Days whose request count lies more than ``limit`` population deviations from the mean.

    The statistics are window aggregates over the daily table, which holds
    one row per day, so the single window partition stays small.
    """
    everything = Window.partitionBy()
    stats = daily.select(
        "day",
        "requests",
        F.avg("requests").over(everything).alias("_m"),
        F.stddev_pop("requests").over(everything).alias("_s"),
        F.count("*").over(everything).alias("_n"),
    )
    scored = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "z", (F.col("requests") - F.col("_m")) / F.col("_s")
    )
    return scored.where(F.abs(F.col("z")) > limit).select("day", F.col("requests").cast("bigint"), "z")
