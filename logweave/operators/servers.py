"""Per-server views that check ingest quality against the server registry.

The registry is small and fixed in size; joins with it are left to the
planner, which broadcasts it when its measured size is under the broadcast
threshold and shuffles otherwise. Every per-server figure is aggregated
before it meets the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timebuckets import utc_day
from logweave.operators.quantiles import nearest_rank_quantiles


def ingest_reconciliation(classified_rows: DataFrame) -> DataFrame:
    """Per server: delivered rows, distinct lines, valid, corrupt, copies and null lines.

    ``classified_rows`` are all delivered rows after parsing, copies included.
    Each line must be either parsed or quarantined, the same in all its
    copies, and a null line must be quarantined; a violation fails the job.
    """
    per_line = classified_rows.groupBy("server", "line_id").agg(
        F.count("*").alias("n"),
        F.max(F.col("ts").isNotNull().cast("int")).alias("is_valid"),
        F.max(F.col("error").isNotNull().cast("int")).alias("is_corrupt"),
        F.max(F.col("line").isNull().cast("int")).alias("is_null"),
    )
    per_server = per_line.groupBy("server").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("lines"),
        F.sum("is_valid").cast("bigint").alias("valid"),
        F.sum("is_corrupt").cast("bigint").alias("corrupt"),
        F.sum("is_null").cast("bigint").alias("null_lines"),
        F.count_if(F.col("is_valid") + F.col("is_corrupt") != 1).alias("unsettled"),
    )
    checked = F.when(
        (F.col("unsettled") == 0) & (F.col("null_lines") <= F.col("corrupt")),
        F.col("rows") - F.col("lines"),
    ).otherwise(F.raise_error(F.lit("a line is neither parsed nor quarantined exactly once")))
    return per_server.select("server", "rows", "lines", "valid", "corrupt", checked.cast("bigint").alias("copies"), "null_lines")


def corrupt_reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("server", "error").agg(F.count("*").alias("lines"))


def unknown_server_lines(lines: DataFrame, servers: DataFrame) -> DataFrame:
    unknown = lines.join(servers.select("server"), "server", "left_anti")
    return unknown.groupBy("server").agg(
        F.count_distinct("line_id").alias("lines"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
    )


def retired_server_lines(reqs: DataFrame, servers: DataFrame) -> DataFrame:
    retired = servers.where(F.col("retired_at").isNotNull()).select("server", "retired_at")
    late = reqs.join(retired, "server").where(F.col("ts") >= F.col("retired_at"))
    return late.groupBy("server").agg(
        F.count("*").alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def offset_audit(offsets: DataFrame, servers: DataFrame) -> DataFrame:
    """Per server and written offset: requests, time range and whether the registry agrees."""
    per = offsets.groupBy("server", "offset").agg(
        F.count("*").alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    joined = per.join(servers.select("server", "utc_offset"), "server", "left")
    return joined.select(
        "server", "offset", "requests", "first_ts", "last_ts", (F.col("offset") == F.col("utc_offset")).alias("registered")
    )


def requests_per_site_day(reqs: DataFrame, servers: DataFrame) -> DataFrame:
    """Requests and distinct hosts per registry site and UTC day; unregistered servers form site null."""
    per = reqs.groupBy("server", utc_day("ts").alias("day"), "host").agg(F.count("*").alias("n"))
    sited = per.join(servers.select("server", "site"), "server", "left")
    return sited.groupBy("site", "day").agg(F.sum("n").alias("requests"), F.count_distinct("host").alias("visitors"))


def arrival_lag_per_server(reqs_collected: DataFrame) -> DataFrame:
    """Seconds from request to collection per server: count, nearest-rank p50 and p99, and maximum."""
    lag = reqs_collected.select(
        "server", (F.unix_micros("collected_at") - F.unix_micros("ts")).alias("lag_us")
    )
    summary = lag.groupBy("server").agg(F.count("*").alias("requests"), F.max("lag_us").alias("max_us"))
    qs = nearest_rank_quantiles(lag, "server", "lag_us", {"p50": 50, "p99": 99}, bucket_width=1_000_000)
    return summary.join(qs, "server").select(
        "server",
        "requests",
        (F.col("p50") / 1e6).alias("p50_lag_s"),
        (F.col("p99") / 1e6).alias("p99_lag_s"),
        (F.col("max_us") / 1e6).alias("max_lag_s"),
    )
