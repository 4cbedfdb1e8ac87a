"""Incremental and partitioned loads over the access log.

The access log arrives over time. These jobs load it in runs, each run
taking the lines collected in one time range. The registered functions run
the whole table through overlapping ranges, out of order, and repeat a run
as a rerun after a failure would, then return the final table, which must
be the same as one load of everything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logweave.functions.timebuckets import utc_day
from logweave.operators import incremental, ingest
from logweave.session import fresh_dir, stored, use_utc
from logweave.sources import exports, tables


def arrival_ranges(lines: DataFrame, parts: int, overlap: float = 0.25) -> list[tuple[int, int]]:
    """``parts`` ranges of ``collected_at`` in epoch microseconds, covering every line, each overlapping the next."""
    at = F.unix_micros("collected_at")
    bounds = lines.agg(F.min(at).alias("lo"), F.max(at).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    width = (hi - lo) // parts + 1
    ranges = []
    for i in range(parts):
        ranges.append((lo + width * i - (int(width * overlap) if i else 0), lo + width * (i + 1)))
    return ranges


def run_order(parts: int) -> list[int]:
    """Runs in a shuffled order, with the second run repeated at the end as a rerun."""
    order = list(range(0, parts, 2)) + list(range(1, parts, 2))
    return order + [order[1 % len(order)]] if order else order


def _in_range(lines: DataFrame, start, end) -> DataFrame:
    return lines.where((F.col("collected_at") >= F.timestamp_micros(F.lit(start))) & (F.col("collected_at") < F.timestamp_micros(F.lit(end))))


def request_table_ingest(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Requests table after loading the access log in overlapping, reordered and repeated runs."""
    use_utc(spark)
    lines = tables.access_log(spark, root)
    job = fresh_dir(spark, "request_table_ingest")
    requests_path, quarantine_path = os.path.join(job, "requests"), os.path.join(job, "quarantine")
    ranges = arrival_ranges(lines, parts)
    for i in run_order(len(ranges)):
        start, end = ranges[i]
        incremental.merge_request_tables(spark, _in_range(lines, start, end), requests_path, quarantine_path, f"r{i}")
    return incremental.read_table(spark, requests_path, ingest.REQUEST_COLUMNS)


def daily_counts_upsert(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Daily request table after merging overlapping, reordered and repeated runs."""
    use_utc(spark)
    lines = tables.access_log(spark, root)
    job = fresh_dir(spark, "daily_counts_upsert")
    ledger, deltas = os.path.join(job, "counted_lines"), os.path.join(job, "daily_deltas")
    ranges = arrival_ranges(lines, parts)
    for i in run_order(len(ranges)):
        start, end = ranges[i]
        incremental.merge_daily_counts(spark, _in_range(lines, start, end), ledger, deltas, f"r{i}")
    return incremental.daily_table(spark, deltas)


def partitioned_request_export(spark: SparkSession, root: str) -> DataFrame:
    """Requests written by UTC day in two writes that split the days, then a rewrite of some days."""
    use_utc(spark)
    reqs = stored(ingest.log_ingest(tables.access_log(spark, root)).withColumn("day", utc_day("ts")), "export-requests")
    path = os.path.join(fresh_dir(spark, "partitioned_request_export"), "requests")
    day_number = F.unix_date("day")
    exports.write_partitioned_by_day(reqs.where(day_number % 2 == 0), path)
    exports.write_partitioned_by_day(reqs.where(day_number % 2 == 1), path)
    exports.write_partitioned_by_day(reqs.where(day_number % 3 == 0), path)
    schema = StructType(reqs.drop("day").schema.fields + [StructField("day", DateType())])
    return spark.read.schema(schema).parquet(path)
