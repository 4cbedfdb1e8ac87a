"""The batch log-analysis job.

One entry point takes a table of delivered lines and an output root. The
lines are parsed and classified once and that result is written under the
root, which cuts the lineage: the five outputs are then computed from the
written table, so a lost executor never forces a second parse. The outputs:

* ``requests_per_day``: CSV of day, requests
* ``unique_visitors_per_day``: text, one visitor count per line
* ``server_errors_per_period``: CSV of period, errors
* ``request_bursts``: CSV of host, window_start, requests
* ``log_quarantine``: CSV of line_id, server, line, error

Each write replaces what an earlier run left at its place. The returned
summary report is computed from the written outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, DateType

from logweave.operators import ingest, report, traffic
from logweave.session import shared_dir, use_utc
from logweave.sources import exports, tables

DAILY_SCHEMA = StructType([StructField("day", DateType()), StructField("requests", LongType())])
PERIOD_SCHEMA = StructType([StructField("period", StringType()), StructField("errors", LongType())])
BURST_SCHEMA = StructType(
    [StructField("host", StringType()), StructField("window_start", TimestampType()), StructField("requests", LongType())]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("server", StringType()),
        StructField("line", StringType()),
        StructField("error", StringType()),
    ]
)
OUTPUTS = ["requests_per_day", "unique_visitors_per_day", "server_errors_per_period", "request_bursts", "log_quarantine"]


def write_outputs(classified: DataFrame, root: str, threshold: int = traffic.BURST_THRESHOLD) -> None:
    """Write the five outputs of a classified table (one row per line_id) under ``root``."""
    valid = classified.where(F.col("error").isNull())
    corrupt = classified.where(F.col("error").isNotNull()).select(*ingest.QUARANTINE_COLUMNS)
    exports.write_csv(traffic.requests_per_day(valid).orderBy("day"), os.path.join(root, "requests_per_day"), single_file=True)
    exports.write_text(
        traffic.unique_visitors_per_day(valid).orderBy("day"), "visitors", os.path.join(root, "unique_visitors_per_day"), single_file=True
    )
    periods = traffic.server_errors_per_period(valid).orderBy("period")
    exports.write_csv(periods, os.path.join(root, "server_errors_per_period"), single_file=True)
    exports.write_csv(traffic.request_bursts(valid, threshold), os.path.join(root, "request_bursts"))
    exports.write_csv(corrupt, os.path.join(root, "log_quarantine"))


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The summary report over the outputs written under ``root``."""
    daily = exports.read_csv(spark, os.path.join(root, "requests_per_day"), DAILY_SCHEMA)
    visitors = exports.read_text(spark, os.path.join(root, "unique_visitors_per_day")).select(
        F.col("line").cast("bigint").alias("visitors")
    )
    periods = exports.read_csv(spark, os.path.join(root, "server_errors_per_period"), PERIOD_SCHEMA)
    bursts = exports.read_csv(spark, os.path.join(root, "request_bursts"), BURST_SCHEMA)
    quarantine = exports.read_csv(spark, os.path.join(root, "log_quarantine"), QUARANTINE_SCHEMA)
    return report.traffic_report(daily, visitors, periods, bursts, quarantine)


def _analyse(spark: SparkSession, classified: DataFrame, root: str) -> DataFrame:
    use_utc(spark)
    path = os.path.join(root, "classified")
    classified.write.mode("overwrite").parquet(path)
    write_outputs(spark.read.parquet(path), root)
    return read_report(spark, root)


def run_log_analysis(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parse ``lines`` once, write the five outputs under ``root`` and return the report."""
    return _analyse(spark, ingest.classified_log(lines), root)


def run_text_log_analysis(spark: SparkSession, path: str, root: str) -> DataFrame:
    """The same job over a plain-text log: ``path`` is a file or a folder of files.

    Every text line counts, equal ones separately. The quarantine has no
    line_id and no server, which text does not name.
    """
    return _analyse(spark, ingest.classified_rows(tables.read_text_log(spark, path)), root)


def http_log_analysis(spark: SparkSession, tables_root: str) -> DataFrame:
    """The batch job over the ``access_log`` table, writing under the shared folder."""
    root = os.path.join(shared_dir(spark), "http_log_analysis")
    return run_log_analysis(spark, tables.access_log(spark, tables_root), root)
