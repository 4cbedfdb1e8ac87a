"""Result exports that write to the shared folder and read their own output back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import log_queries
from logweave.plans.log_job import BURST_SCHEMA
from logweave.session import shared_dir
from logweave.sources import exports


def csv_export(spark: SparkSession, tables_root: str) -> DataFrame:
    """Burst alerts written as headerless CSV, replacing earlier output, and read back."""
    path = os.path.join(shared_dir(spark), "csv_export", "request_bursts")
    exports.write_csv(log_queries.request_bursts(spark, tables_root), path)
    return exports.read_csv(spark, path, BURST_SCHEMA)


def text_export(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily visitor counts written as text, one number per line, and read back."""
    path = os.path.join(shared_dir(spark), "text_export", "unique_visitors_per_day")
    exports.write_text(log_queries.unique_visitors_per_day(spark, tables_root), "visitors", path)
    return exports.read_text(spark, path)
