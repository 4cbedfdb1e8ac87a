"""Readers for the Parquet tables the jobs consume.

Every reader takes the folder that holds the tables, so one code path serves
any copy of the data. Columns are selected by name; Spark prunes the rest at
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LOG_COLUMNS = ["line_id", "server", "log_file", "line", "collected_at"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def access_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered lines: line_id, server, log_file, line, collected_at."""
    return read_table(spark, root, "access_log").select(*ACCESS_LOG_COLUMNS)


def log_servers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_servers")


def host_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_labels")


def prose_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prose_lines")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def strip_trailing_cr(line):
    """Remove one carriage return at the very end of a line, keep everything else."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def log_scan(lines: DataFrame) -> DataFrame:
    """One row per delivered line, copies included, text normalized for parsing."""
    return lines.select(
        "line_id", "server", strip_trailing_cr(F.col("line")).alias("line"), "collected_at"
    )


def text_lines(raw: DataFrame) -> DataFrame:
    """Lines of text (``value``) in the columns of delivered lines; text names no line_id, server or arrival."""
    line = strip_trailing_cr(F.make_valid_utf8(F.col("value"))).alias("line")
    none = [F.lit(None).cast(t).alias(c) for c, t in {"line_id": "bigint", "server": "string", "collected_at": "timestamp"}.items()]
    return raw.select(*none, line)


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text log file, or a folder of them (also gzip), as one row per line.

    Lines are split on LF only, so a carriage return inside a line is kept and
    a trailing one is removed later by the parser, and bytes that are not
    UTF-8 become replacement characters.
    """
    return text_lines(spark.read.option("lineSep", "\n").text(path))


def redelivery_dedup(lines: DataFrame) -> DataFrame:
    """Keep one row per line_id: redelivered copies are identical rows.

    A hash aggregate over the whole row, combined map-side first, so copies
    that land in one input split never cross the network.
    """
    return lines.distinct()
