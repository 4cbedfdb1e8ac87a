"""Replay a table as a stream: deliver its rows into a landing folder in order.

A streaming job reads new files from a landing folder, the way a log shipper
delivers them. To run the streaming jobs over a table, the table is cut into
consecutive slices of an ordering column (arrival time for logs, id for
text), staged once in a single pass partitioned by slice, and then delivered
one slice at a time. Each delivery is one append of new files, so the
stream sees the slices as consecutive micro-batches, in order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

SLICE = "_slice"
# Raw lines are written twice before a stream reads them, and take about half the space of the default codec.
CODEC = "zstd"
# A row group is read by one task. Lines that arrive together often lie in one file, and small groups spread it over all cores.
# It counts compressed text, of which this much already holds some 100,000 lines.
ROW_GROUP_BYTES = 2 << 20


def _numeric(col: Column, is_time: bool) -> Column:
    return F.unix_micros(col) if is_time else col.cast("bigint")


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).option("compression", CODEC).option("parquet.block.size", ROW_GROUP_BYTES)


def stage_slices(df: DataFrame, order_col: str, slices: int, folder: str) -> int:
    """Write ``df`` under ``folder`` cut into ``slices`` equal-width ranges of ``order_col``.

    Only the smallest and largest value are gathered on the driver. Returns
    the number of slices; rows whose ``order_col`` is null go to the last one.
    """
    is_time = dict(df.dtypes)[order_col].startswith("timestamp")
    x = _numeric(F.col(order_col), is_time)
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        _writer(df.withColumn(SLICE, F.lit(0)), "overwrite").partitionBy(SLICE).parquet(folder)
        return 1
    width = max(1, -(-(hi - lo + 1) // slices))
    index = F.coalesce(F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(slices - 1)), F.lit(slices - 1))
    _writer(df.withColumn(SLICE, index.cast("int")), "overwrite").partitionBy(SLICE).parquet(folder)
    return slices


def deliver(spark: SparkSession, staged: str, landing: str, index: int, schema) -> None:
    """Append slice ``index`` of a staged table to the landing folder as new files."""
    part = os.path.join(staged, f"{SLICE}={index}")
    try:
        rows = spark.read.schema(schema).parquet(part)
    except Exception as exc:  # an empty slice has no folder
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return
    _writer(rows, "append").parquet(landing)


def create_empty(spark: SparkSession, schema, folder: str) -> None:
    """Create ``folder`` holding no rows, so a stream can start on it before data lands."""
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
