"""Event-time windowed analyses over the classified stream, emitted once per closed window.

Every analysis keeps the event-time watermark on ``ts`` with a delay
(default 0 seconds) and runs in append mode, so a window is written once,
when the watermark passes its end, and requests for an already closed window
are dropped as late.

Two details keep results complete:

* The watermark is set before any filter, so every request advances event
  time, whatever its status. Server errors are counted with ``count_if``
  instead of a filter for that reason, and empty windows are removed after
  the aggregate.
* A finite log ends with windows still open. ``signal_end_of_input`` appends
  one marker row with a far-future time and no host to a control folder
  that every analysis reads next to the classified rows. The marker moves
  the watermark past every real window, so the next run emits them all. It
  counts toward nothing, because counts are taken over ``host``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timebuckets import period_index, period_label, utc_day
from logweave.operators.traffic import BURST_THRESHOLD, ERROR_FLOOR
from logweave.streaming.ingest import CLASSIFIED_SCHEMA, read_classified

# Event time of the end-of-input marker: later than any real request.
END_OF_INPUT = dt.datetime(2999, 1, 1)
DEFAULT_DELAY = "0 seconds"
# All that the windowed analyses read of a classified row, and the id that tells copies.
COLUMNS = ["line_id", "host", "ts", "status", "error"]


def events(spark: SparkSession, classified: str, control: str) -> DataFrame:
    """Classified rows plus end-of-input markers, both read as streams."""
    return read_classified(spark, classified).unionByName(read_classified(spark, control))


def signal_end_of_input(spark: SparkSession, control: str) -> None:
    """Append the end-of-input marker; signalling twice changes nothing."""
    marker = {name: None for name in CLASSIFIED_SCHEMA.names}
    marker["ts"] = END_OF_INPUT
    spark.createDataFrame([marker], CLASSIFIED_SCHEMA).write.mode("append").parquet(control)


def _timed(rows: DataFrame, delay: str) -> DataFrame:
    return rows.where(F.col("error").isNull()).withWatermark("ts", delay)


def requests_per_day(rows: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    daily = _timed(rows, delay).groupBy(F.window("ts", "1 day")).agg(F.count("host").alias("requests"))
    return daily.where(F.col("requests") > 0).select(utc_day(F.col("window.start")).alias("day"), "requests")


def unique_visitors(rows: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Exact distinct hosts per day as two chained aggregates.

    The first keeps one state row per day and host, the second counts them
    when the day closes, so no single state row ever holds a day's hosts.
    """
    per_host = _timed(rows, delay).groupBy(F.window("ts", "1 day").alias("window"), "host").agg(F.count("*").alias("n"))
    per_day = per_host.groupBy("window").agg(F.count("host").alias("visitors"))
    return per_day.where(F.col("visitors") > 0).select(utc_day(F.col("window.start")).alias("day"), "visitors")


def approx_unique_visitors(rows: DataFrame, delay: str = DEFAULT_DELAY, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per day; the state per day is one HyperLogLog++ sketch."""
    daily = _timed(rows, delay).groupBy(F.window("ts", "1 day")).agg(F.approx_count_distinct("host", rsd).alias("visitors"))
    return daily.where(F.col("visitors") > 0).select(
        utc_day(F.col("window.start")).alias("day"), F.col("visitors").cast("bigint").alias("visitors")
    )


def host_requests(rows: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Requests per day and host. All hosts of a day come out together, in the micro-batch that closes it."""
    daily = _timed(rows, delay).groupBy(F.window("ts", "1 day"), "host").agg(F.count("host").alias("requests"))
    return daily.where(F.col("requests") > 0).select(utc_day(F.col("window.start")).alias("day"), "host", "requests")


def status_counts(rows: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Requests per day and response status; the class is its first digit, 0 for a status that could not be read."""
    daily = _timed(rows, delay).groupBy(F.window("ts", "1 day"), "status").agg(F.count("host").alias("requests"))
    return daily.where(F.col("requests") > 0).select(
        utc_day(F.col("window.start")).alias("day"), "status", F.expr("cast(status div 100 as int)").alias("status_class"), "requests"
    )


def server_errors(rows: DataFrame, delay: str = DEFAULT_DELAY, floor: int = ERROR_FLOOR) -> DataFrame:
    counted = _timed(rows, delay).groupBy(F.window("ts", "30 days")).agg(F.count_if(F.col("status") >= floor).alias("errors"))
    return counted.where(F.col("errors") > 0).select(
        period_label(period_index(F.col("window.start"))).alias("period"), "errors"
    )


def request_bursts(rows: DataFrame, delay: str = DEFAULT_DELAY, threshold: int = BURST_THRESHOLD) -> DataFrame:
    per_second = _timed(rows, delay).groupBy("host", F.window("ts", "1 second")).agg(F.count("host").alias("requests"))
    return per_second.where(F.col("requests") >= threshold).select(
        "host", F.col("window.start").alias("window_start"), "requests"
    )


def quarantine(rows: DataFrame) -> DataFrame:
    """Corrupt lines; they carry no event time and are never late."""
    return rows.where(F.col("error").isNotNull()).select("line_id", "server", "line", "error")
