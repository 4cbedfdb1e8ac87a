"""Visits, agents and failing pages over the ``access_log`` table, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timebuckets import period_of
from logweave.operators import ingest, visits
from logweave.operators.ranking import top_k_per_group
from logweave.session import use_utc
from logweave.sources import tables


def _requests(spark: SparkSession, root: str, columns: list[str], dedup: bool = True) -> DataFrame:
    use_utc(spark)
    return ingest.requests(tables.access_log(spark, root), columns, dedup)


def host_session_lengths(spark: SparkSession, root: str, gap: int = visits.SESSION_GAP) -> DataFrame:
    """Each host's sessions, split where it stays away for ``gap`` seconds."""
    return visits.host_sessions(_requests(spark, root, ["host", "ts"]), gap)


def page_transitions(spark: SparkSession, root: str, gap: int = visits.SESSION_GAP) -> DataFrame:
    """How often visitors go from one resource straight to another."""
    return visits.page_transitions(_requests(spark, root, ["line_id", "host", "ts", "resource"]), gap)


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the hosts first seen on a day come back on later days."""
    return visits.visitor_retention(_requests(spark, root, ["host", "ts"], dedup=False))


def agent_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per user agent, where the line names one."""
    return visits.agent_traffic(_requests(spark, root, ["host", "status", "agent", "agent_bytes"]))


def resource_error_hotspots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k resources with the most server errors in each 30-day period."""
    errors = ingest.server_error_rows(_requests(spark, root, ["ts", "resource", "status"]))
    counts = errors.groupBy(period_of("ts").alias("period"), "resource").agg(F.count("*").alias("errors"))
    return top_k_per_group(counts, "period", "errors", "resource", k).select("period", "rank", "resource", "errors")
