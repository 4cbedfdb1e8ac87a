"""Visits of client hosts: sessions, paths between resources and returning visitors.

A session ends where a host stays away for a given gap. Time is cut into
blocks as long as the gap. Two requests of a host in one block are always
closer than that, so a block is never split and its first and last request
are all that sessions need. A host that makes a large share of all requests
has no more of these rows than the log has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timebuckets import utc_day
from logweave.session import stored

SESSION_GAP = 1800


def _block(gap: int) -> Column:
    return F.floor(F.unix_micros("ts") / (gap * 1_000_000))


def _apart(earlier: Column, later: Column, gap: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) >= gap * 1_000_000


def host_sessions(reqs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per host and session; requests ``gap`` seconds apart or more lie in different ones."""
    blocks = reqs.groupBy("host", _block(gap).alias("block")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("requests")
    )
    in_order = Window.partitionBy("host").orderBy("block")
    opens = F.coalesce(_apart(F.lag("last_ts").over(in_order), F.col("first_ts"), gap), F.lit(True))
    numbered = blocks.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
    sessions = numbered.groupBy("host", "session").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("requests").alias("requests")
    )
    lasted = F.unix_seconds("last_ts") - F.unix_seconds("first_ts")
    return sessions.select("host", "first_ts", "last_ts", "requests", lasted.alias("duration_s"))


def page_transitions(reqs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """How often hosts go from one resource straight to another within a session, and how many hosts do.

    Pairs inside a block come from the order of its rows. The last row of a
    block is then paired with the first row of the host's next one.
    """
    in_block = Window.partitionBy("host", "block").orderBy("ts", "line_id")
    rows = reqs.select("host", _block(gap).alias("block"), "ts", "line_id", "resource").select(
        "host", "ts", "line_id", "resource", F.row_number().over(in_block).alias("nth"),
        F.lead(F.struct("resource")).over(in_block).alias("next"),
    )
    rows = stored(rows, "ordered-requests")
    inside = rows.where("next is not null").select("host", F.col("resource").alias("from_resource"), F.col("next.resource").alias("to_resource"))
    by_host = Window.partitionBy("host").orderBy("ts", "line_id", "nth")
    borders = rows.where("nth = 1 or next is null").select(
        "host", "resource", "ts", "next", F.lead("resource").over(by_host).alias("to_resource"), F.lead("ts").over(by_host).alias("to_ts")
    )
    across = borders.where(F.col("next").isNull() & ~_apart(F.col("ts"), F.col("to_ts"), gap)).select(
        "host", F.col("resource").alias("from_resource"), "to_resource"
    )
    per_host = inside.union(across).groupBy("from_resource", "to_resource", "host").agg(F.count("*").alias("n"))
    return per_host.groupBy("from_resource", "to_resource").agg(F.sum("n").alias("transitions"), F.count("*").alias("hosts"))


def visitor_retention(reqs: DataFrame) -> DataFrame:
    """For the hosts first seen on each UTC day, how many made requests 0, 1, 2 and so on days later.

    Works on distinct pairs of host and day, of which a host has at most one for each day of the log.
    """
    days = reqs.select("host", utc_day("ts").alias("day")).distinct()
    cohorts = days.withColumn("first_day", F.min("day").over(Window.partitionBy("host")))
    counted = cohorts.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("visitors"))
    whole = F.max("visitors").over(Window.partitionBy("first_day"))
    return counted.select("first_day", "days_later", "visitors", (F.col("visitors") / whole).alias("share"))


def agent_traffic(reqs: DataFrame) -> DataFrame:
    """Requests, distinct hosts, server errors and bytes per user agent, with null for requests that name none."""
    per_host = reqs.groupBy("agent", "host").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") >= 500).alias("failed"), F.sum(F.col("agent_bytes").cast("decimal(38,0)")).alias("sent")
    )
    return per_host.groupBy("agent").agg(
        F.sum("n").alias("requests"), F.count("*").alias("hosts"), F.sum("failed").alias("errors"), F.sum("sent").cast("bigint").alias("bytes")
    )
