"""logweave: web-server access-log analytics on Apache Spark.

Turns raw Common Log Format lines into typed request tables, quarantines
corrupt lines, and computes traffic, visitor, error and burst analyses in
batch and with Structured Streaming, plus word statistics over text tables.
Every job is a DataFrame plan built from Spark's built-in functions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
