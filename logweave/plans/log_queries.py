"""Log analyses over the ``access_log`` table, one function per result.

Each function takes a SparkSession and the folder that holds the tables and
returns a lazy DataFrame. Redelivered copies of a line are removed where they
could change a count; results that copies cannot change (distinct hosts,
earliest and latest times) skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import approx, hosts, ingest, lateness, report, servers, traffic
from logweave.session import stored, use_utc
from logweave.sources import tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.access_log(spark, root)


def _requests(spark: SparkSession, root: str, columns=None, dedup: bool = True) -> DataFrame:
    return ingest.requests(_lines(spark, root), columns, dedup)


def log_scan(spark: SparkSession, root: str) -> DataFrame:
    return tables.log_scan(_lines(spark, root))


def redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    return tables.redelivery_dedup(_lines(spark, root))


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.log_ingest(_lines(spark, root))


def log_ingest_legacy_bytes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.log_ingest_legacy_bytes(_lines(spark, root))


def log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.log_quarantine(_lines(spark, root))


def server_error_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.server_error_rows(_requests(spark, root))


def requests_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.requests_per_day(_requests(spark, root, ["ts"]))


def unique_visitors_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.unique_visitors_per_day(_requests(spark, root, ["host", "ts"], dedup=False))


def server_errors_per_period(spark: SparkSession, root: str) -> DataFrame:
    return traffic.server_errors_per_period(_requests(spark, root, ["ts", "status"]))


def request_bursts(spark: SparkSession, root: str, threshold: int = traffic.BURST_THRESHOLD) -> DataFrame:
    return traffic.request_bursts(_requests(spark, root, ["host", "ts"]), threshold)


def suspicious_hosts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.suspicious_hosts(request_bursts(spark, root))


def avg_requests_per_day(spark: SparkSession, root: str) -> DataFrame:
    return report.avg_requests_per_day(requests_per_day(spark, root))


def unique_visitor_range(spark: SparkSession, root: str) -> DataFrame:
    return report.unique_visitor_range(unique_visitors_per_day(spark, root))


def corrupt_line_count(spark: SparkSession, root: str) -> DataFrame:
    return report.corrupt_line_count(log_quarantine(spark, root))


def traffic_report_of(lines: DataFrame) -> DataFrame:
    """The summary report over any table of delivered lines (line_id, server, line).

    The five parts need different columns, so their plans would not share
    one parse. The lines are parsed once into a narrow classified table in
    the shared folder and every part reads that table.
    """
    c = stored(ingest.classified_log(lines), "traffic-report")
    valid = c.where(F.col("error").isNull())
    return report.traffic_report(
        traffic.requests_per_day(valid),
        traffic.unique_visitors_per_day(valid),
        traffic.server_errors_per_period(valid),
        traffic.request_bursts(valid),
        c.where(F.col("error").isNotNull()),
    )


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    return traffic_report_of(_lines(spark, root))


def corrupt_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return servers.corrupt_reason_counts(log_quarantine(spark, root))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return servers.ingest_reconciliation(ingest.classify(_lines(spark, root)))


def unknown_server_lines(spark: SparkSession, root: str) -> DataFrame:
    return servers.unknown_server_lines(_lines(spark, root), tables.log_servers(spark, root))


def retired_server_lines(spark: SparkSession, root: str) -> DataFrame:
    return servers.retired_server_lines(_requests(spark, root, ["server", "ts"]), tables.log_servers(spark, root))


def offset_audit(spark: SparkSession, root: str) -> DataFrame:
    offsets = (
        ingest.classify(_lines(spark, root))
        .where(F.col("error").isNull())
        .select("line_id", "server", "offset", "ts")
        .distinct()
    )
    return servers.offset_audit(offsets, tables.log_servers(spark, root))


def arrival_lag_per_server(spark: SparkSession, root: str) -> DataFrame:
    rows = (
        ingest.classify(_lines(spark, root))
        .where(F.col("error").isNull())
        .select("line_id", "server", "ts", "collected_at")
        .distinct()
    )
    return servers.arrival_lag_per_server(rows)


def requests_per_site_day(spark: SparkSession, root: str) -> DataFrame:
    return servers.requests_per_site_day(_requests(spark, root, ["server", "host", "ts"]), tables.log_servers(spark, root))


def requests_per_server_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.requests_per_server_day(_requests(spark, root, ["server", "ts"]))


def unique_visitors_per_period(spark: SparkSession, root: str) -> DataFrame:
    return traffic.unique_visitors_per_period(_requests(spark, root, ["host", "ts"]))


def unique_visitors_total(spark: SparkSession, root: str) -> DataFrame:
    return traffic.unique_visitors_total(_requests(spark, root, ["host"], dedup=False))


def requests_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.requests_per_hour(_requests(spark, root, ["ts", "status"]))


def server_errors_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.server_errors_per_day(_requests(spark, root, ["server", "ts", "status"]))


def status_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.status_counts_per_day(_requests(spark, root, ["ts", "status"]))


def bytes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.bytes_per_day(_requests(spark, root, ["ts", "bytes"]))


def error_rate_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.error_rate_per_day(_requests(spark, root, ["ts", "status"]))


def new_visitors_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.new_visitors_per_day(_requests(spark, root, ["host", "ts"], dedup=False))


def method_counts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.method_counts(_requests(spark, root, ["method", "host"]))


def peak_second_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.peak_second_per_day(_requests(spark, root, ["ts"]))


def burst_alerts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.burst_alerts_per_day(request_bursts(spark, root))


def burst_episodes(spark: SparkSession, root: str) -> DataFrame:
    return hosts.burst_episodes(request_bursts(spark, root))


def host_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return hosts.host_daily_activity(_requests(spark, root, ["host", "ts", "status"]))


def host_peak_second(spark: SparkSession, root: str) -> DataFrame:
    return hosts.host_peak_second(_requests(spark, root, ["host", "ts"]))


def top_hosts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return hosts.top_hosts(_requests(spark, root, ["host"]), k)


def top_resources(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return hosts.top_resources(_requests(spark, root, ["resource", "host"]), k)


def labelled_host_traffic(spark: SparkSession, root: str) -> DataFrame:
    reqs = _requests(spark, root, ["host", "ts"])
    return hosts.labelled_host_traffic(tables.host_labels(spark, root), reqs)


def burst_rule_vs_labels(spark: SparkSession, root: str) -> DataFrame:
    return hosts.burst_rule_vs_labels(tables.host_labels(spark, root), suspicious_hosts(spark, root))


def stream_late_data(spark: SparkSession, root: str, delay_seconds: int = 0) -> DataFrame:
    """Requests a streaming daily count with watermark delay ``delay_seconds`` may drop as late."""
    rows = (
        ingest.classify(_lines(spark, root))
        .where(F.col("error").isNull())
        .select("line_id", "server", "ts", "collected_at")
        .distinct()
    )
    return lateness.late_requests(stored(rows, "arrivals"), delay_seconds)


def approx_unique_visitors_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_per_day(_requests(spark, root, ["host", "ts"], dedup=False))


def approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitters(stored(_requests(spark, root, ["host"]), "hosts"), "host", 0.01, "requests")


def approx_top_resources(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitters(stored(_requests(spark, root, ["resource"]), "resources"), "resource", 0.01, "requests")


def approx_bytes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.quantiles_per_day(_requests(spark, root, ["ts", "bytes"]))


def daily_request_anomalies(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    return report.daily_request_anomalies(requests_per_day(spark, root), limit)
