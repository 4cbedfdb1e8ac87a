"""Streaming jobs, replayed in a few micro-batches over the smallest tables.

With a watermark delay longer than any lateness in the log, nothing is
dropped and each finished stream must equal its batch counterpart. With no
delay, each emitted window lies between its count without late requests and
its full count.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, rows_of
from logweave.functions.timebuckets import utc_day
from logweave.plans import log_job, log_queries, stream_queries
from logweave.plans import log_queries_sql as lsql
from logweave.plans import stream_queries_sql as ssql
from logweave.plans import word_queries_sql as wsql
from logweave.sources import tables
from logweave.streaming import ingest, replay, windows

NO_LATENESS = "5 days"
BATCHES = 3


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_finalized_daily_counts_equal_batch(spark, small):
    got = stream_queries.stream_finalize(spark, small, NO_LATENESS, BATCHES)
    assert_same_rows(got, lsql.REQUESTS_PER_DAY_SQL, small)


def test_streamed_log_job_equals_batch_report(spark, small):
    got = stream_queries.http_log_analysis_stream(spark, small, NO_LATENESS, BATCHES)
    assert_same_rows(got, lsql.TRAFFIC_REPORT_SQL, small)


def test_emitted_days_lie_between_on_time_and_full_counts(spark, small):
    got = {r["day"]: r["requests"] for r in stream_queries.stream_finalize(spark, small, "0 seconds", BATCHES).collect()}
    full = {r["day"]: r["requests"] for r in log_queries.requests_per_day(spark, small).collect()}
    late = log_queries.stream_late_data(spark, small).groupBy(utc_day("ts").alias("day")).agg(F.count("*").alias("n"))
    late_by_day = {r["day"]: r["n"] for r in late.collect()}
    on_time_days = {d for d, n in full.items() if n > late_by_day.get(d, 0)}
    assert on_time_days <= set(got)
    for day, n in got.items():
        assert full[day] - late_by_day.get(day, 0) <= n <= full[day], day


def test_unfinalized_days_are_a_subset_with_batch_counts(spark, small):
    got = rows_of(stream_queries.stream_unique_visitors(spark, small, NO_LATENESS, BATCHES))
    full = rows_of(log_queries.unique_visitors_per_day(spark, small))
    assert got and not (got - full)


def test_ingest_restart_loses_and_repeats_nothing(spark, small):
    got = stream_queries.stream_ingest_restart(spark, small, BATCHES)
    assert_same_rows(got, ssql.CLASSIFIED_LINES_SQL, small)


def test_running_word_count_equals_batch(spark, small):
    got = stream_queries.stream_word_count(spark, small, BATCHES)
    assert_same_rows(got, wsql.WORD_COUNT_SQL, small)


def test_late_deliveries_come_out_once(spark, tmp_path):
    """Lines in separate batches, some of them two hours late, first ones and copies (made up for the test)."""
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    base = dt.datetime(2031, 7, 1, 12)
    arrivals = [(5, 10), (6, 10), (7, 7300), (4, 11), (6, 10), (8, 7301), (3, 9), (4, 11)]
    for line_id, second in arrivals:
        row = (line_id, "s", None, f"h - - [01/Jul/2031:12:00:00 +0000] \"GET /{line_id} HTTP/1.0\" 200 5", base + dt.timedelta(seconds=second))
        spark.createDataFrame([row], ingest.ACCESS_LOG_SCHEMA).write.mode("append").parquet(landing)
        ingest.start_ingest(spark, landing, out, progress)
    assert sorted(r["line_id"] for r in spark.read.parquet(out).collect()) == [3, 4, 5, 6, 7, 8]


def test_closed_windows_equal_batch(spark, small):
    """With a delay beyond all lateness, what a stream emits before the end is a part of the batch result."""
    for stream, batch in [
        (stream_queries.stream_requests_per_day, log_queries.requests_per_day),
        (stream_queries.stream_server_errors, log_queries.server_errors_per_period),
        (stream_queries.stream_request_bursts, log_queries.request_bursts),
        (stream_queries.stream_suspicious_hosts, log_queries.suspicious_hosts),
    ]:
        got = rows_of(stream(spark, small, NO_LATENESS, BATCHES))
        assert got and not (got - rows_of(batch(spark, small)))


def test_top_hosts_of_closed_days_equal_batch(spark, small):
    assert_same_rows(stream_queries.stream_top_hosts_per_day(spark, small, delay=NO_LATENESS, batches=BATCHES), ssql.TOP_HOSTS_PER_DAY_SQL, small)


def test_status_counts_equal_batch(spark, small):
    assert_same_rows(stream_queries.stream_status_counts_per_day(spark, small, batches=BATCHES), ssql.STREAM_STATUS_COUNTS_SQL, small)


def test_log_job_survives_stops_during_every_ingest(spark, small, tmp_path):
    """The ingest ends in the middle of each delivery's micro-batch; the five outputs and the report stay the same."""
    job, n = stream_queries.prepare_log_job(spark, tables.access_log(spark, small), str(tmp_path / "job"), 2)
    analyses = stream_queries.log_analysis_streams(NO_LATENESS)
    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, ingest.ACCESS_LOG_SCHEMA)
        stream_queries._stop_during_batch(spark, job)
        name, (analysis, fmt) = "requests_per_day", analyses["requests_per_day"]
        stream_queries.run_analysis(spark, job, name, analysis, fmt)
        stream_queries.run_ingest(spark, job)
        for name, (analysis, fmt) in analyses.items():
            stream_queries.run_analysis(spark, job, name, analysis, fmt)
    stream_queries.finalize_log_stream(spark, job, analyses)
    assert_same_rows(log_job.read_report(spark, job.path("outputs")), lsql.TRAFFIC_REPORT_SQL, small)


def test_raw_lines_are_stored_compactly(spark, small, tmp_path):
    job, _ = stream_queries.prepare_log_job(spark, tables.access_log(spark, small), str(tmp_path / "job"), 1)
    replay.deliver(spark, job.staged, job.landing, 0, ingest.ACCESS_LOG_SCHEMA)
    ingest.start_dedup(spark, job.landing, str(tmp_path / "lines"), job.checkpoint("dedup"))
    for folder in (job.staged, job.landing, str(tmp_path / "lines")):
        files = [f for f in Path(folder).rglob("*.parquet") if pq.read_metadata(f).num_rows]
        assert files and {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_streams_keep_one_state_store_per_core(spark, small, tmp_path):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        analyses = {"days": (windows.requests_per_day, "parquet"), "errors": (windows.server_errors, "parquet")}
        job = stream_queries.run_log_stream(spark, tables.access_log(spark, small), str(tmp_path / "job"), analyses, 1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for name in analyses:
        stores = [n for n in os.listdir(os.path.join(job.checkpoint(name), "state", "0")) if n.isdigit()]
        assert len(stores) == spark.sparkContext.defaultParallelism


def test_windowed_analyses_parse_only_what_they_read(spark, sf, monkeypatch, tmp_path):
    root = str(tmp_path / "job")
    monkeypatch.setattr(stream_queries, "fresh_dir", lambda spark, name: root)
    assert stream_queries.stream_status_counts_per_day(spark, sf, batches=1).count()
    stored = spark.read.parquet(f"{root}/classified").columns
    assert sorted(stored) == sorted(["run", "line_id", "host", "ts", "status", "error"])


def test_one_delivered_file_is_parsed_by_several_tasks(spark, monkeypatch, tmp_path):
    """Lines made up for the test; their paths are digests, which hardly compress."""
    path = F.sha2(F.col("id").cast("string"), 512)
    line = F.concat(F.lit('h - - [01/Jul/2031:12:00:00 +0000] "GET /'), path, F.lit(' HTTP/1.0" 200 5'))
    columns = [F.col("id").alias("line_id"), F.lit("s").alias("server"), F.lit("f").alias("log_file"), line.alias("line")]
    lines = spark.range(0, 200_000, 1, 1).select(*columns, F.timestamp_seconds("id").alias("collected_at"))
    job, _ = stream_queries.prepare_log_job(spark, lines, str(tmp_path / "job"), 1)
    replay.deliver(spark, job.staged, job.landing, 0, ingest.ACCESS_LOG_SCHEMA)
    tasks, classify = [], ingest.ingest.classify

    def counted(batch):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())
        return classify(batch)

    monkeypatch.setattr(ingest.ingest, "classify", counted)
    stream_queries.run_ingest(spark, job, windows.COLUMNS)
    assert len(tasks) == 1 and tasks[0] >= 4
    assert spark.read.parquet(job.classified).count() == 200_000
