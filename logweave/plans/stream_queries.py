"""Streaming log and word jobs, run over the tables delivered as streams.

Each job replays its table into a landing folder in arrival order
(``collected_at``, then ``line_id`` for the access log; ``text_id`` for
prose) as ``batches`` consecutive slices. After every delivery the streams
run with an ``availableNow`` trigger, so each slice is one micro-batch and
all progress is kept in checkpoints next to the outputs. Running a job's
step again after a stop resumes from that progress.

The log pipeline has two stages. Ingest dedupes and parses the delivered
lines once into a classified Parquet table, with the columns that the job's
analyses need; every analysis reads that table
as a stream, with its own checkpoint and output. Functions return the
outputs read back as batch DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators import incremental
from logweave.operators import words as word_ops
from logweave.operators.ranking import top_k_per_group
from logweave.plans import log_job
from logweave.session import fresh_dir, task_per_core, use_utc
from logweave.sources import exports, tables
from logweave.streaming import ingest, replay, running, windows

DEFAULT_BATCHES = 8

# An analysis maps the stream of classified rows to the rows it emits.
Analysis = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LogStreamJob:
    """Folders of one streaming log job; every path lies under ``root``."""

    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def staged(self) -> str:
        return self.path("staged")

    @property
    def landing(self) -> str:
        return self.path("landing")

    @property
    def classified(self) -> str:
        return self.path("classified")

    @property
    def control(self) -> str:
        return self.path("control")

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def prepare_log_job(spark: SparkSession, lines: DataFrame, root: str, batches: int = DEFAULT_BATCHES) -> tuple[LogStreamJob, int]:
    """Stage the delivered lines in arrival slices and create the empty stream folders."""
    use_utc(spark)
    job = LogStreamJob(root)
    n = replay.stage_slices(lines.select(*ingest.ACCESS_LOG_SCHEMA.names), "collected_at", batches, job.staged)
    replay.create_empty(spark, ingest.ACCESS_LOG_SCHEMA, job.landing)
    replay.create_empty(spark, ingest.CLASSIFIED_SCHEMA, job.control)
    return job, n


def run_ingest(spark: SparkSession, job: LogStreamJob, columns: list[str] = ingest.CLASSIFIED_SCHEMA.names) -> None:
    ingest.start_ingest(spark, job.landing, job.path("classified"), job.checkpoint("ingest"), columns=columns)


def start_analysis(spark: SparkSession, job: LogStreamJob, name: str, analysis: Analysis, fmt: str = "parquet") -> StreamingQuery:
    """Start one analysis over the classified rows that are new since its last run."""
    rows = analysis(windows.events(spark, job.classified, job.control))
    writer = rows.writeStream.format(fmt).option("path", job.path("outputs", name)).outputMode("append")
    if fmt == "csv":
        writer = writer.options(**exports.csv_write_options())
    elif fmt == "text":
        writer = writer.option("lineSep", "\n")
    with task_per_core(spark):
        return ingest.start(writer, job.checkpoint(name))


def run_analysis(spark: SparkSession, job: LogStreamJob, name: str, analysis: Analysis, fmt: str = "parquet") -> None:
    run_analyses(spark, job, {name: (analysis, fmt)})


def run_analyses(spark: SparkSession, job: LogStreamJob, analyses: dict[str, tuple[Analysis, str]]) -> None:
    """Run the analyses side by side and wait for all; if one fails, the others are stopped too."""
    started = []
    try:
        for name, (analysis, fmt) in analyses.items():
            started.append(start_analysis(spark, job, name, analysis, fmt))
        for query in started:
            query.awaitTermination()
    finally:
        for query in started:
            query.stop()


def run_log_stream(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    analyses: dict[str, tuple[Analysis, str]],
    batches: int = DEFAULT_BATCHES,
    finalize: bool = False,
    columns: list[str] = ingest.CLASSIFIED_SCHEMA.names,
) -> LogStreamJob:
    """Deliver the lines slice by slice, ingesting and analysing after each delivery.

    The analyses read no other ``columns`` of the classified rows.
    With ``finalize`` the end of input is signalled afterwards and every
    analysis runs once more, emitting the windows that were still open.
    """
    job, n = prepare_log_job(spark, lines, root, batches)
    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, ingest.ACCESS_LOG_SCHEMA)
        run_ingest(spark, job, columns)
        run_analyses(spark, job, analyses)
    if finalize:
        finalize_log_stream(spark, job, analyses)
    return job


def finalize_log_stream(spark: SparkSession, job: LogStreamJob, analyses: dict[str, tuple[Analysis, str]]) -> None:
    """Signal the end of input and emit every window still open. A finalized job takes no more input."""
    windows.signal_end_of_input(spark, job.control)
    run_analyses(spark, job, analyses)


def _output(spark: SparkSession, job: LogStreamJob, name: str, schema) -> DataFrame:
    """An output read back; the schema is given so that an empty output reads too."""
    return spark.read.schema(schema).parquet(job.path("outputs", name))


def _schema_of(spark: SparkSession, job: LogStreamJob, analysis: Analysis):
    return analysis(windows.events(spark, job.classified, job.control)).schema


def _single(spark, root, name, analysis, batches, finalize=False) -> DataFrame:
    job = run_log_stream(
        spark, tables.access_log(spark, root), fresh_dir(spark, name), {name: (analysis, "parquet")}, batches, finalize, windows.COLUMNS
    )
    return _output(spark, job, name, _schema_of(spark, job, analysis))


def _classified(spark: SparkSession, job: LogStreamJob) -> DataFrame:
    return spark.read.schema(ingest.CLASSIFIED_SCHEMA).parquet(job.classified).select(*ingest.CLASSIFIED_SCHEMA.names)


def stream_log_ingest(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Classified rows, one per distinct line_id, written by the streaming ingest."""
    job = run_log_stream(spark, tables.access_log(spark, root), fresh_dir(spark, "stream_log_ingest"), {}, batches)
    return _classified(spark, job)


def stream_requests_per_day(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    return _single(spark, root, "requests_per_day", lambda rows: windows.requests_per_day(rows, delay), batches)


def stream_unique_visitors(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    return _single(spark, root, "unique_visitors", lambda rows: windows.unique_visitors(rows, delay), batches)


def stream_approx_unique_visitors(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    return _single(spark, root, "approx_unique_visitors", lambda rows: windows.approx_unique_visitors(rows, delay), batches)


def stream_server_errors(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    return _single(spark, root, "server_errors", lambda rows: windows.server_errors(rows, delay), batches)


def stream_request_bursts(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    return _single(spark, root, "request_bursts", lambda rows: windows.request_bursts(rows, delay), batches)


def stream_finalize(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Daily requests with every day emitted once the end of input is signalled."""
    return _single(spark, root, "requests_per_day", lambda rows: windows.requests_per_day(rows, delay), batches, True)


def stream_status_counts_per_day(
    spark: SparkSession, root: str, delay: str = "5 days", batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Requests per day and status, with every day emitted once the end of input is signalled."""
    return _single(spark, root, "status_counts", lambda rows: windows.status_counts(rows, delay), batches, True)


TOP_HOSTS_SCHEMA = "day date, rank int, host string, requests bigint"


def stream_top_hosts_per_day(
    spark: SparkSession, root: str, k: int = 20, delay: str = "5 days", batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """The k busiest hosts of each day, ranked once, when the day closes.

    The state has one row for each host of an open day. A micro-batch that
    closes a day ranks its hosts, and only the first k are written.
    """
    name = "top_hosts"
    job, n = prepare_log_job(spark, tables.access_log(spark, root), fresh_dir(spark, name), batches)

    def rank(closed: DataFrame, batch_id: int) -> None:
        best = top_k_per_group(closed, "day", "requests", "host", k).select("day", "rank", "host", "requests")
        incremental.write_run(best, job.path("outputs", name), f"{batch_id:09d}")

    def run_ranking() -> None:
        counts = windows.host_requests(windows.events(spark, job.classified, job.control), delay)
        with task_per_core(spark):
            ingest.run_to_end(counts.writeStream.outputMode("append").foreachBatch(rank), job.checkpoint(name))

    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, ingest.ACCESS_LOG_SCHEMA)
        run_ingest(spark, job, windows.COLUMNS)
        run_ranking()
    windows.signal_end_of_input(spark, job.control)
    run_ranking()
    return spark.read.schema(TOP_HOSTS_SCHEMA).parquet(job.path("outputs", name)).select("day", "rank", "host", "requests")


def stream_suspicious_hosts(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Distinct hosts among the emitted burst alerts, deduplicated as a stream."""
    name = "stream_suspicious_hosts"
    job = run_log_stream(
        spark,
        tables.access_log(spark, root),
        fresh_dir(spark, name),
        {"request_bursts": (lambda rows: windows.request_bursts(rows, delay), "parquet")},
        batches,
        columns=windows.COLUMNS,
    )
    alerts = spark.readStream.schema(log_job.BURST_SCHEMA).parquet(job.path("outputs", "request_bursts"))
    hosts = alerts.select("host").dropDuplicates(["host"])
    writer = hosts.writeStream.format("parquet").option("path", job.path("outputs", "hosts")).outputMode("append")
    with task_per_core(spark):
        ingest.run_to_end(writer, job.checkpoint("hosts"))
    return _output(spark, job, "hosts", hosts.schema)


def stream_corrupt_line_count(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Running count of distinct corrupt lines, updated after every micro-batch."""
    job, n = prepare_log_job(spark, tables.access_log(spark, root), fresh_dir(spark, "stream_corrupt_line_count"), batches)
    totals = job.path("outputs", "corrupt_lines")
    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, ingest.ACCESS_LOG_SCHEMA)
        run_ingest(spark, job)
        counted = ingest.read_classified(spark, job.classified).where(F.col("error").isNotNull()).agg(
            F.count("*").alias("corrupt_lines")
        )
        running.start_running(counted, totals, job.checkpoint("corrupt_lines"))
    return running.current_totals(spark, totals, [], ["corrupt_lines"])


def stream_redelivery_dedup(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Each delivered line_id once, deduplicated while streaming."""
    job, n = prepare_log_job(spark, tables.access_log(spark, root), fresh_dir(spark, "stream_redelivery_dedup"), batches)
    out = job.path("outputs", "lines")
    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, ingest.ACCESS_LOG_SCHEMA)
        ingest.start_dedup(spark, job.landing, out, job.checkpoint("dedup"))
    return spark.read.schema(ingest.ACCESS_LOG_SCHEMA).parquet(out).select(*ingest.ACCESS_LOG_SCHEMA.names)


STOPPED = "stopped before the micro-batch saved its progress"


def _stop_during_batch(spark: SparkSession, job: LogStreamJob) -> None:
    """Start the ingest and end it between the writes of a micro-batch and its saved progress."""

    def stop() -> None:
        raise InterruptedError(STOPPED)

    try:
        ingest.start_ingest(spark, job.landing, job.classified, job.checkpoint("ingest"), written=stop)
    except StreamingQueryException as end:
        if STOPPED not in str(end):
            raise


def stream_ingest_restart(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Streaming ingest that is stopped between and during micro-batches and resumed each time.

    After every delivery the ingest first ends in the middle of a micro-batch
    and is then restarted from its saved progress. The restarted query runs
    that batch again and keeps what it had written, so each line appears
    exactly once.
    """
    job, n = prepare_log_job(spark, tables.access_log(spark, root), fresh_dir(spark, "stream_ingest_restart"), batches)
    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, ingest.ACCESS_LOG_SCHEMA)
        _stop_during_batch(spark, job)
        run_ingest(spark, job)
    return _classified(spark, job)


def log_analysis_streams(delay: str = windows.DEFAULT_DELAY) -> dict[str, tuple[Analysis, str]]:
    """The five outputs of the log job, as streams with their file formats."""
    return {
        "requests_per_day": (lambda rows: windows.requests_per_day(rows, delay), "csv"),
        "unique_visitors_per_day": (
            lambda rows: windows.unique_visitors(rows, delay).select(F.col("visitors").cast("string").alias("value")),
            "text",
        ),
        "server_errors_per_period": (lambda rows: windows.server_errors(rows, delay), "csv"),
        "request_bursts": (lambda rows: windows.request_bursts(rows, delay), "csv"),
        "log_quarantine": (windows.quarantine, "csv"),
    }


def run_stream_log_analysis(
    spark: SparkSession, lines: DataFrame, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """The log job as streams: five outputs under ``root/outputs``, finalized, and the report."""
    columns = [*windows.COLUMNS, "server", "line"]
    job = run_log_stream(spark, lines, root, log_analysis_streams(delay), batches, True, columns)
    return log_job.read_report(spark, job.path("outputs"))


def run_text_stream_analysis(
    spark: SparkSession, folder: str, root: str, delay: str = "5 days", ended: bool = True
) -> DataFrame | None:
    """The log job over text log files as they arrive in ``folder``, with all progress under ``root``.

    Each call takes the files that are new. The last one, with ``ended``,
    closes every window and returns the report.
    """
    use_utc(spark)
    job = LogStreamJob(root)
    replay.create_empty(spark, ingest.CLASSIFIED_SCHEMA, job.control)
    ingest.start_text_ingest(spark, folder, job.classified, job.checkpoint("ingest"))
    analyses = log_analysis_streams(delay)
    run_analyses(spark, job, analyses)
    if not ended:
        return None
    finalize_log_stream(spark, job, analyses)
    return log_job.read_report(spark, job.path("outputs"))


def http_log_analysis_stream(
    spark: SparkSession, root: str, delay: str = windows.DEFAULT_DELAY, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    return run_stream_log_analysis(
        spark, tables.access_log(spark, root), fresh_dir(spark, "http_log_analysis_stream"), delay, batches
    )


def stream_word_count(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Running word histogram over prose lines delivered in text_id order."""
    job = LogStreamJob(fresh_dir(spark, "stream_word_count"))
    texts = tables.prose_lines(spark, root).select("text_id", "text")
    n = replay.stage_slices(texts, "text_id", batches, job.staged)
    replay.create_empty(spark, texts.schema, job.landing)
    totals = job.path("outputs", "word_count")
    for index in range(n):
        replay.deliver(spark, job.staged, job.landing, index, texts.schema)
        stream = spark.readStream.schema(texts.schema).parquet(job.landing)
        counts = word_ops.tokens(stream).groupBy("word").agg(F.count("*").alias("occurrences"))
        running.start_running(counts, totals, job.checkpoint("word_count"))
    return running.current_totals(spark, totals, ["word"], ["occurrences"])
