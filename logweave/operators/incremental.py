"""Incremental loads that can be rerun: request tables, repairs of quarantined lines and a daily count table.

Each run works on some delivered lines (for example those collected in one
time range) and has a run id. Everything a run adds is written to its own
partition ``run=<id>`` with dynamic partition overwrite, so

* a rerun of the same run, also after a failure midway, replaces exactly
  what that run wrote before and adds nothing twice;
* a line already added by another run is left out (an anti join on
  ``line_id``), so overlapping runs and redelivered copies count once.

``line_id`` grows with arrival, so the anti join reads only the existing
rows whose ids fall between the run's smallest and largest id; Parquet
statistics skip the rest of the table. A run's new rows are checkpointed to
the session's checkpoint folder before they are written, so the write never
reads the table it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.functions.timebuckets import utc_day
from logweave.operators import ingest

RUN = "run"


def _existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a run-partitioned table; no rows before the first run."""
    with_run = StructType(list(schema.fields)).add(RUN, "string")
    try:
        return spark.read.schema(with_run).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], with_run)


def not_yet_added(spark: SparkSession, rows: DataFrame, lines: DataFrame, tables: list[tuple[str, StructType]], run_id: str) -> DataFrame:
    """``rows`` minus the line_ids that another run already wrote to any of ``tables``.

    ``lines`` are the raw lines that ``rows`` were parsed from; they give the
    range of ids without another parse.
    """
    bounds = lines.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    seen = None
    for path, schema in tables:
        ids = (
            _existing(spark, path, schema)
            .where((F.col(RUN) != run_id) & F.col("line_id").between(bounds["lo"], bounds["hi"]))
            .select("line_id")
        )
        seen = ids if seen is None else seen.unionByName(ids)
    return rows.join(seen, "line_id", "left_anti")


def has_run(spark: SparkSession, path: str, schema: StructType, run_id: str) -> bool:
    """Whether a run's partition holds rows. It appears as a whole when its write ends."""
    return not _existing(spark, path, schema).where(F.col(RUN) == run_id).isEmpty()


def write_run(rows: DataFrame, path: str, run_id: str) -> None:
    """Replace this run's partition of a run-partitioned table with ``rows``."""
    (
        rows.withColumn(RUN, F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(RUN)
        .parquet(path)
    )


def merge_request_tables(
    spark: SparkSession, lines: DataFrame, requests_path: str, quarantine_path: str, run_id: str
) -> None:
    """Merge one run's lines into the requests and quarantine tables, keyed by line_id."""
    classified = ingest.classified_log(lines)
    req_schema = classified.select(*ingest.REQUEST_COLUMNS).schema
    q_schema = classified.select(*ingest.QUARANTINE_COLUMNS).schema
    fresh = not_yet_added(spark, classified, lines, [(requests_path, req_schema), (quarantine_path, q_schema)], run_id)
    fresh = fresh.checkpoint(eager=True)
    write_run(fresh.where(F.col("error").isNull()).select(*ingest.REQUEST_COLUMNS), requests_path, run_id)
    write_run(fresh.where(F.col("error").isNotNull()).select(*ingest.QUARANTINE_COLUMNS), quarantine_path, run_id)


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def merge_daily_counts(spark: SparkSession, lines: DataFrame, ledger_path: str, deltas_path: str, run_id: str) -> None:
    """Count one run's not-yet-counted requests into per-day deltas.

    The ledger remembers which line_ids each run counted (with their day);
    the deltas hold each run's count per day. Both are replaced as a whole
    on a rerun, so a rerun changes nothing.
    """
    reqs = ingest.requests(lines, ["line_id", "ts"]).select("line_id", utc_day("ts").alias("day"))
    fresh = not_yet_added(spark, reqs, lines, [(ledger_path, reqs.schema)], run_id).checkpoint(eager=True)
    write_run(fresh, ledger_path, run_id)
    write_run(fresh.groupBy("day").agg(F.count("*").alias("requests")), deltas_path, run_id)


def daily_table(spark: SparkSession, deltas_path: str) -> DataFrame:
    """The daily count table: every run's per-day count, summed."""
    deltas = spark.read.parquet(deltas_path)
    return deltas.groupBy("day").agg(F.sum("requests").cast("bigint").alias("requests"))


def replay_repairs(
    spark: SparkSession, repairs: DataFrame, requests_path: str, quarantine_path: str, run_id: str, added: Callable[[], None] = lambda: None
) -> None:
    """Parse repaired lines (line_id, line) again and move those now valid from the quarantine to the requests table.

    Repairs of lines that are not in the quarantine change nothing; of several
    valid ones for a line, the first in the order of their values counts. The
    requests are written first, to this run's partition, and the quarantine
    second. After a stop between the two, for which ``added`` is called, a rerun
    finds the lines still quarantined, writes the same requests again and
    removes them. A rerun of a finished run changes nothing.
    """
    classified = ingest.classified_rows(spark.createDataFrame([], "line_id bigint, server string, collected_at timestamp, line string"))
    request_schema, held_schema = (classified.select(*c).schema for c in (ingest.REQUEST_COLUMNS, ingest.QUARANTINE_COLUMNS))
    held = _existing(spark, quarantine_path, held_schema)
    lines = repairs.select("line_id", "line").join(held.select("line_id", "server").distinct(), "line_id")
    valid = ingest.classified_rows(lines.withColumn("collected_at", F.lit(None).cast("timestamp"))).where("error is null")
    row = F.min(F.struct(*ingest.REQUEST_COLUMNS[1:])).alias("row")
    recovered = valid.groupBy("line_id").agg(row).select("line_id", "row.*").checkpoint(eager=True)
    if recovered.isEmpty():
        return
    earlier = _existing(spark, requests_path, request_schema).where(F.col(RUN) == run_id).drop(RUN)
    both = recovered.union(earlier.join(recovered, "line_id", "left_anti")).checkpoint(eager=True)
    write_run(both, requests_path, run_id)
    added()
    runs = held.join(recovered, "line_id", "left_semi").select(RUN).distinct().checkpoint(eager=True)
    kept = held.join(runs, RUN, "left_semi").join(recovered, "line_id", "left_anti").select(*held.columns).checkpoint(eager=True)
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(quarantine_path)
    # Partitions of which nothing is left are not among the written ones.
    for emptied in runs.join(kept, RUN, "left_anti").collect():
        kept.limit(0).drop(RUN).write.mode("overwrite").parquet(f"{quarantine_path}/{RUN}={emptied[RUN]}")
