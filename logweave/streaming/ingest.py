"""Streaming ingest: parse delivered lines and write each line_id once to a classified table.

Lines arrive in any order, and a shipper that restarts delivers some again. A
micro-batch leaves out the ``line_id``s that earlier ones have written. As ids
grow with arrival, it only looks at the stored ids between its own smallest and
largest one, so a line counts once however late it or its copy arrives, and
nothing has to be remembered or dropped. One shuffle by ``line_id`` brings copies
together, both those of the micro-batch and the stored ones.

Every micro-batch writes its own partition of the output, which appears as a
whole. One that was stopped midway is run again from the saved progress, and if its
partition is there already, that stays as it is. So each line appears exactly once,
also to streams that read the output in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logweave.operators import incremental, ingest
from logweave.session import small_reads
from logweave.sources import tables
from logweave.streaming.replay import ROW_GROUP_BYTES

ACCESS_LOG_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("server", StringType()),
        StructField("log_file", StringType()),
        StructField("line", StringType()),
        StructField("collected_at", TimestampType()),
    ]
)
CLASSIFIED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("server", StringType()),
        StructField("host", StringType()),
        StructField("ts", TimestampType()),
        StructField("method", StringType()),
        StructField("resource", StringType()),
        StructField("status", IntegerType()),
        StructField("bytes", LongType()),
        StructField("line", StringType()),
        StructField("error", StringType()),
    ]
)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Delivered access-log lines as a stream of new files in ``landing``."""
    return spark.readStream.schema(ACCESS_LOG_SCHEMA).parquet(landing)


def _split(c: DataFrame) -> DataFrame:
    return c.select(*ingest.REQUEST_COLUMNS, F.when(c.error.isNotNull(), c.line).alias("line"), "error")


def start(query_writer, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes what is available now and then stops."""
    return query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_to_end(query_writer, checkpoint: str) -> StreamingQuery:
    """Start such a stream and wait until it stops."""
    query = start(query_writer, checkpoint)
    query.awaitTermination()
    return query


def _start_adding(
    spark: SparkSession, landing: str, output: str, checkpoint: str, of: Callable[[DataFrame], DataFrame], written: Callable[[], None]
) -> StreamingQuery:
    """Write ``of`` the newly delivered lines to ``output``, without the line_ids that it already holds."""

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, rows, run = batch.sparkSession, of(batch).repartition("line_id").distinct(), f"{batch_id:09d}"
        if not incremental.has_run(spark, output, rows.schema, run):
            incremental.write_run(incremental.not_yet_added(spark, rows, batch, [(output, rows.schema)], run), output, run)
        written()

    with small_reads(spark, ROW_GROUP_BYTES):
        return run_to_end(read_landing(spark, landing).writeStream.foreachBatch(add), checkpoint)


def start_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    written: Callable[[], None] = lambda: None,
    columns: list[str] = CLASSIFIED_SCHEMA.names,
) -> StreamingQuery:
    """Classify everything newly delivered to ``landing`` into the Parquet table at ``output``.

    Only ``columns`` are parsed and written, ``line_id`` among them; ``read_classified`` gives the others as null.
    ``written`` is called whenever a micro-batch has written its rows and not yet saved its progress.
    """
    return _start_adding(spark, landing, output, checkpoint, lambda lines: _split(ingest.classify(lines)).select(*columns), written)


def start_text_ingest(spark: SparkSession, folder: str, output: str, checkpoint: str) -> StreamingQuery:
    """Classify the lines of text log files that are new in ``folder``; equal lines are separate requests."""
    raw = spark.readStream.option("lineSep", "\n").text(folder)
    writer = _split(ingest.classify(tables.text_lines(raw))).writeStream.format("parquet").option("path", output)
    return run_to_end(writer.outputMode("append"), checkpoint)


def start_dedup(spark: SparkSession, landing: str, output: str, checkpoint: str) -> StreamingQuery:
    """Write each newly delivered line_id once, with its raw values, to ``output``."""
    return _start_adding(spark, landing, output, checkpoint, lambda lines: lines.select(*ACCESS_LOG_SCHEMA.names), lambda: None)


def read_classified(spark: SparkSession, classified: str) -> DataFrame:
    """The classified output as a stream, for the analyses downstream of ingest."""
    return spark.readStream.schema(CLASSIFIED_SCHEMA).parquet(classified).select(*CLASSIFIED_SCHEMA.names)
