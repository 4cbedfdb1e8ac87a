"""Running totals over a stream, kept as an append-only table of updates.

A streaming aggregate without event time (a word histogram, a count of
corrupt lines) changes existing rows after every micro-batch. In update mode
each micro-batch yields only the rows that changed; these are appended with
their batch id. Totals only grow, so the current state is the largest value
per key, which also makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.session import task_per_core
from logweave.streaming.ingest import run_to_end


def _append_updates(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    return write


def start_running(totals: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregate over what is available and append its changed rows."""
    with task_per_core(totals.sparkSession):
        return run_to_end(totals.writeStream.outputMode("update").foreachBatch(_append_updates(output)), checkpoint)


def current_totals(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest total per key: the largest value appended for it."""
    updates = spark.read.parquet(output)
    grouped = updates.groupBy(*keys) if keys else updates.groupBy()
    return grouped.agg(*[F.max(v).alias(v) for v in values])
