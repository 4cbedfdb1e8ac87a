"""Result writers and readers: headerless CSV, plain text and day-partitioned Parquet.

Writers replace whatever an earlier run left at the target folder. CSV keeps
every string exactly: commas, quotes and line breaks are quoted, blanks are
not trimmed, and an empty string stays distinct from null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV = {
    "header": False,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": ISO_UTC,
    "lineSep": "\n",
}


def csv_write_options() -> dict:
    """Options of the CSV writer, for batch and streaming writes alike."""
    return {**_CSV, "emptyValue": '""'}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headerless CSV, replacing the folder's earlier content.

    ``single_file`` gathers the rows into one file; use it only for results
    whose size is bounded, such as one row per day or period.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**csv_write_options()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_csv`` wrote.

    The reader marks quoted empty fields with a new random id, which no field written before can hold.
    """
    empty = uuid.uuid4().hex
    raw = spark.read.options(**_CSV, emptyValue=empty, multiLine=True).schema(schema).csv(path)
    restored = [
        F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*restored)


def write_text(values: DataFrame, column: str, path: str, single_file: bool = False) -> None:
    """Write one value per line as plain text, replacing the folder's earlier content."""
    out = values.select(F.col(column).cast("string").alias("value"))
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_partitioned_by_day(df: DataFrame, path: str) -> None:
    """Write rows into one Parquet partition per ``day``.

    Only the days present in ``df`` are replaced; other days stay as they
    were, and writing the same rows again changes nothing. Spark rebalances
    the rows by day and splits large days, so the number of writers of a day
    follows its size.
    """
    (
        df.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
