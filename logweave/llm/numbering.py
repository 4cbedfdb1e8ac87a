"""Gapless numbers within groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def numbered(df: DataFrame, by: str, key: str, rows: int, name: str) -> DataFrame:
    """Add ``name``: the numbers 0, 1, 2 and so on within each value of ``by``, in an order set by a hash of ``key``.

    Rows are dealt into blocks by the hash. The sizes of the blocks, a small
    table, give where each starts, and only the rows of one block are sorted
    together. ``rows`` is the number of rows of ``df``, which sets the number
    of blocks.
    """
    blocks = -(-rows // BLOCK_ROWS) or 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key, F.lit(by)), F.lit(blocks)))
    before = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(by, "_block").count()
    starts = sizes.select(by, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_from"))
    within = F.row_number().over(Window.partitionBy(by, "_block").orderBy(key))
    return dealt.withColumn("_nth", within).join(starts, [by, "_block"]).select(
        *df.columns, (F.col("_from") + F.col("_nth") - 1).alias(name)
    )
