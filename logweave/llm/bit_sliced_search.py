"""Exact top-k by inner product over a bit-sliced index.

Components are whole numbers. For every component, the index keeps one bitmap
per high bit: bit ``i`` of the bitmap says whether row ``i`` has that bit. A
query adds the bitmaps of all components, shifted by the bits of its own
numbers, with full adders that work on 64 rows at a time. This gives the sums
of all rows in bitmaps again, too low by no more than the dropped low bits can
add. Going through these from the most significant one down finds the k-th
largest sum, and then the rows that can still be among the first k. Only these
are computed exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

KEPT_BITS = 5
QUERY_BLOCK = 1024
INDEX_BLOCK = 1 << 14
STRIPE = 1 << 20
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def bitmaps(rows: np.ndarray) -> np.ndarray:
    """Booleans (..., rows) as words of 64 rows each."""
    padded = np.zeros((*rows.shape[:-1], -(-rows.shape[-1] // 64) * 64), bool)
    padded[..., : rows.shape[-1]] = rows
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def sliced(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps (component, kept bit, words) of the values above each component's minimum, and how many low bits they lack."""
    above = (values - values.min(axis=0)).T
    dropped = max(0, int(above.max()).bit_length() - KEPT_BITS)
    return np.stack([bitmaps((above >> (dropped + bit)) & 1 > 0) for bit in range(KEPT_BITS)], axis=1), dropped


def coarse_sums(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bitmaps, lowest bit first, of every row's sum of ``abs(query) * slices``.

    Where the query is negative, the slices are turned over, so that larger is better for every component.
    """
    sizes = np.abs(query)
    turned = slices ^ np.where(query < 0, ALL, np.uint64(0))[:, None, None]
    waiting = defaultdict(list)
    for shift in range(int(sizes.max()).bit_length()):
        chosen = turned[(sizes >> shift) & 1 > 0]
        for bit in range(chosen.shape[1]):
            waiting[shift + bit].append(chosen[:, bit])
    sums: list[np.ndarray] = []
    while len(waiting) and len(sums) <= max(waiting):
        place = len(sums)
        left = np.concatenate(waiting.get(place, [slices[:0, 0]]))
        while len(left) > 1:
            third = max(1, len(left) // 3)
            a, b = left[:third], left[third : 2 * third]
            c = left[2 * third : 3 * third] if len(left) > 2 else np.zeros_like(a)
            half = a ^ b
            waiting[place + 1].append((a & b) | (half & c))
            left = np.concatenate([half ^ c, left[3 * third :]])
        sums.append(left[0] if len(left) else np.zeros(slices.shape[-1], "<u8"))
    return sums


def kth_largest(sums: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th largest sum of the rows in ``among``, or 0 if these are fewer."""
    value, better = 0, 0
    for place in reversed(range(len(sums))):
        ones = among & sums[place]
        n = int(np.bitwise_count(ones).sum())
        if better + n >= k:
            among, value = ones, value | 1 << place
        else:
            among, better = among & ~sums[place], better + n
    return value


def at_least(sums: list[np.ndarray], among: np.ndarray, bound: int) -> np.ndarray:
    """The rows in ``among`` whose sum is ``bound`` or more."""
    larger = np.zeros_like(among)
    for place in reversed(range(len(sums))):
        if bound >> place & 1:
            among = among & sums[place]
        else:
            larger |= among & sums[place]
            among = among & ~sums[place]
    return larger | among


def best_in_block(queries: tuple, ids: np.ndarray, values: np.ndarray, slices: np.ndarray, dropped: int, k: int) -> pd.DataFrame:
    """The k rows of a block with the largest inner product for each query, ties to the smaller id."""
    found = []
    for query_id, query in zip(*queries):
        others = bitmaps(ids != query_id)
        sums = coarse_sums(slices, query)
        missing = int(np.abs(query).sum()) * ((1 << dropped) - 1) >> dropped
        near = at_least(sums, others, max(0, kth_largest(sums, others, k) - missing))
        rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        scores = values[rows] @ query
        first = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(first), query_id), ids[rows[first]], scores[first]))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (width, ids, numbers) of up to ``size`` vectors of equal width, packed where they are read."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = defaultdict(list)

        def block(width: int) -> pd.DataFrame:
            ids, numbers = zip(*waiting.pop(width))
            return pd.DataFrame([(width, np.array(ids, "<i8").tobytes(), np.stack(numbers).astype("<i8").tobytes())], columns=["width", "ids", "numbers"])

        for batch in batches:
            for vec_id, numbers in zip(batch["id"], batch["v"]):
                waiting[len(numbers)].append((vec_id, numbers))
                if len(waiting[len(numbers)]) == size:
                    yield block(len(numbers))
        for width in list(waiting):
            yield block(width)

    return vectors.mapInPandas(packed, "width int, ids binary, numbers binary")


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k other vectors with the largest inner product with each query.

    Components count as ``floor(scale * x)``, so scores are whole numbers;
    they must fit a long. The rows where ``is_query`` holds are the queries,
    and all rows but the query's own are candidates. Ties go to the smaller
    id. Vectors that are null, empty or hold a null or non-finite component
    take no part, vectors of different width never meet, and repeated rows of
    an id count once, by their first vector in order. An empty table gives no
    rows, fewer than k candidates are all returned, and further columns are
    not read.

    Blocks of the index are dealt over stripes, each of which gets every block
    of queries, so the work spreads over all tasks.
    """
    numbers = whole_numbers(F.col(vector_column), scale)
    known = vectors.select(F.col(id_column).alias("id"), numbers.alias("v"), is_query.alias("asks")).where("id is not null and v is not null")
    table = stored(known.groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")), "whole-vectors")
    stripes = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // STRIPE))
    asked = _blocks(table.where("asks").select("id", "v"), QUERY_BLOCK).withColumnsRenamed({"ids": "q_ids", "numbers": "q_numbers"})
    everywhere = asked.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    held = _blocks(table.select("id", "v"), INDEX_BLOCK).withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexed, index = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, values = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.numbers, "<i8").reshape(-1, row.width)
                if indexed != row.ids:
                    indexed, index = row.ids, sliced(values)
                queries = np.frombuffer(row.q_ids, "<i8"), np.frombuffer(row.q_numbers, "<i8").reshape(-1, row.width)
                yield best_in_block(queries, ids, values, *index, k)

    tiles = held.join(everywhere, ["stripe", "width"]).select("width", "ids", "numbers", "q_ids", "q_numbers")
    found = tiles.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
