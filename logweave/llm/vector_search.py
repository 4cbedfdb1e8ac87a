"""Nearest neighbours by a block matrix join over int8 codes.

Vectors are kept as int8 codes with a scale each, and with the exact length of
what the rounding lost. Blocks of queries meet blocks of candidates in tiles:
one product of the codes gives all distances of a tile, each within the sum
of the two losses of the true one. Only pairs that can still be among the
nearest are computed again from the original vectors in double precision and
merged into the query's list. So the result is exact, and no tile holds more
than its two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from logweave.session import stored

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
PAIR_SLICE = 1 << 16
STRIPE = 1 << 20
# Query blocks of up to this many bytes in all go to every task as they are.
SENT_BYTES = 64 << 20


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def int8_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, the scale of each vector and the length of its rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    lost = np.sqrt(((vectors - codes * scale[:, None]) ** 2).sum(axis=1))
    return codes, scale, lost


def encode(ids: np.ndarray, vectors: np.ndarray) -> tuple:
    """A block ready for its tiles: ids, vectors, codes, scales, lengths of the coded vectors and of the rounding errors."""
    codes, scale, lost = int8_codes(vectors)
    # Sums of int8 products stay below 2**24 for up to 1000 dimensions, where float32 is exact.
    wide = np.float32 if vectors.shape[1] <= 1000 else np.float64
    return ids, vectors, codes.astype(wide), scale, np.sqrt((codes.astype(np.int64) ** 2).sum(axis=1)) * scale, lost


def nearest_in_tile(queries: tuple, candidates: tuple, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries, candidates and distances of the k nearest of each query that are no farther than its ``limit``.

    Ties go to the smaller id. Limits are lowered in place to the k-th distance found.
    """
    (q_ids, q, q_codes, q_scale, q_length, q_lost), (c_ids, c, c_codes, c_scale, c_length, c_lost) = queries, candidates
    # Lengths are taken in a unit that keeps all squares within float32. An error of one millionth
    # in a square is one thousandth in its root.
    unit = max(q_length.max(), c_length.max())
    q_error, c_error = ((lost + 1e-3 * length) / unit + 1e-18 for lost, length in ((q_lost, q_length), (c_lost, c_length)))
    near = q_codes @ c_codes.T
    kind = near.dtype
    near *= (q_scale / unit).astype(kind)[:, None]
    near *= (-2 * c_scale / unit).astype(kind)
    near += ((q_length / unit) ** 2).astype(kind)[:, None]
    near += ((c_length / unit) ** 2).astype(kind)
    np.sqrt(np.maximum(near, 0, out=near), out=near)
    _, own_q, own_c = np.intersect1d(q_ids, c_ids, return_indices=True)
    near[own_q, own_c] = np.inf
    reach = limit / unit
    if len(c) > k and np.isinf(limit).any():
        first = np.argpartition(near, k - 1, axis=1)[:, :k]
        reach = np.minimum(reach, (np.take_along_axis(near, first, axis=1) + c_error[first]).max(axis=1) + q_error)
    near -= c_error.astype(kind)
    reach = np.minimum((reach + q_error) * (1 + 1e-6), np.finfo(kind).max).astype(kind)
    at_q, at_c = np.nonzero(near <= reach[:, None])
    exact = np.concatenate(
        [
            np.sqrt(((q[at_q[i : i + PAIR_SLICE]] - c[at_c[i : i + PAIR_SLICE]]) ** 2).sum(axis=1))
            for i in range(0, len(at_q), PAIR_SLICE)
        ]
        or [np.empty(0)]
    )
    within = exact <= limit[at_q]
    at_q, at_c, exact = at_q[within], at_c[within], exact[within]
    order = np.lexsort((c_ids[at_c], exact, at_q))
    at_q, at_c, exact = at_q[order], at_c[order], exact[order]
    place = np.arange(len(at_q)) - np.searchsorted(at_q, at_q, side="left")
    last = place == k - 1
    limit[at_q[last]] = exact[last]
    kept = place < k
    return q_ids[at_q[kept]], c_ids[at_c[kept]], exact[kept]


def _blocks(vectors: DataFrame, size: int, name: str, kind: str) -> DataFrame:
    """Rows (ids, data, width) of up to ``size`` vectors of equal width and number type ``kind``, packed where they are read."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, group in batch.groupby(batch["v"].map(len)):
                for at in range(0, len(group), size):
                    some = group.iloc[at : at + size]
                    data = np.stack(some["v"].to_numpy()).astype(kind).tobytes()
                    yield pd.DataFrame([(some["id"].to_numpy("<i8").tobytes(), data, width)], columns=["ids", "data", "width"])

    return vectors.mapInPandas(packed, "ids binary, data binary, width int").withColumnsRenamed(
        {"ids": f"{name}_ids", "data": f"{name}_data"}
    )


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of each query by Euclidean distance.

    The rows of ``vectors`` where ``is_query`` holds are the queries, all rows
    are candidates except those with the query's own id. Vectors that are
    null, zero or hold a null or non-finite component take no part, and
    vectors of different width never meet. Repeated rows of an id count once,
    by their first vector in order. Fewer than k candidates are all returned.

    Every candidate block meets every query block. Few query blocks are sent to
    the candidates. With more than ``SENT_BYTES`` of them, candidate blocks are
    dealt over stripes and each stripe gets a copy of every query block by a
    shuffle, so no machine has to hold them all.
    """
    kind = "<f4" if vectors.schema[vector_column].dataType.elementType == FloatType() else "<f8"
    known = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
    single = known.groupBy(F.col(id_column).alias("id")).agg(F.min(F.col(vector_column)).alias("v"))
    queries = known.where(is_query).select(F.col(id_column).alias("id")).distinct()
    table = stored(single, "vectors")
    asked = stored(_blocks(table.join(queries, "id", "left_semi"), QUERY_BLOCK, "q", kind), "query-blocks")
    held = _blocks(table, CANDIDATE_BLOCK, "c", kind)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(ids: bytes, data: bytes, width: int) -> tuple:
            return encode(np.frombuffer(ids, "<i8"), np.frombuffer(data, kind).astype(float).reshape(-1, width))

        # A candidate block comes with one query block after another, and what a query found limits its later tiles.
        limits: dict[bytes, np.ndarray] = {}
        current, candidates = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if (row.c_ids, row.width) != current:
                    current, candidates = (row.c_ids, row.width), block(row.c_ids, row.c_data, row.width)
                limit = limits.setdefault(row.q_ids, np.full(len(row.q_ids) // 8, np.inf))
                found = nearest_in_tile(block(row.q_ids, row.q_data, row.width), candidates, k, limit)
                yield pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    # The size of the striped copies is unknown to the planner, so the kind of join is given.
    few = (asked.agg(F.sum(F.length("q_data"))).first()[0] or 0) <= SENT_BYTES
    stripes = 1 if few else max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // STRIPE))
    held = held.withColumn("stripe", F.pmod(F.xxhash64("c_ids"), F.lit(stripes)))
    everywhere = asked.withColumn("stripe", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))))
    tiles = held.join(everywhere.hint("broadcast" if few else "merge"), ["stripe", "width"]).select("q_ids", "q_data", "c_ids", "c_data", "width")
    found = tiles.mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
