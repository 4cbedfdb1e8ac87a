"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Pairs are searched by the generalised pigeonhole principle. The 64 bits are
split into parts, bits that vary together into the same one. Each part may
differ by its own number of bits, chosen so that ``sum(allowed + 1)`` over the
parts is ``max_bits + 1``: then two fingerprints within ``max_bits`` agree
that closely on at least one part. Dynamic programming picks the split with
the fewest estimated candidates, from counts over all fingerprints. A
fingerprint probes the values near its own in each part, and every candidate
is verified on all 64 bits.

A part value shared by more fingerprints than ``BLOCK`` is not paired up.
Its fingerprints name all values that differ from them by at most one bit
instead; two that are within two bits have such a value in common, and those
that have one in common are within two bits. So no group, however large,
makes more rows than 65 for each of its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb, prod

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.text import split_words
from logweave.session import stored

BITS = 64
BLOCK = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the hashes of its word shingles.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0. The value is signed, as Spark's longs are.
    """
    words = split_words(text)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], "<u8")
        total += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) for every document."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts(F.col("text")).alias("fp"))


def bit_moments(fps: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all fingerprints: a 64 by 64 matrix."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch["fp"].to_numpy("<i8")).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        row, column = np.divmod(np.arange(BITS * BITS), BITS)
        yield pd.DataFrame({"i": row, "j": column, "n": total.ravel()})

    found = fps.mapInPandas(partial, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    matrix = np.zeros((BITS, BITS))
    for i, j, n in found:
        matrix[i, j] = n
    return matrix


def split_bits(moments: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of even size, each grown from the bits most correlated with it."""
    share = np.diag(moments) / max(n, 1)
    covariance = moments / max(n, 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(covariance / np.outer(spread, spread))
    free, found = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (related[b, part].sum(), -b)))
            free.discard(part[-1])
        found.append(sorted(part))
    return found


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _ball(width: int, radius: int) -> int:
    return sum(comb(width, r) for r in range(radius + 1))


def closeness(share: np.ndarray, bits: list[int], radius: int) -> float:
    """Chance that two fingerprints differ in at most ``radius`` of the bits, were the bits independent."""
    differ = np.zeros(radius + 2)
    differ[0] = 1
    for p in 2 * share[bits] * (1 - share[bits]):
        differ[1:] = differ[1:] * (1 - p) + differ[:-1] * p
        differ[0] *= 1 - p
        differ[-1] = 0
    return float(differ.sum())


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """Spend ``units`` over the parts at least total cost; ``costs[i][u]`` is the cost of u units on part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for u in range(units - spent + 1):
                option = (total + cost[u], [*chosen, u])
                if spent + u not in step or option < step[spent + u]:
                    step[spent + u] = option
        best = step
    return best[units]


def choose_parts(fps: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to search, each with the number of bits it may differ by, at the least estimated work."""
    n = fps.count()
    moments = bit_moments(fps)
    share = np.diag(moments) / max(n, 1)
    splits = [split_bits(moments, n, m) for m in range(2, max_bits + 2)]
    every = [part for split in splits for part in split]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(p))).alias("value")) for i, p in enumerate(every)]))
    counted = fps.select(keys.alias("k")).groupBy("k.part", "k.value").count()
    equal = dict(counted.groupBy("part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1))).collect())
    options, at = [], 0
    for split in splits:
        costs = []
        for part in split:
            base = closeness(share, part, 0)
            near = [equal[at] * closeness(share, part, r) / max(base, 1e-300) for r in range(max_bits + 1)] if n else [0.0] * (max_bits + 1)
            costs.append([0.0, *[pairs + n * _ball(len(part), r) for r, pairs in enumerate(near)]])
            at += 1
        cost, units = allocate(costs, max_bits + 1)
        options.append((cost, [(part, u - 1) for part, u in zip(split, units) if u]))
    return min(options)[1]


def _flips(bits: list[int], radius: int) -> Column:
    """An array of masks that flip up to ``radius`` of the bits."""
    masks = [_mask(list(some)) for r in range(radius + 1) for some in combinations(bits, r)]
    return F.array(*[F.lit(m).cast("long") for m in masks])


def linked_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that join exactly the distinct fingerprints ``fp`` reachable in steps of ``max_bits`` or fewer bits."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2: the exact way for large blocks links by a value in between")
    parts = choose_parts(fps, max_bits)

    def keys(flip: bool) -> Column:
        out = []
        for i, (bits, radius) in enumerate(parts):
            own = F.col("fp").bitwiseAND(F.lit(_mask(bits)).cast("long"))
            near = F.transform(_flips(bits, radius), lambda m: own.bitwiseXOR(m)) if flip else F.array(own)
            out.append(F.transform(near, lambda v: F.struct(F.lit(i).alias("part"), v.alias("value"))))
        return F.explode(F.concat(*out))

    held = fps.select("fp", keys(False).alias("k")).select("fp", "k.part", "k.value")
    probes = fps.select("fp", keys(True).alias("k")).select(F.col("fp").alias("probe"), "k.part", "k.value")
    counts = held.groupBy("part", "value").count()
    large = stored(counts.where(F.col("count") > BLOCK).select("part", "value"), "simhash-blocks")
    pairs = (
        held.join(large, ["part", "value"], "left_anti")
        .join(probes, ["part", "value"])
        .where((F.col("fp") != F.col("probe")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("probe"))) <= max_bits))
        .select(F.col("fp").alias("a"), F.col("probe").alias("b"))
    )
    crowded = probes.join(large, ["part", "value"], "left_semi").select(F.col("probe").alias("fp")).distinct()
    return pairs.union(_through_values_between(crowded, max_bits))


def _through_values_between(fps: DataFrame, max_bits: int) -> DataFrame:
    """Edges between fingerprints that have a value within one bit in common; at most 65 share one."""
    if max_bits == 1:
        between = fps.select("fp", F.explode(F.transform(_flips(list(range(BITS)), 1), lambda m: F.col("fp").bitwiseXOR(m))).alias("v"))
        return between.join(fps.select(F.col("fp").alias("v")), "v").where("fp <> v").select(F.col("fp").alias("a"), F.col("v").alias("b"))
    between = fps.select("fp", F.explode(F.transform(_flips(list(range(BITS)), 1), lambda m: F.col("fp").bitwiseXOR(m))).alias("v"))
    groups = between.groupBy("v").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every document; component_id is the smallest doc_id reachable by links.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits. A text that is null or has no words has fingerprint 0
    and is linked like any other. Rows that share a doc_id each give a row,
    and all their links count. Columns of ``docs`` other than doc_id and text
    are not read. An empty table gives an empty result.
    """
    hashed = stored(fingerprints(docs, shingle_words), "simhash")
    first = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    found = components(linked_pairs(first.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = first.join(stored(found, "simhash-components"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.select("fp", "root").join(lowest, "root").select("fp", "component_id")
    return hashed.join(classes, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with the smallest doc_id of their group of near duplicates, all columns kept.

    Of rows that share this doc_id one stays. Rows without a doc_id all stay.
    An empty table gives an empty result.
    """
    firsts = near_duplicates(docs, shingle_words, max_bits).groupBy("doc_id").agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("_rows"))
    # Most documents stay, so the others are listed: a short list spares a shuffle of the texts.
    others = stored(firsts.where("doc_id is not null and _rows <> 1"), "simhash-others")
    several = docs.join(others.where("_rows > 1").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns).union(several.dropDuplicates(["doc_id"]))
