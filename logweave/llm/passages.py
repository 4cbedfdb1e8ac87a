"""Near-duplicate passages across documents by compact windows.

A text is a sequence of five-word shingles, hashed under several functions.
For one function, a Cartesian tree over the smallest hashes gives compact
windows: stretches within which every passage that contains a certain place has
the same min-hash. Where the windows of two functions overlap, all passages
share two min-hashes, and these are the key of that stretch. Passages that
two documents have in common give both of them the same keys there, while a
common phrase alone rarely does.

Stretches with equal key and equal text are repeats as they stand. Of each
different text, one stands for all its copies: it is compared, shingle by
shingle, with the smallest document that has the key. What that leaves
unexplained asks for the rarest of its shingles, of which every similar passage
must hold one, and is compared with the documents that do. So copies add no
comparisons, and their number follows the number of different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.text import WORD, split_words
from logweave.session import discard, stored

SHINGLE = 5
BLOCK = 256
KEPT_WORDS = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
FUNCTIONS = 4
# Shingles of short texts that are hashed in one go.
TOGETHER = 1 << 15


class WordHashes(dict):
    """64-bit hashes of words; common ones are looked up."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found


WORD_HASHES = WordHashes()


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (values + np.uint64(seed)) * MIX
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the five-word shingles of a text, in order."""
    words = split_words(text)
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    total = hashes[:n].copy()
    for k in range(1, SHINGLE):
        total = total * MIX + hashes[k : n + k]
    return mixed(total)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row, by doubling."""
    reach, best = 1, values
    while 2 * reach <= width:
        best = pick(best[:-reach], best[reach:])
        reach *= 2
    n = len(values) - width + 1
    return pick(best[:n], best[width - reach : width - reach + n])


def least_shared(width: int, similarity: float) -> int:
    """How many shingles two windows of ``width`` have in common at this Jaccard similarity s: 2s / (1 + s) of them."""
    return int(np.ceil(width * 2 * similarity / (1 + similarity) - 1e-9))


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash): from which start on the passages of ``width`` shingles have which min-hash.

    Only a minimum of such a passage can have a stretch this wide, about two
    for each ``width`` shingles. A Cartesian tree over these tells how far to
    the left each of them stays the smallest.
    """
    lowest = _slide(hashes, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_slide(padded, width, np.maximum) == hashes)
    values, places, left, open_ = hashes[at].tolist(), at.tolist(), [0] * len(at), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            open_.pop()
        if open_:
            left[i] = places[open_[-1]] + 1
        open_.append(i)
    return np.maximum(left, at - width + 1), hashes[at]


def keyed_stretches(hashes: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(text, start, last, key, context): where passages of ``width`` shingles that share two min-hashes start, from the first to the last.

    ``hashes`` holds the shingles of several texts, one after another, and
    ``sizes`` their number in each, ``width`` at least. ``context`` is a hash
    of all text of the passages. Functions are taken in twos.
    """
    of, ends, parts = _run_hashes(hashes), np.cumsum(sizes), []
    begins = ends - sizes
    for f in range(0, FUNCTIONS, 2):
        (a, a_hash), (b, b_hash) = (compact_windows(mixed(hashes, f + i + 1), width) for i in range(2))
        start = np.unique(np.concatenate([a, b, begins]))
        text = np.searchsorted(begins, start, "right") - 1
        inside = start <= ends[text] - width
        start, text = start[inside], text[inside]
        key = mixed(a_hash[np.searchsorted(a, start, "right") - 1] * MIX + b_hash[np.searchsorted(b, start, "right") - 1], f)
        changes = np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])
        key, start, text = key[changes], start[changes], text[changes]
        last = np.minimum(np.append(start[1:], len(hashes)), ends[text] - width + 1) - 1
        # Text that repeats itself keeps its min-hashes for long; such a stretch is cut.
        cuts = -(-(last - start + 1) // width)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        key, text, last = (np.repeat(x, cuts) for x in (key, text, last))
        start = np.repeat(start, cuts) + nth * width
        last = np.minimum(last, start + width - 1)
        parts.append((text, start - begins[text], last - begins[text], key.view(np.int64), of(start, last + width).view(np.int64)))
    return tuple(map(np.concatenate, zip(*parts)))


def _run_hashes(hashes: np.ndarray):
    """A function of (starts, ends) that gives a hash of each stretch, equal for equal stretches anywhere."""
    powers = np.cumprod(np.full(len(hashes), MIX))
    back = np.cumprod(np.full(len(hashes), UNMIX))
    through = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return lambda starts, ends: mixed((through[ends] - through[starts]) * back[starts])


def stretches_of(docs: DataFrame, width: int) -> DataFrame:
    """The keyed stretches of every text that has ``width`` shingles, with the block of their start."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0

        def keyed() -> pd.DataFrame:
            text, start, last, key, context = keyed_stretches(np.concatenate(texts), np.array([len(t) for t in texts]), width)
            return pd.DataFrame({"doc_id": np.array(ids)[text], "block": start // BLOCK, "key": key, "start": start, "last": last, "context": context})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text)
                if len(own) >= width:
                    ids, texts, size = [*ids, doc_id], [*texts, own], size + len(own)
                if size >= TOGETHER:
                    yield keyed()
                    ids, texts, size = [], [], 0
        if texts:
            yield keyed()

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        found, "doc_id long, block int, key long, start int, last int, context long"
    )


def fragments(docs: DataFrame, places: DataFrame, margin: int) -> DataFrame:
    """(id, block, codes): the shingles of the given blocks of each text, with ``margin`` more on both sides."""
    wanted = places.distinct().groupBy("id").agg(F.collect_list("block").alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, blocks in zip(batch["id"], batch["text"], batch["blocks"]):
                codes = shingles(text).astype("<u4")
                for block in blocks:
                    start = max(0, block * BLOCK - margin)
                    rows.append((doc_id, block, codes[start : (block + 1) * BLOCK + margin].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "block", "codes"])

    return texts.mapInPandas(cut, "id long, block int, codes binary")


def similar_stretches(later: np.ndarray, first: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``later`` made of windows that share enough shingles with ``first``.

    Stretches begin and end with a shared shingle, so they can be a few
    shingles shorter than ``width``.
    """
    if len(later) < width:
        return []
    shared = np.isin(later, first)
    through = np.concatenate([[0], np.cumsum(shared)])
    good = np.flatnonzero(through[width:] - through[:-width] >= least_shared(width, similarity))
    if not len(good):
        return []
    breaks = np.flatnonzero(np.diff(good) > width)
    at = np.flatnonzero(shared)
    runs = zip(good[np.concatenate([[0], breaks + 1])], good[np.concatenate([breaks, [len(good) - 1]])] + width)
    return [(int(at[np.searchsorted(at, a)]), int(at[np.searchsorted(at, b) - 1]) + 1) for a, b in runs]


def verified(pieces: DataFrame, pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """(doc_id, block, first_doc_id, start, end): the words of ``later`` that ``first`` has too, around the given blocks."""

    def side(name: str) -> DataFrame:
        return pieces.select(F.col("id").alias(name), F.col("block").alias(f"{name}_block"), F.col("codes").alias(f"{name}_codes"))

    both = pairs.join(side("later"), ["later", "later_block"]).join(side("first"), ["first", "first_block"])

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for later, block, first, a, b in batch.itertuples(index=False):
                offset = max(0, block * BLOCK - width)
                found = similar_stretches(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), width, similarity)
                rows += [(later, block, first, offset + start, offset + end + SHINGLE - 1) for start, end in found]
            yield pd.DataFrame(rows, columns=["doc_id", "block", "first_doc_id", "start", "end"])

    columns = ["later", "later_block", "first", "later_codes", "first_codes"]
    spans = both.select(*columns).mapInPandas(judged, "doc_id long, block int, first_doc_id long, start long, end long")
    return stored(spans, "passage-spans")


def touched(places: DataFrame, spans: DataFrame, how: str, width: int, similarity: float) -> DataFrame:
    """A semi or anti join of places with the spans of their block that hold a passage starting there."""
    s = spans.select(*[F.col(c).alias(f"_{c}") for c in ("doc_id", "block", "start", "end")])
    common = F.least(F.col("_end") - SHINGLE + 1, F.col("last") + width) - F.greatest("_start", "start")
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.col("block") == F.col("_block"))
    return places.join(s, same & (common >= least_shared(width, similarity)), how)


def rare_shingles(pieces: DataFrame, places: DataFrame, others: DataFrame, width: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """What a document must hold to be similar to a place: (doc_id, block, start, last, code), and (code, first, first_block, nth, holders).

    A similar passage lacks so few of the shingles that it has at least one of
    the ``lacking + 1`` rarest. Those that no earlier document among
    ``others`` holds are the rarest of all, so a passage with too many of
    them asks for nothing. Holders are numbered in the order of their ids.
    """
    lacking = width - least_shared(width, similarity)
    wanted = places.groupBy(F.col("doc_id").alias("id"), "block").agg(F.collect_set(F.struct("start", "last")).alias("open"))
    searched = wanted.select("id", "block").union(others.select("doc_id", "block"))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [np.unique(np.frombuffer(c, "<i4")) for c in batch["codes"]]
            n = [len(c) for c in codes]
            if n:
                yield pd.DataFrame({"id": np.repeat(batch["id"], n), "block": np.repeat(batch["block"], n), "code": np.concatenate(codes)})

    codes = stored(pieces.join(searched, ["id", "block"], "left_semi").mapInPandas(listed, "id long, block int, code int"), "passage-codes")
    counts = codes.groupBy("code").agg(F.min("id").alias("lowest"), F.count("*").alias("n"))
    known = codes.join(wanted.select("id", "block"), ["id", "block"]).join(counts, "code").where("lowest < id")
    lists = known.groupBy("id", "block").agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("known"))
    both = pieces.join(wanted, ["id", "block"]).join(lists, ["id", "block"]).select(
        "id", "block", "codes", F.col("known.code").alias("code"), F.col("known.n").alias("n"),
        F.col("open.start").alias("start"), F.col("open.last").alias("last"),
    )

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, block, own, code, n, starts, lasts in batch.itertuples(index=False):
                own, offset = np.frombuffer(own, "<i4"), max(0, block * BLOCK - width)
                at = np.minimum(np.searchsorted(code, own), len(code) - 1)
                held = np.where(code[at] == own, n[at], 0)
                passages = np.lib.stride_tricks.sliding_window_view(held, width)
                for start, last in zip(starts, lasts):
                    some = passages[start - offset : last - offset + 1]
                    few = np.argpartition(some, lacking, axis=1)[:, : lacking + 1]
                    found = np.take_along_axis(some, few, axis=1)
                    asked = own[(few + np.arange(start - offset, start - offset + len(some))[:, None])[found > 0]]
                    rows += [(doc_id, block, start, last, c) for c in np.unique(asked)]
            yield pd.DataFrame(rows, columns=["doc_id", "block", "start", "last", "code"])

    asked = stored(both.mapInPandas(rarest, "doc_id long, block int, start int, last int, code int"), "passage-asked")
    of_code = Window.partitionBy("code")
    holders = codes.join(asked.select("code").distinct(), "code", "left_semi").select(
        "code", F.col("id").alias("first"), F.col("block").alias("first_block"),
        F.row_number().over(of_code.orderBy("id", "block")).alias("nth"), F.count("*").over(of_code).alias("holders"),
    )
    holders = stored(holders, "passage-holders")
    discard(codes)
    return asked, holders


def shared_spans(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """(doc_id, first_doc_id, start, end): the words of every document that an earlier one has too."""
    every = stored(stretches_of(docs, width), "passage-stretches")
    in_two = every.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(every.join(in_two.select("key").hint("merge"), "key"), "passage-shared")
    discard(every)
    own = F.min(F.struct("doc_id", "start", "last", "block")).alias("own")
    texts = stored(shared.groupBy("key", "context").agg(own).select("key", "context", "own.*"), "passage-texts")
    copies = shared.join(texts.select("key", "context", F.col("doc_id").alias("first_doc_id")), ["key", "context"]).where("first_doc_id < doc_id")
    end = (F.col("last") + width + SHINGLE - 1).cast("long").alias("end")
    found = [stored(copies.select("doc_id", "block", "first_doc_id", F.col("start").cast("long"), end), "passage-copies")]
    discard(shared)

    lowest = texts.groupBy("key").agg(F.min(F.struct("doc_id", "block")).alias("low"), F.max("doc_id").alias("high")).where("low.doc_id < high")
    lowest = lowest.select("key", F.col("low.doc_id").alias("first"), F.col("low.block").alias("first_block"))
    differing = stored(texts.join(lowest, "key"), "passage-differing")
    discard(texts)
    # Every comparison below is between these blocks, so the texts are read and moved once.
    pieces = stored(fragments(docs, differing.select(F.col("doc_id").alias("id"), "block"), width), "passage-fragments")

    def compared(places: DataFrame) -> DataFrame:
        """Verify places with their earlier partners (first, first_block); adds what is found."""
        pairs = places.where("first < doc_id").select(
            F.col("doc_id").alias("later"), F.col("block").alias("later_block"), "first", "first_block"
        )
        pairs = stored(pairs.distinct(), "passage-pairs")
        found.append(verified(pieces, pairs, width, similarity))
        discard(pairs)
        return found[-1]

    left = differing.where("first < doc_id").drop("first", "first_block")
    for spans in (compared(differing), found[0]):
        left = touched(left, spans, "left_anti", width, similarity)
    left = stored(left, "passage-unexplained")
    others = differing.join(left.select("key").distinct(), "key", "left_semi")
    places, holders = rare_shingles(pieces, left, others, width, similarity)
    places, below = places.join(holders.where("nth = 1").select("code", "holders"), "code"), 1
    while not (places := stored(places.where(F.col("holders") >= below), "passage-unexplained")).isEmpty():
        partners = holders.where(F.col("nth").between(below, 8 * below - 1)).select("code", "first", "first_block")
        places = touched(places, compared(places.join(partners, "code")), "left_anti", width, similarity)
        below *= 8
    discard(differing)
    discard(pieces)
    return reduce(DataFrame.union, found).select("doc_id", "first_doc_id", "start", "end")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(doc_id, start_word, n_words, first_doc_id) for each passage that a document with a smaller doc_id has too.

    Passages of at least ``min_words`` words count, compared by the Jaccard
    similarity of their five-word shingles, in lower case for A-Z. Changed
    words at either end of a passage are not part of the result, so
    ``n_words`` can be a few words less. The document with the smallest doc_id
    keeps its passage and is named in ``first_doc_id``. Overlapping finds are
    one passage. Null, empty and short texts have none; repeats within one
    document are not looked for. Rows that share a doc_id count as one
    document. Columns other than doc_id and text are not read.
    """
    spans = shared_spans(docs, min_words - SHINGLE + 1, similarity).select("doc_id", "first_doc_id", "start", "end")
    in_order = Window.partitionBy("doc_id").orderBy("start", "end", "first_doc_id")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    islands = spans.distinct().withColumn("opens", opens).withColumn("island", F.sum("opens").over(in_order))
    return islands.groupBy("doc_id", "island").agg(
        F.min("start").alias("start_word"), (F.max("end") - F.min("start")).alias("n_words"), F.min("first_doc_id").alias("first_doc_id")
    ).drop("island")


def without_repeats(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """The documents with every repeated passage cut out of the text, except where it occurs first.

    All rows and columns stay. The white space around a cut stays too.
    """
    found = repeated_passages(docs, min_words, similarity).groupBy(F.col("doc_id").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("start_word", "n_words"))).alias("_cuts")
    )
    words = regex.compile(WORD)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            ends = [m.span() for m in words.finditer(text)]
            kept, at = [], 0
            for span in spans:
                first, last = span["start_word"], span["start_word"] + span["n_words"] - 1
                kept.append(text[at : ends[first][0]])
                at = ends[last][1]
            out.append("".join([*kept, text[at:]]))
        return pd.Series(out, dtype=object)

    joined = docs.join(stored(found, "passage-cuts"), docs["doc_id"] == F.col("_of"), "left")
    changed = joined.where("_of is not null").withColumn("text", cut("text", "_cuts"))
    return joined.where("_of is null").select(*docs.columns).union(changed.select(*docs.columns))
