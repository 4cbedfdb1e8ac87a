"""Pack documents into training sequences by first-fit decreasing within randomised groups.

Documents are encoded, closed with an end id and cut into full sequences and
a remainder. A hash deals the pieces into groups of bounded size, whatever
they come from. Each group fills its own sequences: pieces go from long to
short into the first sequence with room, which a tournament tree over the
free space finds in logarithmic time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.token_counts import PIECES, byte_letters
from logweave.session import stored

GROUP_PIECES = 8192


class Encoder:
    """Ids of whole texts under a byte-level BPE tokenizer file, special tokens in the text included.

    The merges run in tiktoken, several times faster than the tokenizers
    library on this vocabulary form. Its splitter gives up on runs of white
    space of a million characters; those texts go to the tokenizers library.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[ord(c)] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("from-file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.exact = Tokenizer.from_str(definition)

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encoded_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids cut every ``length`` ids."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                for at in range(0, len(ids), length):
                    piece = ids[at : at + length]
                    rows.append((doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, in the order given: the first bin with room.

    The leaves of the tree hold the free space of the bins, every inner node
    the larger of its two children, so the way down to the first bin with
    room takes one comparison a level.
    """
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins.append(node - leaves)
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place: sequence_id, and offset within the sequence.

    A piece is (doc_id, start, length, ids_crc32, doc_tokens): ``start`` ids
    of the document come before it, and ``doc_tokens`` counts its end id. A
    null text is an empty one, which leaves its end id alone. Repeated rows
    are packed like any others. Columns other than doc_id and text are not
    read. An empty table gives an empty result.
    """
    pieces = stored(encoded_pieces(docs, tokenizer, length, end_id), "packing-pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    id_type = dict(docs.dtypes)["doc_id"]

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins = pd.Series(first_fit(group["length"].tolist(), length), index=group.index)
        group["offset"] = group["length"].groupby(bins).cumsum() - group["length"]
        group["sequence_id"] = group["group"] * (1 << 32) + bins
        return group[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(fill, schema)
