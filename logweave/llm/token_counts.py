"""Exact token counts of whole texts, with the count at every prefix.

A byte-level BPE tokenizer cuts a text into pieces and encodes each piece on
its own. For a piece, dynamic programming over its bytes stores how many
tokens each prefix has: the last token of a prefix is the one that can follow
the last token of what comes before it. Running sums over the pieces extend
this to the text, so the question where a text must be cut to fit a budget is
answered from the stored counts and is not a new encoding.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate, chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies with contractions.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 1_000_000


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(rest)}


class Totals(dict):
    """Token counts of pieces; the first ones met, which hold the common ones, are kept."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, piece: str) -> int:
        found = self.count(piece)
        if len(self) < KEPT_PIECES:
            self[piece] = found
        return found


class PrefixCounter:
    """Token counts of prefixes under the byte-level BPE of a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, model["vocab"]))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = byte_letters()
        self.pieces = regex.compile(PIECES).findall
        self.vocab = model["vocab"]
        self.fits: dict[tuple[str, str], bool] = {}
        self.total = Totals(lambda piece: self.prefixes(piece)[-1]).__getitem__

    def merged(self, letters: str) -> list[str]:
        """Plain BPE of a short string: merge the leftmost pair of the best rank until none is left."""
        parts = list(letters)
        while len(parts) > 1:
            best, at = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if best == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether the two tokens stand side by side when their letters are encoded; an empty ``before`` is the start."""
        key = (before, token)
        if key not in self.fits:
            self.fits[key] = self.merged(before + token) == [t for t in key if t]
        return self.fits[key]

    def prefixes(self, piece: str) -> list[int]:
        """Tokens of each byte prefix of a piece, from the empty one to the whole.

        Only one token can end a prefix, so the order of the attempts is free. A long
        run of one character repeats its longest token and what follows that, so the
        length found one such token earlier is tried first.
        """
        letters = piece.encode().decode("latin-1").translate(self.letters)
        counts, last, vocab, fits, top = [0], [""], self.vocab, self.fits.get, 1
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - self.longest), end)
            for start in starts if end <= self.longest else chain((end - len(last[end - top]),), starts):
                token = letters[start:end]
                if token in vocab and (fits((last[start], token)) or self.follows(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    top = max(top, len(token))
                    break
        return counts

    def reach(self, piece: str, room: int) -> int:
        """Characters of the longest prefix of a piece that has at most ``room`` tokens."""
        counts = self.prefixes(piece)
        ends = accumulate((len(c.encode()) for c in piece), initial=0)
        return max(i for i, at in enumerate(ends) if counts[at] <= room)

    def cut(self, text: str) -> list[tuple[str, bool]]:
        """The text's segments; True marks a special token written in the text."""
        if not any(s in text for s in self.special):
            return [(text, False)]
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [(p, i % 2 == 1) for i, p in enumerate(parts) if p]

    def running(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a text and the tokens up to the end of each."""
        pieces, counts = [], []
        for part, special in self.cut(text):
            found = [part] if special else self.pieces(part)
            pieces += found
            counts += [1] if special else map(self.total, found)
        return pieces, list(accumulate(counts))

    def fit(self, pieces: list[str], running: list[int], budget: int) -> int:
        """Characters of the longest prefix within the budget that ends in or before the piece that exceeds it.

        No special token is cut. A cut inside a word leaves the split before it as it is.
        A cut inside white space joins all white space in front of it into one piece.
        """
        over = next((i for i, n in enumerate(running) if n > budget), None)
        if over is None:
            return sum(map(len, pieces))
        piece, before, blank = pieces[over], sum(map(len, pieces[:over])), ""
        room = budget - (running[over - 1] if over else 0)
        if piece.isspace():
            blank = piece
        elif piece not in self.special:
            if piece[0] == "'" and piece[-1].isalpha():
                # A contraction that is cut is no longer one piece.
                found = max(i for i in range(len(piece)) if sum(map(self.total, self.pieces(piece[:i]))) <= room)
            else:
                found = self.reach(piece, room)
            if piece[:found].strip():
                return before + found
            blank = piece[: len(piece) - len(piece.lstrip())]
        start = over
        while start and pieces[start - 1].isspace():
            start -= 1
        blank = "".join(pieces[start:over]) + blank
        return sum(map(len, pieces[:start])) + self.reach(blank, budget - (running[start - 1] if start else 0))


@lru_cache(maxsize=2)
def counter(definition: str) -> PrefixCounter:
    """One counter for each tokenizer and Python worker, so that pieces are counted once."""
    return PrefixCounter(definition)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, limit_chars) for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file (.json) that
    the driver reads. ``limit_chars`` is how many leading characters fit in
    ``limit`` tokens. Special tokens written in a text count as one token, and
    none are added. A null text counts as empty, and very long texts are
    counted whole. Every row has its result, also if its doc_id is null or
    occurs again; an empty table has none. Columns other than doc_id and text
    are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("n_bytes long, n_tokens long, over_limit boolean, limit_chars long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        count, rows = counter(definition), []
        for text in texts:
            text = text or ""
            pieces, running = count.running(text)
            n = running[-1] if running else 0
            rows.append((len(text.encode()), n, n > limit, count.fit(pieces, running, limit) if n > limit else len(text)))
        return pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "over_limit", "limit_chars"])

    return docs.select("doc_id", measure(F.col("text")).alias("m")).select("doc_id", "m.*")
