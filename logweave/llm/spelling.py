"""Spelling variants of a vocabulary by a bit-sliced position index.

For every position and letter, the index has one bitmap over a block of
words: the words with that letter there. A query walks through its own letters
and keeps three bitmaps: the words that match so far without an error, and those
that match with one letter replaced or one more. One step of the walk takes a
few operations on whole bitmaps, shifted by one position for the words with one
more. A word with one letter less is found the other way round.

Two words that differ by one letter agree in their first or in their last
half, so each word only walks through the blocks that hold words with an equal
half.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.bit_sliced_search import ALL, bitmaps
from logweave.session import stored

LETTERS = r"[A-Za-z\u00C0-\u00FF]+"
BLOCK_LETTERS = 1 << 14
QUERIES = 256


def ascii_lower(word: str) -> Column:
    """The word with A-Z in lower case and all else unchanged. Most words have no capital and skip the slow translation."""
    changed = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.lower(word) == F.col(word), F.col(word)).otherwise(changed)


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """(word, n): the runs of letters in all texts, with A-Z in lower case, that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy(ascii_lower("word").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def position_index(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Bitmaps (position, letter, words) of the words with a letter at a position."""
    return np.stack([bitmaps((letters == letter).T) for letter in alphabet], axis=1)


def one_error(queries: np.ndarray, index: np.ndarray, words: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For queries of h letters each, the bitmaps of the words of h or h + 1 letters that have one other or one more.

    ``queries`` holds places in the alphabet, ``words`` is the bitmap of all words and ``longer`` of those with h + 1 letters.
    """
    exact = np.full((len(queries), len(words)), ALL)
    replaced, added = np.zeros_like(exact), np.zeros_like(exact)
    for i, letter in enumerate(queries.T):
        here = index[i, letter]
        added = (added | exact) & index[i + 1, letter]
        replaced = (replaced & here) | (exact & ~here)
        exact &= here
    return (replaced & words & ~longer) | ((added | exact) & longer)


def set_bits(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of every bit that is set in rows of bitmaps."""
    row, word = np.nonzero(found)
    at, bit = np.nonzero(np.unpackbits(found[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[at], word[at] * 64 + bit


def near_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, near, near_n): the near words of all rows, found among the indexed ones.

    All words have h or h + 1 letters. A pair counts where its half is the key
    of both rows, and where both halves agree, only for the first one. Only
    words of h letters ask; a longer word that they find is near in return.
    """
    h, words = int(rows["h"].iat[0]), rows["word"].to_numpy(object)
    letters = words.astype(f"U{h + 1}").view("<u4").reshape(len(words), h + 1)
    key, start = (pd.factorize(rows[c])[0] for c in ("half", "start"))
    first, count, longer = rows["first"].to_numpy(bool), rows["n"].to_numpy(), letters[:, h] > 0
    held = np.flatnonzero(rows["indexed"])
    asks, finds = [], []
    alphabet = np.unique(letters)
    index = position_index(letters[held], alphabet)
    for at in range(0, len(words), QUERIES):
        some = at + np.flatnonzero(~longer[at : at + QUERIES])
        q, w = set_bits(one_error(np.searchsorted(alphabet, letters[some, :h]), index, bitmaps(held >= 0), bitmaps(longer[held])))
        asks.append(some[q])
        finds.append(held[w])
    ask, find = np.concatenate(asks), np.concatenate(finds)
    counts = (first[ask] == first[find]) & (key[ask] == key[find]) & (first[ask] | (start[ask] != start[find]))
    ask, find = ask[counts], find[counts]
    back = longer[find]
    ask, find = np.concatenate([ask, find[back]]), np.concatenate([find, ask[back]])
    pairs = pd.DataFrame({"ask": ask, "near": words[find], "near_n": count[find]}).sort_values(["near_n", "near"], ascending=[False, True])
    best = pairs.groupby("ask").agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))
    return best.assign(word=words[best.index])[["word", "n_near", "near", "near_n"]]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each word of (word, n) that has near words: how many, and the most frequent one.

    Words of lengths h and h + 1 that differ by one letter share their first
    ``h div 2`` or their last ``h - h div 2`` letters. For each h, these keys
    are dealt into blocks of about ``BLOCK_LETTERS`` letters. Where one key holds
    far more, its block is indexed in parts, each of them searched for all
    words of the block, so no task holds more than one part's index.
    """
    halves = F.expr("""filter(flatten(transform(array(length(word) - 1, length(word)), h -> array(
        struct(h, true as first, left(word, h div 2) as half),
        struct(h, false as first, right(word, h - h div 2) as half)))), k -> k.h > 0)""")
    keyed = vocabulary.select("word", "n", F.explode(halves).alias("k")).select("word", "n", "k.*")
    groups = lambda size: F.least(F.count("*"), F.ceil(F.count("*") * (F.col("h") + 1) / size))
    blocks = keyed.groupBy("h").agg(groups(BLOCK_LETTERS).alias("blocks"))
    dealt = stored(keyed.join(blocks, "h").withColumn("block", F.expr("pmod(xxhash64(first, half), blocks)")), "spelling-keys")
    parts = dealt.groupBy("h", "block").agg(groups(4 * BLOCK_LETTERS).alias("parts"))
    spread = dealt.join(parts, ["h", "block"]).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).select(
        "h", "block", "part", "word", "n", "first", "half", F.expr("left(word, h div 2)").alias("start"),
        (F.expr("pmod(xxhash64(word), parts)") == F.col("part")).alias("indexed"),
    )
    found = spread.groupBy("h", "block", "part").applyInPandas(near_in_block, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of (word, form) ends. Every turn doubles the steps already taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = ahead.drop("next")
        if ahead.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word with enough letters and occurrences in the texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case. Words are near if one letter more, less or different makes
    them equal; ``n_near`` counts these. The most frequent near word, of
    several the first in code-point order, is the ``form`` of a word if it
    occurs ``times`` as often, else there is none. ``root`` follows the forms
    to the last; it is the word itself where it has no form.

    Null and empty texts hold no words, repeated rows count every time, long
    texts are read to the end, and an empty table gives no rows. Columns other
    than text are not read.
    """
    vocabulary = stored(word_counts(docs, min_letters, min_count), "vocabulary")
    near = near_words(vocabulary)
    is_form = F.col("near_n") >= times * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    judged = stored(judged, "spelling-forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
