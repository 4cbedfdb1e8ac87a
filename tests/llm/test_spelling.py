"""Spelling variants against a plain comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from logweave.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("block_letters", [1 << 14, 256])
def test_variants_equal_all_pairs(spark, monkeypatch, block_letters):
    """Made-up words over three letters, so that many are near, with repeated letters and shared halves."""
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    rng = np.random.default_rng(11)
    words = {"".join(rng.choice(list("abé"), rng.integers(5, 10))) for _ in range(350)} | {"aaaaaaaa", "aaaaaaaaa"}
    texts = [f"{w.upper() if i % 9 == 0 else w}{'-. 1'[i % 4]}" * int(10 ** rng.integers(0, 4) * rng.integers(1, 4)) for i, w in enumerate(sorted(words))]
    docs = spark.createDataFrame([*((t, 1) for t in texts), (None, 1), ("", 1), ("long" * 5000, 1), ("long" * 5000 + "er", 1)] * 2, "text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = (w.translate(lower) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    count = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    close = {w: sorted((v for v in count if near(v, w)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: c[0] if c and count[c[0]] >= 10 * count[w] else None for w, c in close.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {w: (form[w], root(w), count[w], len(close[w]), form[w] and count[form[w]]) for w in count}
    assert any(form[w] and root(w) != form[w] for w in count)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
