"""Small tables that the tests of this folder build, odd rows included."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: null, empty and blank texts, repeats, ties, odd characters.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    """A made-up text of n words, set by the seed."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 20]}{(seed * 31 + i * 17) % 97}" for i in range(n))


def texts() -> list[str | None]:
    long = prose(1, 600)
    copy = long.split(" ")
    copy[300] = "changed"
    passage = prose(99, 60)
    return [
        None, "", " \t\n", "one", "Two words", long, long, " ".join(copy), prose(2, 30), prose(3, 200),
        f"{prose(4, 80)} {passage} {prose(5, 80)}", f"{prose(6, 70)}\n{passage}\n{prose(7, 40)}",
        "na " * 100, "#$% " * 40, "naïve 日本語 🙂 don't<|endoftext|>  x", "same line here\n" * 9 + prose(8, 40),
    ]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with extra columns whose names clash with those that operators add."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", 0, -1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, shard int").cache()


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
