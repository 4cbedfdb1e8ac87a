"""The manifest against a tree built by plain recursion over small tables."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logweave.llm import merkle


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[tuple[str, list[int]]], siblings: dict[int, list[str]], fanout: int) -> str:
    """Hash runs until one node is left, noting the siblings of every leaf below a node."""
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [d for j, (d, _) in enumerate(run) if j != i]
            above.append((H(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0]


@pytest.mark.parametrize("block_rows, fanout", [(4096, 8), (8, 8), (3, 3)])
def test_manifest_equals_plain_recursion(spark, monkeypatch, block_rows, fanout):
    """Small blocks make the exchange run over several rounds, with trees that end within a group."""
    monkeypatch.setattr(merkle, "BLOCK_ROWS", block_rows)
    langs = ["en"] * 521 + ["de"] * 73 + [None] * 9 + ["fr"] * 8 + ["Ör", "", "es"] + [f"x{i}" for i in range(9)]
    made = [((i * 37) % 1009, None if i % 7 == 0 else "" if i % 5 == 0 else f"Text {i} é", lang, -1) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, leaf int")
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in merkle.manifest(docs, ("doc_id", "text"), received=changed, fanout=fanout).withColumn(
        "folded", merkle.folded_root(F.col("seen"), F.col("proof"))).collect()}

    trees, siblings = defaultdict(list), defaultdict(list)
    for doc_id, text, lang, _ in sorted(made, key=lambda r: r[0]):
        trees[lang].append((leaf_of(doc_id, text), [doc_id]))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    subroots = {n: climb(trees[n], siblings, fanout) for n in names}
    root = climb([(subroots[n], [d for _, below in trees[n] for d in below]) for n in names], siblings, fanout)
    assert len(got) == len(made)
    for doc_id, text, lang, _ in made:
        r = got[doc_id]
        assert (r.leaf, r.subroot, r.root, r.lang) == (leaf_of(doc_id, text), subroots[lang], root, lang)
        assert "".join(run.before + run.after for run in r.proof) == "".join(siblings[doc_id])
        assert (r.folded == root) == (doc_id % 3 > 0 or not text)


def test_odd_tables(spark):
    rows = [(None, "a", "en"), (None, "a", "en"), (1, None, None), (1, None, None), (2**60 + 1, "x" * 100_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = merkle.manifest(docs, ("doc_id", "text"), received=docs).withColumn("folded", merkle.folded_root(F.col("seen"), F.col("proof"))).collect()
    assert {r.doc_id for r in got} == {None, 1, 2**60 + 1} and len(got) == 5 and all(r.folded == r.root for r in got)
    assert merkle.manifest(docs.limit(0), ("doc_id", "text")).count() == 0
    alone = merkle.manifest(docs.where(f"doc_id = {2**60 + 1}"), ("doc_id", "text")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
