"""Vector search against brute force, and preference formatting of made-up conversations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import vector_search
from logweave.llm.bit_sliced_search import top_products
from logweave.llm.preferences import format_preferences
from logweave.llm.vector_search import nearest


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:120] = vectors[0]
    vectors[7] *= 1000
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [0.0] * 16), (920, [float("nan")] * 16), (930, [None] * 16), (940, [1.0, 2.0])]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 10 == 0, 5).toPandas()
    wide = vectors.astype(float)
    for q in range(0, 300, 10):
        far = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(300), far)) if i != q][:5]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == want and np.array_equal(mine.score, far[want])
    assert set(got.query_id) == set(range(0, 300, 10))


def test_many_queries_reach_the_candidates_by_a_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(4)
    made = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 8)))]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    few = nearest(table, F.col("vec_id") % 4 == 0, 3).collect()
    monkeypatch.setattr(vector_search, "SENT_BYTES", 0, raising=False)
    many = nearest(table, F.col("vec_id") % 4 == 0, 3)
    assert "BroadcastHashJoin" not in many._jdf.queryExecution().executedPlan().toString()
    assert len(few) == 150 and sorted(many.collect()) == sorted(few)


def test_shared_turns_become_the_prompt(spark):
    # Chat turns made up for the test.
    turns = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "go away"),
        (2, "chosen", 0, "user", None), (2, "chosen", 1, None, "x"), (2, "rejected", 0, "user", None),
        (3, "rejected", 0, "user", "alone"), (4, "other", 0, "user", "ignored"),
    ]
    schema = "pair_id long, side string, turn long, role string, text string"
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, schema)).collect()}
    assert set(got) == {1, 2, 3} and [got[i].n_shared for i in (1, 2, 3)] == [1, 1, 0]
    assert got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|im_start|>assistant\n", False), ("hello<|im_end|>\n", True)]
    assert [tuple(s) for s in got[1].rejected][1] == ("go away<|im_end|>\n", True)
    assert got[2].rejected == [] and len(got[2].chosen) == 2 and not any(s.trained for s in got[2].chosen)
    assert got[3].prompt == "" and got[3].chosen == []


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(700, 16)) / 4).astype(np.float32)
    vectors[50:120] = vectors[0]
    vectors[7] *= 1000
    vectors[8] = 0
    odd = [(900, None), (910, []), (920, [float("nan")] * 16), (930, [None] * 16), (940, [1.0, 2.0]), (950, [float("inf")] * 16)]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*made, made[3], *odd], "vec_id long, embedding array<float>")
    got = top_products(table.withColumn("score", F.lit(1)), F.col("vec_id") % 10 == 0).toPandas()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    for q in range(0, 700, 10):
        scores = whole @ whole[q]
        want = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == want and mine.score.tolist() == scores[want].tolist()
    assert set(got.query_id) == set(range(0, 700, 10))
    assert len(top_products(table.where("vec_id < 3"), F.lit(True)).collect()) == 6
    assert top_products(table.limit(0), F.lit(True)).count() == 0
