"""Operators on documents against brute force, round trips and the tokenizers library."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import mixing, packing, passages, quality_model, quality_rules, sharding, simhash, token_counts
from logweave.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return df.toPandas()


def test_mix_meets_targets_without_exceeding_twice_a_source(spark, docs):
    many = docs.where("doc_id = 9").crossJoin(spark.range(3000).select(F.col("id").alias("n"))).select(
        F.col("n").alias("doc_id"), F.concat(F.lit("s"), F.col("n") % 4).alias("source"), F.expr("substring(text, 1, 50 + n % 400)").alias("text")
    )
    got = rows(mixing.mix(many, mixing.cyclic_weights(many, [5, 2, 1])))
    per = got.assign(taken=got["size"] * got.repeats).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert np.allclose(per.target.sum(), 1.5 * got["size"].sum())
    assert (abs(per.taken - per.target) <= got["size"].max()).all()
    assert (per.target <= 2 * per.source_size + 1e-6).all() and got.repeats.max() <= 2
    assert mixing.mixed_documents(many, mixing.cyclic_weights(many, [5, 2, 1])).count() == got.repeats.sum()


def test_mix_of_odd_rows_and_of_nothing(docs):
    got = rows(mixing.mix(docs, mixing.cyclic_weights(docs, [5, 2, 1])))
    assert sorted(got.doc_id) == list(range(docs.count()))
    assert got["size"].tolist() == [len(WORD.findall(t or "")) for t in got.text]
    none = docs.limit(0)
    assert mixing.mix(none, mixing.cyclic_weights(none, [1])).count() == 0


def test_mixed_documents_keep_columns_with_clashing_names(docs):
    own = docs.where("text is not null").withColumns({"threshold": F.lit(5), "repeats": F.lit("r"), "size": F.lit(777)})
    got = mixing.mixed_documents(own, mixing.cyclic_weights(own, [1]), 1.0)
    assert got.columns == own.columns and got.count() > 0
    assert {tuple(r) for r in got.select("threshold", "repeats", "size").collect()} == {(5, "r", 777)}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    made = [(1, text), (1, text), (2, text), (3, "other words stand here"), (None, text), (None, "alone")]
    kept = simhash.one_per_group(spark.createDataFrame(made, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, text), (0, "alone"), (1, text), (3, "other words stand here")])


def test_few_near_copies_are_dropped_without_a_shuffle_of_the_texts(spark, capsys):
    made = spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.greatest("id", F.lit(1)).cast("string"), 256).alias("text"))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        kept = simhash.one_per_group(made)
        kept.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [0, *range(2, 4000)]
    finally:
        spark.conf.set(name, before)


def test_simhash_components_equal_brute_force(spark, docs):
    got = rows(simhash.near_duplicates(docs))
    text = {r.doc_id: r.text for r in docs.collect()}
    prints = {d: simhash.fingerprint(t, 3) for d, t in text.items()}
    lowest = {}
    for d in sorted(prints):
        found, queue = {d}, [d]
        while queue:
            a = queue.pop()
            near = {b for b in prints if b not in found and bin((prints[a] ^ prints[b]) % (1 << 64)).count("1") <= 2}
            found |= near
            queue += near
        lowest[d] = min(found)
    assert dict(zip(got.doc_id, got.component_id)) == lowest
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_blocks_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 60, 5)
    fps = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 60, (30, 2))})
    edges = simhash.linked_pairs(spark.createDataFrame([(f,) for f in fps], "fp long"), 2)
    root = dict(map(tuple, components(edges).collect()))
    parent = {f: f for f in fps}
    find = lambda x: x if parent[x] == x else find(parent[x])
    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    assert all(root.get(f, f) == find(f) for f in fps)


def test_token_counts_and_every_prefix(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    n = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    got = rows(token_counts.token_counts(docs, tokenizer, limit=20))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got.itertuples():
        t = text[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(t.encode()), n(t), n(t) > 20)
        assert n(t[: r.limit_chars]) <= 20
    with open(tokenizer, encoding="utf-8") as file:
        count = token_counts.counter(file.read())
    for piece in (" unbelievable", "zzzyyyxxx", "日本語", "======="):
        raw = piece.encode()
        prefixes = count.prefixes(piece)
        ends = [i for i in range(len(raw) + 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]
        assert [prefixes[i] for i in ends] == [n(raw[:i].decode()) for i in ends]


def test_long_runs_of_one_character_are_counted_fast_and_cut_right(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    n = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    with open(tokenizer, encoding="utf-8") as file:
        count = token_counts.counter(file.read())
    start = time.process_time()
    million = " " * 1_000_000
    assert count.running(million)[1][-1] == n(million)
    assert time.process_time() - start < 5
    for text in ("x\n" + "ab" * 3000, "x" + " " * 3001 + "y", "=" * 777, "a\n\n \n  word's we'll're", "\t" * 300 + "s"):
        pieces, running = count.running(text)
        for budget in (1, 2, 3, 5, 9, 40):
            if running[-1] > budget:
                cut = count.fit(pieces, running, budget)
                over = len("".join(pieces[: next(i for i, r in enumerate(running) if r > budget) + 1]))
                assert cut == max(i for i in range(over) if n(text[:i]) <= budget)


def test_packing_holds_every_id_once(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    got = rows(packing.pack(docs, tokenizer, length=64))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, pieces in got.groupby("doc_id"):
        ids = np.array([*library.encode(text[doc_id], add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in pieces.sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 64
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    sizes, bins, free = [7, 6, 5, 4, 3, 3, 2, 1], [], []
    for size in sizes:
        at = next((i for i, f in enumerate(free) if f >= size), len(free))
        if at == len(free):
            free.append(10)
        free[at] -= size
        bins.append(at)
    assert packing.first_fit(sizes, 10) == bins


def test_quality_measures_equal_plain_python(spark, docs):
    got = rows(quality_rules.judge(docs, spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got.itertuples():
        words, lines = WORD.findall(text[r.doc_id]), [x for x in text[r.doc_id].split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert r.word_chars == sum(map(len, words)) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text[r.doc_id]))
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(again))
        assert r.kept == (len(words) >= 20 and 100 * len(again) <= 30 * len(words))


def test_cutoffs_need_enough_good_documents(spark):
    """Symbols mark bad texts: the rule is learned from 3000 good documents and not from 30."""
    good, bad = "plain words " * 15 + "{}", "odd### words$$$ " * 15 + "{}"
    for n, learned in ((3000, True), (30, False)):
        spread = " ".join(f"w{i}" for i in range(30))
        made = [(i, spread.replace("w", "w#%" if i % 10 == 0 else "w") + str(i), "en") for i in range(n)]
        table = spark.createDataFrame(made, "doc_id long, text string, lang string")
        labels = table.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
        kept = {r.doc_id for r in quality_rules.judge(table, labels).where("kept").collect()}
        assert kept == {i for i in range(n) if i % 10 or not learned}


def test_false_rejection_stays_within_its_limit(spark):
    """100 languages with 400 good labels each; symbols are even up to 0.1 in half of them and up to 0.32 in the others."""
    rng = np.random.default_rng(5)
    made = []
    for lang in range(100):
        symbols = np.concatenate([rng.uniform(0, 100 if lang % 2 else 320, 400), rng.uniform(250, 1000, 400)])
        made += [(lang * 800 + i, str(lang), int(s), int(i < 400)) for i, s in enumerate(symbols)]
    table = spark.createDataFrame(made, "doc_id long, stratum string, n_symbols long, quality int")
    zeros = {c: F.lit(0) for c in ("n_dup_lines", "n_lines", "n_repeat_words", "n_same_next", "n_capitals")}
    measured = table.drop("quality").withColumns(zeros | {"word_chars": F.lit(1000), "n_words": F.lit(200)})
    got = rows(quality_rules.safe_cutoffs(measured, table.select("doc_id", "quality"), 0.05, 0.95))
    cutoff = dict(zip(got.stratum.astype(int), got.max_symbols))
    assert all(cutoff[lang] > 0 for lang in range(1, 100, 2))
    assert all(not cutoff[lang] < 0.32 * 0.95 for lang in range(0, 100, 2))


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(10, 0), (50, 1), (400, 3), (400, 8)]
    got = spark.createDataFrame(cases, "n long, k long").select(quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.02).alias("p"))
    want = [sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) if k <= n * 0.02 else 1 for n, k in cases]
    assert np.allclose([r.p for r in got.collect()], want)


def test_repeated_passages_equal_brute_force(docs):
    got = rows(passages.repeated_passages(docs))
    seen = defaultdict(set)
    for r in docs.collect():
        words = passages.split_words(r.text)
        for i in range(len(words) - 49):
            seen[tuple(words[i : i + 50])].add(r.doc_id)
    exact = {d for found in seen.values() for d in found if d != min(found)}
    assert set(got.doc_id) == exact
    cut = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert all(cut[d] == kept[d] for d in kept if d not in exact)
    assert cut[6] == "" and len(WORD.findall(cut[11])) == 110


def numbered_words(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_passage_between_documents_that_share_only_its_halves(spark):
    """The first and the last document hold every shingle of the passage, far apart; the two in the middle hold it whole."""
    passage = numbered_words("p", 60)
    halves = [*numbered_words("a", 40), *passage[:32], *numbered_words("b", 700), *passage[28:], *numbered_words("c", 40)]
    whole = [[*numbered_words(f"d{i}x", 70), *passage, *numbered_words(f"e{i}x", 70)] for i in range(2)]
    made = [(i, " ".join(words)) for i, words in enumerate([halves, *whole, halves])]
    got = rows(passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")))
    assert [(r.start_word, r.n_words, r.first_doc_id) for r in got.itertuples() if r.doc_id == 2] == [(70, 60, 1)]


def test_near_copy_of_the_shortest_length_with_a_changed_end(spark):
    passage = [f"p{i}" for i in range(50)]
    made = [(0, " ".join(passage)), (1, " ".join(["changed", *passage[1:]])), (2, " ".join([*passage[:-3], "changed", *passage[-2:]]))]
    got = rows(passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string"))).set_index("doc_id")
    assert (got.start_word[1], got.n_words[1]) == (1, 49) and (got.start_word[2], got.n_words[2]) == (0, 47)


def test_texts_are_cut_once_for_all_comparisons(spark, monkeypatch):
    """The first two texts agree in halves of the passage only, so the last one is compared in more than one round."""
    cuts, cut = [], passages.fragments
    monkeypatch.setattr(passages, "fragments", lambda *args: cuts.append(args) or cut(*args))
    passage = numbered_words("p", 60)
    halves = [*numbered_words("a", 40), *passage[:32], *numbered_words("b", 700), *passage[28:], *numbered_words("c", 40)]
    whole = [[*numbered_words(f"d{i}x", 70), *passage, *numbered_words(f"e{i}x", 70)] for i in range(2)]
    made = [(i, " ".join(words)) for i, words in enumerate([halves, *whole])]
    got = rows(passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")))
    assert got[["doc_id", "first_doc_id"]].values.tolist() == [[2, 1]]
    assert len(cuts) == 1


def test_long_passages_are_found_wherever_they_start(spark):
    passage = " ".join(f"p{i}" for i in range(200))
    made = [(i, " ".join([*(f"a{i}x{j}" for j in range(60 + 12 * i)), passage, *(f"b{i}x{j}" for j in range(300))])) for i in range(20)]
    got = rows(passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string"), min_words=200))
    assert sorted(zip(got.doc_id, got.start_word, got.n_words)) == [(i, 60 + 12 * i, 200) for i in range(1, 20)]


def test_shards_are_even_and_keep_copies_together(spark):
    made = [(i, "third" if i % 3 == 0 else f"pair {i // 4}" if i % 2 else None if i == 2 else f"own {i}") for i in range(403)]
    got = rows(sharding.shard_documents(spark.createDataFrame(made, "doc_id long, text string")))
    counts = got.groupby("shard").size()
    assert len(counts) == 8 and counts.max() - counts.min() <= 1
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in got.groupby("shard"))
    spread = got.groupby("text_crc32").shard.nunique()
    assert (spread > 1).sum() <= 3 and spread.max() <= 4


def test_pairs_end_up_together_when_every_document_is_linked(spark):
    made = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("pair "), (F.col("id") / 2).cast("int")).alias("text"))
    got = rows(sharding.shard_documents(made))
    counts = got.groupby("shard").size()
    assert len(counts) == 8 and counts.max() - counts.min() <= 1
    assert (got.groupby("text_crc32").shard.nunique() > 1).sum() < 0.05 * 10_000


def test_rows_without_or_with_equal_ids_are_sharded_one_by_one(spark):
    made = [(None, "a")] * 9 + [(1, "b")] * 9 + [(2, None), (3, "")]
    got = rows(sharding.shard_documents(spark.createDataFrame(made, "doc_id long, text string"), 4))
    assert len(got) == 20 and (got.groupby("shard").size() == 5).all()
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_quality_scores_on_held_out_texts(spark):
    made = [(i, " ".join(f"{'bad!!' if i % 4 == 0 and j % 2 else 'fine'}{(i * j) % 50}" for j in range(40)), int(i % 4 > 0)) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    more = table.select("doc_id", "text").union(spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string"))
    got = rows(quality_model.score_quality(more, table, F.col("doc_id") % 3 != 1)).set_index("doc_id")
    held = [i for i, _, _ in made if i % 3 == 1]
    assert np.mean([got.predicted[i] == made[i][2] for i in held]) > 0.95
    assert got.score.between(0, 1).all() and got.score[1000] == got.score[1001]
    only = quality_model.score_quality(more, table.limit(0), F.lit(True))
    assert only.select("score").distinct().collect()[0][0] == pytest.approx(0.5)


def test_long_stretches_of_one_repeated_line(spark):
    """The line goes on for many blocks, between other words and for a different time in each document."""
    line = " ".join(f"l{i}" for i in range(9))
    made = [(i, " ".join([*numbered_words(f"a{i}x", 30 * i), *[line] * (100 + i), *numbered_words(f"b{i}x", 60)])) for i in range(3)]
    got = rows(passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")))
    assert [(r.doc_id, r.start_word, r.n_words) for r in got.sort_values("doc_id").itertuples()] == [(1, 30, 909), (2, 60, 918)]
