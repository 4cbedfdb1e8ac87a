"""Quality rules whose cutoffs are learned with a guaranteed limit on false rejection.

Fixed base rules drop texts that are very short or mostly repeat themselves.
On top, each measured share (symbols, repeated lines, capitals and so on) has
a grid of possible cutoffs. One half of the labelled documents proposes: for
each rule the cutoff that rejects the most bad documents for the fewest good
ones, and the order in which the rules help. The other half is the holdout. It
tests the first rule, then the first two together, and so on: a set of cutoffs
is admissible in a stratum if the exact binomial tail shows that all of them
together reject at most the allowed share of good documents there. The first
set that fails ends the tests, so their number costs no confidence; only the
number of strata is corrected for. Without an admissible set a stratum has the
base rules alone.

Everything is built-in column functions, and each text is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

SPACES = " \t\n\x0b\f\r"
WINDOW = 8

# The measure of each rule (higher is worse) and the cutoffs it may use.
SHARES = [0.01, 0.02, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", SHARES),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", SHARES),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", SHARES),
    "same_word_again": ("n_same_next / greatest(n_words, 1)", SHARES),
    "capitals": ("n_capitals / greatest(word_chars, 1)", SHARES),
    "long_words": ("word_chars / greatest(n_words, 1)", [8.0, 9.0, 10.0, 12.0, 14.0, 17.0, 20.0, 25.0, 30.0, 40.0]),
}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of 8 words that occur at least twice in the text.

    Windows are compared by a 64-bit hash, made from the hashes of their
    halves. Texts without a repeated window, nearly all, are done after one
    pass. For the others the windows are sorted by hash, those with an equal
    neighbour are put back in order, and each adds the words up to the next
    one, 8 at most.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_sorted(s: Column) -> Column:
            def repeated(x: Column, k: Column) -> Column:
                before, after = F.get(s, k - 1)["h"], F.get(s, k + 1)["h"]
                return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

            at = F.sort_array(F.transform(F.filter(s, repeated), lambda x: x["i"]))
            return _let(at, lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, n: total + n,
            ))

        return _let(placed, of_sorted)

    def joined(h: Column, distance: int) -> Column:
        return F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + distance)))

    pairs = joined(words, 1)
    windows = _let(_let(pairs, lambda h: joined(h, 2)), lambda h: joined(h, 4))
    whole = F.slice(windows, F.lit(1), F.size(words) - (WINDOW - 1))
    counted = _let(whole, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_measures(docs: DataFrame, *keys: str) -> DataFrame:
    """Counts of each text, beside the columns ``keys``; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.translate(text, SPACES[1:], " " * (len(SPACES) - 1))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    split = docs.select(*keys, text.alias("t"), F.array_remove(F.split(spaced, " "), "").alias("w"), lines.alias("l"))
    same_next = F.size(F.filter("w", lambda x, i: F.coalesce(F.get("w", i + 1) == x, F.lit(False))))
    n_chars = F.length("t")
    return split.select(
        *keys,
        F.size("w").cast("long").alias("n_words"),
        _without(F.col("t"), SPACES).cast("long").alias("word_chars"),
        (n_chars - _without(F.col("t"), "#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("w")).cast("long").alias("n_repeat_words"),
        F.size("l").cast("long").alias("n_lines"),
        same_next.cast("long").alias("n_same_next"),
        (n_chars - _without(F.col("t"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
    )


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n trials of chance ``p``, exactly; only for k up to n * p, beyond which it is over 0.4."""
    first = n * F.log(F.lit(1 - p))
    odds = float(p / (1 - p))
    start = F.struct(first.alias("term"), F.exp(first).alias("sum"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i * F.lit(odds))
        return F.struct(term.alias("term"), (s["sum"] + F.exp(term)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k > n * p, 1.0).otherwise(F.aggregate(terms, start, add, lambda s: s["sum"]))


def proposed_cutoffs(held: DataFrame) -> DataFrame:
    """(stratum, max_<rule>, nth_<rule>): the most useful cutoff of each rule and its place in the order of use, from 1."""
    def passed(value: str, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: F.expr(value) > c))

    levels = F.array(*[F.struct(F.lit(r).alias("rule"), passed(*of).alias("passed")) for r, of in RULES.items()])
    good = F.col("quality").cast("long")
    counts = held.select("stratum", "quality", F.explode(levels).alias("r")).groupBy("stratum", "r.rule", "r.passed").agg(
        F.sum(1 - 11 * good).alias("gain")
    )
    # A document that passes several cutoffs of a rule is rejected by each of them; a bad one counts 1, a good one -10.
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.desc("passed"))
    gains = counts.withColumn("gain", F.sum("gain").over(stricter)).where("passed > 0 and gain > 0")
    best = gains.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "passed")).alias("best"))
    ranked = best.withColumn("nth", F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("best.gain"), "rule")))
    return ranked.groupBy("stratum").agg(*[
        column
        for name, (_, cuts) in RULES.items()
        for column in (
            F.max(F.when(F.col("rule") == name, F.get(F.array(*map(F.lit, cuts)), F.col("best.passed") - 1))).alias(f"max_{name}"),
            F.max(F.when(F.col("rule") == name, F.col("nth"))).alias(f"nth_{name}"),
        )
    ])


def safe_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float, confidence: float) -> DataFrame:
    """(stratum, max_<rule>): the cutoffs of each stratum with labels, null for rules that stay silent.

    With the given confidence, no stratum has more than ``max_rejected`` of its
    good documents rejected by all its cutoffs together.
    """
    truth = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    held = stored(measured.join(truth, "doc_id"), "quality-labelled")
    proposes = F.xxhash64("doc_id") % 2 == 0
    found = proposed_cutoffs(held.where(proposes)).withColumnRenamed("stratum", "_s")
    tested = held.where(~proposes & (F.col("quality") == 1)).join(found, F.col("stratum").eqNullSafe(F.col("_s")))
    places = [F.when(F.expr(value) > F.col(f"max_{name}"), F.col(f"nth_{name}")) for name, (value, _) in RULES.items()]
    sets = range(1, len(RULES) + 1)
    results = tested.withColumn("broken", F.least(*places)).groupBy("_s").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("broken") <= i).alias(f"k{i}") for i in sets]
    )
    allowed = (1 - confidence) / F.count("*").over(Window.partitionBy())
    passes = F.array(*[binomial_tail(F.col("n"), F.col(f"k{i}"), max_rejected) <= allowed for i in sets])
    fails_at = F.array_position(passes, False)
    used = results.select(F.col("_s").alias("stratum"), F.when(fails_at == 0, len(RULES)).otherwise(fails_at - 1).alias("used"))
    return used.join(found, F.col("stratum").eqNullSafe(F.col("_s"))).select(
        "stratum", *[F.when(F.col(f"nth_{name}") <= F.col("used"), F.col(f"max_{name}")).alias(f"max_{name}") for name in RULES]
    )


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """doc_id, the measures of the text, ``base_failed`` and ``kept`` for every row of ``docs``.

    The base rules fail texts of under 20 words and texts with over 30% of
    their words in repeated windows of 8. Labels (doc_id, quality) that are
    null or name no document are ignored; a document labelled twice counts
    once, as good if any label says so. Null is a stratum of its own. Without
    labels only the base rules decide. Rows with a null or repeated doc_id are
    judged each by its own text. An empty table gives an empty result. Other
    columns of ``docs`` are not read.
    """
    keyed = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(text_measures(keyed, "doc_id", "stratum").withColumn("base_failed", failed), "quality-measures")
    found = safe_cutoffs(measured.where("not base_failed"), labels, max_rejected, confidence)
    limits = stored(found.withColumnRenamed("stratum", "_s"), "quality-cutoffs")
    breaks = [F.coalesce(F.expr(value) > F.col(f"max_{name}"), F.lit(False)) for name, (value, _) in RULES.items()]
    rejected = F.col("base_failed")
    for broken in breaks:
        rejected = rejected | broken
    return measured.join(limits, F.col("stratum").eqNullSafe(F.col("_s")), "left").select(
        *measured.columns, (~rejected).alias("kept")
    )


def kept_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass, all columns kept. Rows that share a doc_id stay only if all of them pass."""
    failed = judge(docs, labels, **options).where("not kept").select("doc_id")
    return docs.join(failed, docs["doc_id"].eqNullSafe(failed["doc_id"]), "left_anti")
