"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. The vector of a vocabulary word
also gathers those of the words beside it in the training texts, so words used
alike point alike. Words outside the vocabulary stand for their last three
characters. A text is pooled into the mean and spread of its vectors and the
mean product of neighbours, which shows words that repeat. A two-layer network
scores the pooled values, and a temperature fitted on texts it has not learned
from makes the scores probabilities.

The fit uses at most ``MAX_TRAINING_ROWS`` labelled documents, chosen by hash.
Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.text import WORD
from logweave.session import stored

MAX_TRAINING_ROWS = 6000
VOCABULARY = 8000
DIMENSIONS = 48
HIDDEN = 32
ENDING = "\x00"
BLANKS = dict.fromkeys(range(9, 14), " ")


def random_vector(word: str) -> np.ndarray:
    """A sparse vector of a few ones and minus ones, set by the word alone."""
    rng = np.random.default_rng(xxhash.xxh64_intdigest(word.encode()))
    vector = np.zeros(DIMENSIONS, np.float32)
    vector[rng.choice(DIMENSIONS, 6, replace=False)] = rng.choice([-1.0, 1.0], 6)
    return vector


@dataclass
class WordVectors:
    """Vectors of the vocabulary; row 0 stands for words whose ending is unknown too."""

    rows: dict[str, int]
    vectors: np.ndarray

    def indices(self, text: str | None) -> np.ndarray:
        row = self.rows.get
        words = (text or "").translate(BLANKS).split(" ")
        return np.array([row(w) or row(ENDING + w[-3:], 0) for w in words if w], np.int64)

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean, spread and neighbour product of the word vectors, and the logarithm of the word count."""
        at = self.indices(text)
        out = np.zeros(3 * DIMENSIONS + 1, np.float32)
        if len(at):
            v = self.vectors[at]
            out[:DIMENSIONS] = v.mean(axis=0)
            out[DIMENSIONS : 2 * DIMENSIONS] = v.std(axis=0)
            out[2 * DIMENSIONS : -1] = np.einsum("ij,ij->j", v[1:], v[:-1]) / len(at)
            out[-1] = np.log1p(len(at))
        return out


def learn_vectors(texts: DataFrame) -> WordVectors:
    """Vectors for the most frequent words and word endings of a table of training texts."""
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("w"))
    ends = F.concat(F.lit(ENDING), F.right("w", F.lit(3)))
    counted = words.select(F.explode(F.array("w", ends)).alias("w")).groupBy("w").count()
    top = counted.orderBy(F.desc("count"), "w").limit(VOCABULARY).collect()
    rows = {r["w"]: i + 1 for i, r in enumerate(top)}
    own = np.stack([np.zeros(DIMENSIONS, np.float32), *map(random_vector, rows)])
    base = WordVectors(rows, own)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(own)
        for batch in batches:
            for text in batch["text"]:
                at = base.indices(text)
                np.add.at(total, at[1:], own[at[:-1]])
                np.add.at(total, at[:-1], own[at[1:]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    gathered = np.zeros_like(own)
    for row in texts.select("text").coalesce(8).mapInPandas(contexts, "sums binary").toLocalIterator():
        gathered += np.frombuffer(row["sums"], np.float32).reshape(own.shape)
    length = np.linalg.norm(gathered, axis=1, keepdims=True)
    vectors = own / np.sqrt(6) + gathered / np.maximum(length, 1e-9)
    return WordVectors(rows, vectors.astype(np.float32))


@dataclass
class Network:
    """A two-layer network over standardised inputs, with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 5) -> Network:
    """Fit the network by Adam on four fifths of the rows, and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    aside = order[: len(x) // 5]
    learn = order[len(x) // 5 :]
    mean, scale = x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-3
    width = x.shape[1]
    layers = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, 1)), np.zeros(1)]
    network = Network(mean, scale, layers)
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        rng.shuffle(learn)
        for at in range(0, len(learn), 64):
            some = learn[at : at + 64]
            z, w2 = (x[some] - mean) / scale, layers[2]
            hidden = np.maximum(z @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + layers[3], -500, 500))) - y[some, None]) / len(some)
            back = error @ w2.T * (hidden > 0)
            step += 1
            for i, g in enumerate([z.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(0)]):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] -= 0.002 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        logits, truth = network.logits(x[aside]), y[aside]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        network.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    return network


def score_quality(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; a higher score means label 1 is likelier.

    Learns from the rows of ``labels`` (doc_id, quality) where ``training``
    holds; labels other than 0 and 1 are ignored. Only texts enter a score. A
    null or empty text is scored like a text without words. If the training
    rows hold fewer than two classes, every score is the share of label 1
    among them, or 0.5 without any.
    """
    known = labels.where(training & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS), "quality-labels")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(texts.join(chosen, "doc_id"), "quality-sample")
    shares = {r["quality"]: r["count"] for r in sample.groupBy("quality").count().collect()}
    if len(shares) < 2:
        score = F.lit(float(next(iter(shares), 0.5)))
        return docs.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
    vectors = learn_vectors(sample)

    @F.pandas_udf("array<float>")
    def pool(texts: pd.Series) -> pd.Series:
        return texts.map(vectors.pooled)

    rows = sample.orderBy("doc_id").select("quality", pool("text").alias("x")).collect()
    network = train(np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows], float))

    @F.pandas_udf("double")
    def score_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(np.stack([vectors.pooled(t) for t in texts]))) if len(texts) else pd.Series(dtype=float)

    return docs.select("doc_id", score_texts("text").alias("score")).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
