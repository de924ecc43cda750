"""Document quality by supervised subword embeddings.

Words and character n-grams are hashed into buckets, each with a learned
vector. A document is the average of its vectors, and a softmax layer turns it
into the probability of good quality. Both are trained together with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.hashed_text import HashedBytes, batches, word_spans
from tavola.llm.inputs import read_corpus_table
from tavola.llm.labelled_sample import held_out, labelled_sample

N_BUCKETS = 1 << 18
NGRAM_BYTES = (3, 4)
SAMPLE_DOCUMENTS = 4_000

# White space after each text, so that short texts have n-grams too.
_GAP = b"\n" * max(NGRAM_BYTES)


def _features(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, n-grams and immediate word repeats as (buckets, first, last).

    The buckets from ``first[i]`` up to ``last[i]`` are those of text i; no n-gram reaches into the next text.
    """
    hashed, ends = HashedBytes(data), np.append(starts[1:], len(data))
    word_starts, word_ends = word_spans(data > 32)
    words = hashed.buckets(word_starts, word_ends, N_BUCKETS)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    repeats = 1 + np.flatnonzero(words[1:] == words[:-1])
    repeats = repeats[~np.isin(repeats, first)]
    found = [(words, first, last),
             (np.zeros(len(repeats), dtype=np.int64), np.searchsorted(repeats, first), np.searchsorted(repeats, last))]
    for n in NGRAM_BYTES:
        grams = hashed.buckets(slice(0, len(data) - n + 1), slice(n, None), N_BUCKETS, salt=n)
        found.append((grams, starts, ends - n + 1))
    return found


class QualityModel:
    """Vectors and softmax weights; ``fit`` learns them, ``scores`` applies them."""

    def __init__(self, dims: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / dims, 1 / dims, (N_BUCKETS, dims)).astype(np.float32)
        self.weights = np.zeros((2, dims), dtype=np.float32)
        self.bias = np.zeros(2, dtype=np.float32)

    def fit(self, texts: Iterable[str], labels: Iterable[int], epochs: int = 8, rate: float = 0.5,
            seed: int = 2) -> QualityModel:
        """Stochastic gradient descent over single documents, with a falling learning rate."""
        bags = []
        for text in texts:
            (data, starts), = batches([text], _GAP)
            buckets, counts = np.unique(
                np.concatenate([b[i[0]:j[0]] for b, i, j in _features(data, starts)]),
                return_counts=True)
            bags.append((buckets, (counts / counts.sum()).astype(np.float32)))
        labels = np.asarray(list(labels), dtype=np.int64)
        order, rng = np.arange(len(bags)), np.random.default_rng(seed)
        for epoch in range(epochs):
            rng.shuffle(order)
            for step, i in enumerate(order):
                buckets, shares = bags[i]
                average = shares @ self.vectors[buckets]
                error = self._softmax(average @ self.weights.T + self.bias)
                error[labels[i]] -= 1
                speed = rate * (1 - (epoch + step / len(order)) / epochs)
                pull = error @ self.weights
                self.weights -= speed * np.outer(error, average)
                self.bias -= speed * 0.1 * error
                # Scaled by the bag's size: each vector has a tiny share of the average.
                self.vectors[buckets] -= (speed * len(buckets)) * np.outer(shares, pull)
        return self

    @staticmethod
    def _softmax(values: np.ndarray) -> np.ndarray:
        powers = np.exp(values - values.max())
        return powers / powers.sum()

    def scorer(self) -> TextScorer:
        """The same model folded into one number per bucket.

        With two classes, softmax of an average of vectors depends only on the
        average of each vector's pull towards one class.
        """
        return TextScorer(self.vectors @ (self.weights[1] - self.weights[0]), float(self.bias[1] - self.bias[0]))


class TextScorer:
    """Scores texts with a folded model."""

    def __init__(self, pulls: np.ndarray, bias: float):
        self.pulls, self.bias = pulls.astype(np.float32), bias

    def __call__(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of good quality for each text; the gap alone stands for an empty text."""
        found = []
        for data, starts in batches(texts, _GAP):
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for buckets, first, last in _features(data, starts):
                sums = np.concatenate([[0.0], np.cumsum(self.pulls[buckets], dtype=np.float64)])
                total += sums[last] - sums[first]
                count += last - first
            found.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias))))
        return np.concatenate(found) if found else np.zeros(0)


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> TextScorer:
    """Learn from about ``limit`` labelled documents (``labels``: doc_id, quality 0 or 1).

    Without any usable label every text scores 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", limit)
    return QualityModel().fit(sample["text"], sample["label"]).scorer()


def quality_score(text: Column, scorer: TextScorer) -> Column:
    """Probability of good quality, 0 to 1. Null and empty texts get a score too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer(texts))

    return score(text)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scorer = train_quality(documents, read_corpus_table(spark, data_dir, "labels"))
    return (documents.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), scorer).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
