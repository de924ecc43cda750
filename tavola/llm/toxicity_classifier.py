"""Toxic documents by a small convolutional text classifier.

Words are hashed into buckets with learned vectors. Filters of several widths
slide over the whole text; the strongest answer of each filter anywhere in
the text (max pooling) feeds a logistic output. All parts are trained together
with numpy.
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

N_BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMS = 16
SAMPLE_DOCUMENTS = 8_000
# Log-likelihood ratio from which a word counts as tied to a label, one in 20,000 chance words.
# All other words share one vector, so that the network cannot learn single documents by heart.
MIN_EVIDENCE = 16.5
# The score that each language's own threshold is mapped to.
DECISION_SCORE = 0.7

# Lower case for A-Z; anything but letters, digits and bytes outside ASCII parts words.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 0 for b in range(256)],
                  dtype=np.uint8)


def word_buckets(texts: Iterable[str | None]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yields (word buckets of several texts, where each text starts).

    Before each text and at the end stand enough zeros to keep filters from reaching across.
    """
    pad = max(WIDTHS)
    for data, starts in batches(texts, b"\n"):
        data = _LOWER[data]
        first, last = word_spans(data > 0)
        words = 1 + HashedBytes(data).buckets(first, last, N_BUCKETS)
        before = np.searchsorted(first, starts)
        gaps = np.repeat(np.append(before, len(words)), pad)
        yield np.insert(words, gaps, 0), before + pad * np.arange(len(starts))


class ToxicityModel:
    """The network, language profiles and thresholds."""

    def __init__(self, seed: int = 1):
        self._rng = np.random.default_rng(seed)
        # Row of each bucket among the vectors: 0 between texts, 1 for ordinary words.
        self.rows = np.ones(N_BUCKETS + 1, dtype=np.int32)
        self.rows[0] = 0
        self._start(2)
        self.languages: list[str] = []
        self.profiles = np.zeros((N_BUCKETS + 1, 1), dtype=np.float32)
        self.thresholds = np.full(1, 0.5)

    def _start(self, n_rows: int) -> None:
        self.vectors = self._rng.normal(0, 0.1, (n_rows, DIMS)).astype(np.float32)
        self.vectors[0] = 0
        self.filters = self._rng.normal(0, 0.3, (sum(WIDTHS), DIMS, FILTERS)).astype(np.float32)
        self.filter_bias = np.zeros((len(WIDTHS), FILTERS), dtype=np.float32)
        self.output = self._rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(0)

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        """What each place of each filter makes of a word, side by side."""
        return vectors @ self.filters.transpose(1, 0, 2).reshape(DIMS, -1)

    def _answers(self, projected: np.ndarray) -> list[np.ndarray]:
        """Each filter's answer at each place of the text, by width."""
        found, column = [], 0
        for width, bias in zip(WIDTHS, self.filter_bias):
            places = len(projected) - width + 1
            found.append(sum(projected[k:k + places, column + k * FILTERS:column + (k + 1) * FILTERS]
                             for k in range(width)) + bias)
            column += width * FILTERS
        return found

    def fit(self, texts: Iterable[str], labels: Iterable[int], languages: Iterable[str | None], epochs: int = 6,
            rate: float = 0.1, seed: int = 2) -> ToxicityModel:
        """Train with AdaGrad, one document at a time, then set a threshold per language.

        Four fifths of the documents train the network; the last fifth, which it has not seen,
        sets the thresholds. Without both kinds of labels nothing tells toxic texts from
        others, and no text counts as toxic.
        """
        documents = [words for text in texts for words, _ in word_buckets([text])]
        labels = np.asarray(list(labels), dtype=np.float32)
        self._learn_languages(documents, [language or "" for language in languages])
        telling = _telling_words(documents, labels)
        self.rows[telling] = 2 + np.arange(len(telling))
        self._start(2 + len(telling))
        buckets, documents = documents, [self.rows[words] for words in documents]
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(documents))
        seen, unseen = order[len(order) // 5:], order[:len(order) // 5]
        parts = (self.vectors, self.filters, self.filter_bias, self.output)
        memory = [np.full(part.shape, 1e-4, dtype=np.float32) for part in parts]
        for _ in range(epochs):
            for i in rng.permutation(seen):
                self._step(documents[i], labels[i], rate, memory)
        self._calibrate([buckets[i] for i in unseen], labels[unseen])
        if len(np.unique(labels)) < 2:
            self.output[:], self.bias = 0, np.float32(-10)
        return self

    def _step(self, words: np.ndarray, label: float, rate: float, memory: list[np.ndarray]) -> None:
        """One step of gradient descent; only the words that max pooling picked take part."""
        answers = self._answers(self._projected(self.vectors[words]))
        places = [answer.argmax(0) for answer in answers]
        best = np.array([answer[place, range(FILTERS)] for answer, place in zip(answers, places)])
        pooled = np.maximum(best, 0).ravel()
        error = 1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - label
        pull = (error * self.output * (pooled > 0)).reshape(best.shape)
        # The picked words, by filter tap and filter.
        picked = np.concatenate([words[place + np.arange(width)[:, None]] for width, place in zip(WIDTHS, places)])
        strength = np.repeat(pull, WIDTHS, axis=0)
        filter_slope = self.vectors[picked].transpose(0, 2, 1) * strength[:, None, :]
        rows, back = np.unique(picked, return_inverse=True)
        vector_slope = np.zeros((len(rows), DIMS), dtype=np.float32)
        np.add.at(vector_slope, back.ravel(), (self.filters * strength[:, None, :]).transpose(0, 2, 1).reshape(-1, DIMS))
        updates = ((self.vectors, rows, vector_slope), (self.filters, slice(None), filter_slope),
                   (self.filter_bias, slice(None), pull), (self.output, slice(None), error * pooled))
        for (part, where, slope), past in zip(updates, memory):
            past[where] += slope ** 2
            part[where] -= rate * slope / np.sqrt(past[where])
        self.bias -= np.float32(0.1 * rate * error)
        self.vectors[0] = 0

    def _learn_languages(self, documents: list[np.ndarray], languages: list[str]) -> None:
        """Log-frequency of each word in each language, to tell a text's language by its words."""
        self.languages = sorted(set(languages)) or [""]
        counts = np.full((N_BUCKETS + 1, len(self.languages)), 0.1)
        for words, language in zip(documents, languages):
            np.add.at(counts[:, self.languages.index(language)], words, 1)
        self.profiles = np.log(counts / counts.sum(0)).astype(np.float32)
        self.profiles[0] = 0

    def _calibrate(self, documents: list[np.ndarray], labels: np.ndarray) -> None:
        """For each language, the threshold with the fewest errors; languages with few toxic cases share one."""
        table = self._projected(self.vectors)
        raw = np.array([self._raw(table, words, np.zeros(1, dtype=np.int64)) for words in documents]).reshape(-1, 2)
        overall = _best_threshold(raw[:, 0], labels, 0.5)
        self.thresholds = np.array([
            _best_threshold(raw[own, 0], labels[own], overall) if labels[own].sum() >= 20 else overall
            for own in (raw[:, 1] == k for k in range(len(self.languages)))])

    def _raw(self, table: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Uncalibrated probability and language number of each text."""
        pooled = [np.maximum(np.maximum.reduceat(answer, starts), 0) for answer in self._answers(table[self.rows[words]])]
        values = np.hstack(pooled) @ self.output + self.bias
        language = np.add.reduceat(self.profiles[words], starts).argmax(1)
        return np.column_stack([1 / (1 + np.exp(-values.astype(np.float64))), language])

    def __call__(self, texts: Iterable[str | None]) -> np.ndarray:
        """Toxicity, 0 to 1; at ``DECISION_SCORE`` lies the threshold of the text's own language."""
        found = [np.zeros(0)]
        table = self._projected(self.vectors)
        for words, starts in word_buckets(texts):
            raw, language = self._raw(table, words, starts).T
            threshold = self.thresholds[language.astype(int)]
            below = DECISION_SCORE * raw / threshold
            above = 1 - (1 - DECISION_SCORE) * (1 - raw) / (1 - threshold)
            found.append(np.where(raw < threshold, below, above))
        return np.concatenate(found)


def _telling_words(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words whose documents differ in label from the rest by more than chance (Dunning's test)."""
    found = np.zeros((2, N_BUCKETS + 1))
    for words, label in zip(documents, labels):
        found[int(label), np.unique(words)] += 1
    total = found.sum(0)
    expected = np.outer([1 - labels.mean(), labels.mean()], total) if len(labels) else found
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * np.nansum(found * np.log(found / expected), axis=0)
    evidence[0] = 0
    return np.flatnonzero(evidence >= MIN_EVIDENCE)


def _best_threshold(raw: np.ndarray, labels: np.ndarray, default: float) -> float:
    """The middle of the widest gap among the thresholds with the fewest errors."""
    if not 0 < labels.sum() < len(labels):
        return default
    values = np.unique(np.concatenate([[0.02, 0.98], np.clip(raw, 0.02, 0.98)]))
    middles, gaps = (values[1:] + values[:-1]) / 2, np.diff(values)
    errors = np.array([((raw >= middle) != (labels == 1)).sum() for middle in middles])
    best = np.flatnonzero(errors == errors.min())
    return float(middles[best[gaps[best].argmax()]])


def train_toxicity(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``limit`` labelled documents (``labels``: doc_id, toxic 0 or 1).

    ``lang`` only groups the sample while it is learned from; when texts are scored,
    their language is told by their words. Without labels of both kinds no text is toxic.
    """
    sample = labelled_sample(documents, labels, "toxic", limit)
    return ToxicityModel().fit(sample["text"], sample["label"], sample["lang"])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of whole texts, 0 to 1; 0.7 and more is toxic. Null and empty texts get a score too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model(texts))

    return score(text)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a classifier trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(documents, read_corpus_table(spark, data_dir, "labels"))
    return (documents.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION_SCORE).cast("int")))
