"""Languages of a document, also of one that mixes several.

Each language has a model of how likely it uses each n-gram. A document is taken as a
mixture: every word comes from one of its languages. Expectation-maximisation estimates the
share of each language, first with all of them, then without those of the smallest share.
A language stays if it makes the text more likely by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.hashed_text import HashedBytes, batches, word_spans
from tavola.llm.inputs import read_corpus_table

N_BUCKETS = 1 << 16
NGRAM_BYTES = 3
UNKNOWN = "und"

_GAP = b" " * NGRAM_BYTES
_SMOOTHING = 0.1
_EM_STEPS = 15
# Texts with fewer words than this are taken as if they had so many, which keeps one odd word from adding a language.
_LEAST_WORDS = 8


def held_out() -> Column:
    """Marks the quarter of the documents that no language model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _word_ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams at every byte, and the first and last of each word.

    A word's n-grams begin in it and reach at most one byte beyond its end.
    """
    buckets = HashedBytes(data).buckets(slice(0, len(data) - NGRAM_BYTES + 1), slice(NGRAM_BYTES, None), N_BUCKETS)
    starts, ends = word_spans(data > 32)
    return buckets, starts, np.maximum(ends - NGRAM_BYTES + 2, starts + 1)


def _lower(texts: Iterable[str | None]) -> Iterator[str]:
    return ((text or "").lower() for text in texts)


def count_ngrams(documents: DataFrame) -> DataFrame:
    """How often each language (``lang``) uses each n-gram ``bucket`` in all texts: ``uses``."""
    def counts(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for frame in frames:
            rows = frame.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                total = found.setdefault(lang, np.zeros(N_BUCKETS, dtype=np.int64))
                for data, _ in batches(_lower(texts), _GAP):
                    buckets, first, last = _word_ngrams(data)
                    edges = np.bincount(first, minlength=len(data) + 1) - np.bincount(last, minlength=len(data) + 1)
                    total += np.bincount(buckets[np.cumsum(edges)[:len(buckets)] > 0], minlength=N_BUCKETS)
        for lang, total in found.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                             names=["lang", "bucket", "uses"])

    usable = documents.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return (usable.mapInArrow(counts, "lang string, bucket long, uses long")
            .groupBy("lang", "bucket").agg(F.sum("uses").alias("uses")))


class LanguageModel:
    """Log-likelihoods of n-grams by language (rows of ``table``)."""

    def __init__(self, langs: list[str], uses: np.ndarray):
        self.langs = langs
        smoothed = uses + _SMOOTHING
        self.table = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32) if langs else uses

    @classmethod
    def learn(cls, documents: DataFrame) -> LanguageModel:
        """Learn from all documents with a text and a language; at most one row per language and bucket is collected."""
        counts = count_ngrams(documents).toPandas()
        langs = sorted(counts["lang"].unique())
        uses = np.zeros((len(langs), N_BUCKETS))
        uses[np.searchsorted(langs, counts["lang"]) if langs else [], counts["bucket"]] = counts["uses"]
        return cls(langs, uses)

    def word_likelihoods(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the words, and the log-likelihood of each word (row) in each language."""
        buckets, first, last = _word_ngrams(data)
        found = np.empty((len(first), len(self.langs)))
        for i, row in enumerate(self.table):
            sums = np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])
            found[:, i] = sums[last] - sums[first]
        return first, found

    def shares(self, texts: Iterable[str | None]) -> np.ndarray:
        """The share of each language (column) in each text (row); zeros for texts without words."""
        found = [np.zeros((0, len(self.langs)))]
        for data, starts in batches(_lower(texts), _GAP):
            places, words = self.word_likelihoods(data)
            found.append(mixtures(words, np.searchsorted(places, np.append(starts, len(data)))))
        return np.concatenate(found)


def _shares(words: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and the text's log-likelihood under them.

    ``words`` holds likelihoods, text after text; ``sizes`` the number of words of each text, at least one.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        parts = words * shares[text]
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, first, axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log((words * shares[text]).sum(axis=1)), first)


def mixtures(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text, whose words lie between neighbouring ``bounds``.

    ``words`` holds log-likelihoods. Languages go one by one, those of the smallest share
    first, while the likelihood falls by no more than the penalty for one language.
    """
    sizes = np.diff(bounds)
    result = np.zeros((len(sizes), words.shape[1]))
    left = np.flatnonzero(sizes)
    if not len(left) or not words.shape[1]:
        return result
    # Likelihoods relative to the best language of each word; the floor keeps every language possible.
    words = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -30))
    words, sizes = words[bounds[0]:bounds[-1]], sizes[left]
    penalty = np.log(np.maximum(sizes, _LEAST_WORDS)) + np.log(words.shape[1])
    shares, likelihood = _shares(words, sizes, np.ones((len(left), words.shape[1])))
    # Languages with less than half a word go at once.
    allowed = shares * sizes[:, None] >= np.minimum(0.5, shares.max(axis=1) * sizes)[:, None]
    shares, likelihood = _shares(words, sizes, allowed)
    while True:
        result[left] = shares
        several = allowed.sum(axis=1) > 1
        if not several.any():
            return result
        words, sizes, left, penalty = words[np.repeat(several, sizes)], sizes[several], left[several], penalty[several]
        allowed, shares, likelihood = allowed[several], shares[several], likelihood[several]
        fewer = allowed.copy()
        fewer[np.arange(len(left)), np.where(allowed, shares, 2).argmin(axis=1)] = False
        shares, without = _shares(words, sizes, fewer)
        good = likelihood - without <= penalty
        if not good.any():
            return result
        words, sizes, left, penalty = words[np.repeat(good, sizes)], sizes[good], left[good], penalty[good]
        allowed, shares, likelihood = fewer[good], shares[good], without[good]


def document_languages(text: Column, model: LanguageModel) -> Column:
    """The languages of a text and their shares, largest first (ties: by name).

    A struct of two lists, ``langs`` and ``shares``. Both are empty for a text that is null or
    has no letter, and for all texts if the model knows no language.
    """
    @F.pandas_udf("langs array<string>, shares array<double>")
    def found(texts: pd.Series) -> pd.DataFrame:
        shares = model.shares(texts)
        order = np.argsort(-shares, axis=1, kind="stable")
        counts = (shares > 0).sum(axis=1)
        names = np.array(model.langs, dtype=object)
        return pd.DataFrame({"langs": [names[row[:n]] for row, n in zip(order, counts)],
                             "shares": [share[row[:n]] for share, row, n in zip(shares, order, counts)]})

    return found(F.when(text.rlike("\\p{L}"), text))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document and its share, by models of three quarters of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.learn(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), document_languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce(F.get("found.langs", F.lit(0)), F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(F.get("found.shares", F.lit(0)), F.lit(0.0)).alias("score"),
                        F.col("found.langs").alias("languages"), F.col("found.shares").alias("shares"))
