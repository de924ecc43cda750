"""The bounded sample of labelled documents that classifiers learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Marks the third of the documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    max_chars: int = 25_000) -> pd.DataFrame:
    """Up to ``limit`` labelled texts outside the held-out third: ``text``, ``lang``, ``label``.

    They are the ones with the smallest hashes of doc_id, so every run and any number of
    executors give the same sample, in the same order, however many labels there are. Texts
    over ``max_chars`` are not learned from, so the driver receives at most ``limit`` times
    that; they are scored like all others. Of several texts under one id the first in order
    counts. Rows without an id, a text or a label are left out; without any the sample is empty.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
    chosen = (usable.select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit).dropDuplicates(["doc_id"]))
    texts = documents.select("doc_id", "text", "lang").where(F.length("text") <= max_chars)
    return (texts.join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min(F.struct("text", "lang", "label")).alias("row")).select("doc_id", "row.*")
            .toPandas().sort_values("doc_id").reset_index(drop=True))
