"""Languages of made-up texts, whose languages differ in their syllables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm.languages import LanguageModel, count_ngrams, document_languages

SYLLABLES = {"aa": "ka to mi ru se no", "bb": "sch pf ung tz ler arb", "cc": "éau ois que ré ent çon"}
SCHEMA = "doc_id long, text string, lang string, langs string, found string"


def text(lang, n, seed):
    rng = np.random.default_rng(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(i, text(lang, 60, i), lang, "l", "f") for i in range(30) for lang in SYLLABLES]
    rows += [(90, None, "aa", "l", "f"), (91, text("aa", 5, 1), None, "l", "f")]
    return spark.createDataFrame(rows, SCHEMA)


def test_main_language_of_unseen_texts_and_shares_of_mixed_ones(spark, learned):
    model = LanguageModel.learn(learned)
    assert model.langs == sorted(SYLLABLES)
    rows = [(i, text(lang, 3 + i, 1000 + i), lang, "l", "f") for i in range(60) for lang in SYLLABLES]
    rows += [(100, text("aa", 60, 7) + "\n" + text("cc", 40, 8), "aa+cc", "l", "f"),
             (101, "\n".join(text(lang, 50, 9) for lang in SYLLABLES), "aa+bb+cc", "l", "f")]
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "lang", document_languages(F.col("text"), model).alias("is"))
    for row in docs.collect():
        assert "+".join(sorted(row["is"].langs)) == row.lang
        assert sum(row["is"].shares) == pytest.approx(1)
        if row.doc_id == 100:
            assert row["is"].langs == ["aa", "cc"] and row["is"].shares == pytest.approx([0.6, 0.4], abs=0.02)


def test_texts_do_not_influence_each_other(learned):
    model = LanguageModel.learn(learned)
    texts = [text("aa", 30, 1), None, "", text("bb", 9, 2) + " " + text("cc", 9, 3), "...", "x", text("cc", 2, 4), "y " * 100_000]
    together, alone = model.shares(texts), np.concatenate([model.shares([t]) for t in texts])
    assert np.allclose(together, alone)
    assert not together[1:3].any() and np.allclose(together[3:].sum(axis=1), 1)


def test_odd_texts_and_tables(spark, learned):
    model, none = LanguageModel.learn(learned), LanguageModel.learn(learned.limit(0))
    docs = spark.createDataFrame([(1, None, None, "l", "f"), (2, "", None, "l", "f"), (3, "12 + 7 !", None, "l", "f"),
                                  (4, "ka", None, "l", "f")], SCHEMA)
    found = {row.doc_id: row["is"].langs for row in docs.select("doc_id", document_languages(F.col("text"), model).alias("is")).collect()}
    assert found[1] == found[2] == found[3] == [] and found[4][0] == "aa"
    assert [row["is"].langs for row in docs.select(document_languages(F.col("text"), none).alias("is")).collect()] == [[]] * 4
    assert docs.limit(0).select(document_languages(F.col("text"), model)).count() == 0


def test_each_ngram_of_a_word_counts_once(spark):
    docs = spark.createDataFrame([(1, "abc abc", "aa", "l", "f"), (2, "ABC", "aa", "l", "f"), (3, "7", "bb", "l", "f")], SCHEMA)
    uses = sorted((row.lang, row.uses) for row in count_ngrams(docs).collect())
    assert uses == [("aa", 3), ("aa", 3), ("bb", 1)]
