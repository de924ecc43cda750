"""Which labelled documents classifiers learn from. Texts and labels are made up."""

import zlib

import pytest

from tavola.llm.labelled_sample import held_out, labelled_sample
from tavola.llm.quality_classifier import train_quality
from tavola.llm.toxicity_classifier import DECISION_SCORE, train_toxicity

DOCUMENTS, LABELS = "doc_id long, text string, lang string, label string", "doc_id long, toxic int, quality int"


@pytest.fixture
def corpus(spark):
    docs = [(i, f"text {i} " + "long " * (9000 if i == 5 else 3), "en", "x") for i in range(300)] + [(7, "another 7", "en", "x"), (None, "no id", "en", "x"), (8, None, "en", "x")]
    labels = [(i, i % 2, i % 2) for i in range(290)] + [(None, 1, 1), (291, None, 5)]
    return spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(labels, LABELS)


def test_the_held_out_third_is_never_learned_from(corpus):
    docs, labels = corpus
    sample = labelled_sample(docs, labels, "toxic", 1000)
    held = {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert set(sample["doc_id"]) == set(range(290)) - held - {5}
    assert {row.doc_id for row in docs.where(held_out()).collect()} == held
    assert (sample["label"] == sample["doc_id"] % 2).all() and list(sample["doc_id"]) == sorted(set(sample["doc_id"]))


def test_the_sample_has_its_size_and_does_not_depend_on_partitions(corpus):
    docs, labels = corpus
    sample = labelled_sample(docs, labels, "toxic", 50)
    again = labelled_sample(docs.repartition(7), labels.repartition(5), "toxic", 50)
    assert 48 <= len(sample) <= 50 and sample.equals(again)


def test_without_labels_of_both_kinds_nothing_is_toxic(corpus):
    docs, labels = corpus
    texts = ["text 1", "", None, "text 2 long long"]
    for none in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        assert (train_toxicity(docs, none)(texts) < DECISION_SCORE / 2).all()
    assert list(train_quality(docs, labels.limit(0))(texts)) == [0.5] * 4
