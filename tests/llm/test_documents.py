"""Corpus operators on small made-up documents, odd rows included."""

import random
from collections import Counter

import numpy as np
import pytest

from tavola.llm.boilerplate_lines import remove_boilerplate_lines
from tavola.operators.components import connected_components
from tavola.llm.decontamination import leaked_passages, without_leaks
from tavola.llm.html_text import visible_text
from tavola.llm.line_rules import clean_text
from tavola.llm.near_duplicates import (CROWD, linked_fingerprints, near_duplicate_groups, text_fingerprint,
                                        without_near_duplicates)
from tavola.llm.quality_classifier import QualityModel
from tavola.llm.toxicity_classifier import ToxicityModel

SCHEMA = "doc_id long, text string, source string, words string, fp string, line string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, "w", "f", "l") for i, text, source in rows], SCHEMA)


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def roots(values, linked):
    """Brute-force components: smallest value reachable."""
    found = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and found[a] != found[b]:
                    found[a] = found[b] = min(found[a], found[b])
                    changed = True
    return found


def test_components_of_chains_hubs_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    frame = spark.createDataFrame(edges, "a long, b long")
    found = {row.node: row.component for row in connected_components(frame).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert connected_components(frame.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [CROWD, 2])
def test_links_join_the_same_fingerprints_as_comparing_all(spark, monkeypatch, crowd):
    monkeypatch.setattr("tavola.llm.near_duplicates.CROWD", crowd)
    rng = np.random.default_rng(3)
    values = {int(x) for x in rng.integers(-2 ** 62, 2 ** 62, 12)}
    for value in list(values):
        for flips in range(1, 8):
            value ^= sum(1 << int(bit) for bit in rng.choice(62, flips % 5 + 1, replace=False))
            values.add(value)
    prints = spark.createDataFrame([(value,) for value in values], "fp long")
    found = {row.node: row.component for row in connected_components(linked_fingerprints(prints, len(values), 4)).collect()}
    expected = roots(sorted(values), lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4)
    assert {value: found.get(value, value) for value in values} == expected


def test_near_duplicates_with_nulls_and_repeats(spark):
    text = words(1, 300)
    docs = documents(spark, [(5, text, "a"), (3, text.upper(), "b"), (9, words(2, 300), "a"), (7, None, "a"), (8, "", "b"),
                             (9, words(2, 300), "a"), (None, words(4, 50), "a")])
    rows = near_duplicate_groups(docs).collect()
    assert {(row.doc_id, row.component_id) for row in rows} == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, None)}
    assert len(rows) == 7
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0) for row in kept.collect()) == [0, 3, 7, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert text_fingerprint("only three words", 4) == text_fingerprint(" ONLY three\twords\n", 4) != 0


def test_near_duplicates_keep_every_text_whose_id_is_missing_or_repeated(spark):
    texts = [words(seed, 60) for seed in range(10, 14)]
    docs = documents(spark, [(None, texts[0], "a"), (None, texts[1], "a"), (4, texts[2], "a"), (4, texts[3], "a"),
                             (4, texts[3], "a"), (None, texts[3], "a")])
    kept = without_near_duplicates(docs).collect()
    assert sorted((row.doc_id or 0, row.text) for row in kept) == sorted(zip([0, 0, 4, 4], texts))


def test_boilerplate_goes_but_for_its_first_place(spark):
    notice, local = "This notice stands on every site.", "This line stands on few sites only."
    rows = [(i, f"{words(i, 9)}\n{notice}\n{local if i < 4 else 'short'}", f"s{i}") for i in range(12)]
    docs = documents(spark, [*rows, (20, None, None), (21, "", "s1"), (22, notice.upper(), None)])
    result = {row.doc_id: row.text for row in remove_boilerplate_lines(docs).collect()}
    assert [i for i, text in result.items() if text and notice.lower() in text.lower()] == [0]
    assert all(local in result[i] for i in range(4)) and all("short" in result[i] for i in range(4, 12))
    assert (result[20], result[21], result[22]) == (None, "", "")
    assert remove_boilerplate_lines(docs).columns == docs.columns
    assert remove_boilerplate_lines(docs.limit(0)).count() == 0


def test_short_boilerplate_goes_and_layout_stays(spark):
    docs = documents(spark, [(i, f"{words(i, 9)}\n\n---\nMenu\n{'7' if i < 9 else 'x'}", f"s{i}") for i in range(10)])
    result = {row.doc_id: row.text for row in remove_boilerplate_lines(docs).collect()}
    assert result == {i: f"{words(i, 9)}\n\n---\n{'' if i else 'Menu' + chr(10)}{'7' if i < 9 else 'x'}" for i in range(10)}


def test_benchmark_passages_are_found_whole_and_slightly_changed(spark):
    item, short = words(50, 60), "just three words"
    changed = item.split()
    changed[58] = "other"
    docs = documents(spark, [
        (1, f"{words(1, 40)} {item.upper()}! {words(2, 40)}", "a"), (2, words(3, 30) + " " + " ".join(changed), "a"),
        (3, " ".join(item.split()[:30]) + " " + words(4, 60), "a"), (4, None, "a"), (5, "", "a"), (6, "Just three words.", "a"),
        (7, "here are just three words more", "a"), (1, f"{words(1, 40)} {item.upper()}! {words(2, 40)}", "a")])
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): (row.start, round(row.similarity, 2)) for row in leaked_passages(docs, bench).collect()}
    assert found == {(1, 1): (40, 1.0), (2, 1): (30, round(54 / 58, 2)), (6, 2): (0, 1.0)}
    assert sorted(row.doc_id for row in without_leaks(docs, bench).collect()) == [3, 4, 5, 7]
    assert leaked_passages(docs, bench.limit(0)).count() == leaked_passages(docs.limit(0), bench).count() == 0


def test_benchmark_passages_are_found_without_their_last_words(spark):
    text = words(3746, 44).split()
    docs = documents(spark, [(1, " ".join(text[:36] + text[40:]), "a"), (2, " ".join(text[:35] + text[39:]), "a")])
    bench = spark.createDataFrame([(1, " ".join(text[:40]))], "item_id long, text string")
    assert [(row.doc_id, row.similarity) for row in leaked_passages(docs, bench).collect()] == [(1, 0.8)]


def test_texts_are_not_shuffled_to_drop_a_few_leaks(spark, capsys):
    item = words(1, 30)
    docs = documents(spark, [(1, words(2, 60), "a"), (2, f"{words(3, 20)} {item} {words(4, 20)}", "a"), (2, words(5, 60), "a"),
                             (None, item, "a")])
    kept = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    kept.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == [(1, words(2, 60)), (2, words(5, 60))]


def test_words_of_a_passage_are_not_repeated_for_each_of_their_shingles(spark, capsys):
    item = words(1, 30)
    leaks = leaked_passages(documents(spark, [(1, f"{words(2, 20)} {item}", "a")]),
                            spark.createDataFrame([(1, item)], "item_id long, text string"))
    leaks.explain()
    by_shingle = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate(keys=" in line and "shingle#" in line]
    assert by_shingle and not any("words#" in line for line in by_shingle)
    assert [(row.doc_id, row.start, row.n_words, row.similarity) for row in leaks.collect()] == [(1, 20, 30, 1)]


def closest_windows(document, item, shingle=5):
    """The similarity of the closest item-sized window, by trying all, and where it starts."""
    def counts(words):
        return Counter(tuple(words[i:i + shingle]) for i in range(max(len(words) - shingle, 0) + 1))
    wanted, best = counts(item), (0, 0)
    for start in range(len(document)):
        found = counts(document[start:start + len(item)])
        best = max(best, ((found & wanted).total() / (found | wanted).total(), -start))
    return best[0], -best[1]


def test_benchmark_passages_equal_those_of_all_windows(spark):
    """Changed copies of items, some of which share a long phrase, stand twice or have no id."""
    rng = random.Random(4)
    phrase = words(70, 9).split()
    items = [[*words(100 + i, 20).split(), *(phrase if i % 2 else []), *words(200 + i, 25).split()] for i in range(12)]
    docs = []
    for i in range(60):
        copy = list(items[i % 12])
        for _ in range(i % 3):
            place = rng.randrange(len(copy))
            copy[place:place + rng.randrange(3)] = words(rng.randrange(9999), rng.randrange(3)).split()
        docs.append([*words(300 + i, rng.randrange(20)).split(), *copy, *words(400 + i, rng.randrange(20)).split()])
    bench = [(None if i < 2 else i // 2, " ".join(item)) for i, item in enumerate(items)] * 2
    found = leaked_passages(documents(spark, [(i, " ".join(doc), "a") for i, doc in enumerate(docs)]),
                            spark.createDataFrame(bench, "item_id long, text string")).collect()
    expected = []
    for i, doc in enumerate(docs):
        for item_id, text in bench[:12]:
            similarity, start = closest_windows(doc, text.split())
            if similarity >= 0.8:
                expected.append((i, item_id or -1, round(similarity, 6)))
    assert len(expected) > 30
    assert sorted((row.doc_id, row.item_id or -1, round(row.similarity, 6)) for row in found) == sorted(expected)


def test_line_rules():
    good = "\n".join(f"{words(i, 12)}." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact"
    result = clean_text(f"{good}\n{menu}")
    assert result.kept and result.cleaned == good and result.lost_chars == len(menu)
    assert not clean_text("\n".join([good, *[f"{menu} | {i}" for i in range(40)]])).kept
    counts = clean_text("a b c a b c\n\nx #1\nx #1")
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (10, 12, 2, 1, 6)
    assert clean_text(None)[:7] == clean_text(" \n")[:7] == (0, 0, 0, 0, 0, True, False)


@pytest.mark.parametrize("sentence", [
    "यह एक साधारण वाक्य है जो आज यहाँ लिखा गया है।", "هذه جملة عادية كتبت هنا اليوم في هذا المكان، أليس كذلك؟",
    "یہ ایک عام جملہ ہے جو آج یہاں لکھا گیا ہے۔", "วันนี้ อากาศ ดี มาก เรา จึง ออก ไป เดิน เล่น กัน"])
def test_sentences_of_other_scripts_stay(sentence):
    assert clean_text(sentence).lost_chars == 0
    assert clean_text("a line of eight words and no end here").lost_chars > 0


@pytest.mark.parametrize("page, text", [
    ("<p>x<pre>\na    b\n\n  c  \n</pre>y", "x\n\na    b\n\n  c\n\ny"),
    ("<pre><span>def</span> f():\n    <b>return</b>  1</pre>", "def f():\n    return  1"),
    ("<table><tr><td rowspan=2>Soup<td>small<td>3<tr><td>large<td>5<tr><td>Tea<td>-<td>2</table>",
     "Soup  small  3\n      large  5\nTea   -      2"),
    ("<style>.ad, #top { display: none } @media print { p { display:none } }</style><p class='x ad'>no<p id=top>no<p>yes", "yes"),
    ("<style>p.a{display:none}</style><p class=a>no<div class=a>yes</div>", "yes")])
def test_preformatted_text_row_spans_and_style_sheets(page, text):
    assert visible_text(page) == text


def test_page_layout():
    page = ("<title>no</title><p>One<p>Two<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Qty<tr><td>Apple<td>3"
            "</table><div hidden>no<p>no</div><p style='visibility:hidden'>no<b style='visibility:visible'>yes</b>")
    assert visible_text(page) == "One\n\nTwo\n\n- a\n- b\n  1. c\n\nName   Qty\nApple  3\n\nyes"
    assert (visible_text(None), visible_text(""), visible_text("<div>" * 3000 + "x")) == (None, "", "x")


@pytest.mark.parametrize("page, text", [
    ("<head><title>x</title><p>text", "text"), ("<html><head>\n<title>x</title>\n plain <b>text</b>", "plain text"),
    ("<head><basefont size=3><script>no</script><noscript><p>no</noscript><meta name=a><img src=a>text", "text"),
    ("<head><title>x</title>\n<style>no</style>\n</head>\n<body>text", "text"), ("<head><head><title>x</title>&amp;", "&")])
def test_a_head_ends_where_the_page_begins(page, text):
    assert visible_text(page) == text


def test_classifiers_learn_made_up_labels_and_score_odd_texts():
    texts = [words(i, 80) + (" vile" if i % 4 == 0 else "") + (" $$$" * 20 if i % 3 == 0 else "") for i in range(400)]
    toxic, good = [int(i % 4 == 0) for i in range(400)], [int(i % 3 != 0) for i in range(400)]
    quality = QualityModel().fit(texts[:300], good[:300]).scorer()
    assert np.mean((quality(texts[300:]) >= 0.5) == np.array(good[300:])) > 0.95
    toxicity = ToxicityModel().fit(texts[:300], toxic[:300], ["en", None] * 150)
    assert np.mean((toxicity(texts[300:]) >= 0.7) == np.array(toxic[300:])) > 0.95
    odd = [None, "", "x", "y " * 100_000]
    for score in (quality, toxicity, QualityModel().fit([], []).scorer(), ToxicityModel().fit([], [], [])):
        alone = [float(score([text])[0]) for text in odd]
        assert np.allclose(score(odd), alone, atol=1e-4) and 0 <= min(alone) and max(alone) <= 1
