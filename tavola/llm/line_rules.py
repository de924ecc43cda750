"""Quality rules that clean texts line by line before documents are judged."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.inputs import read_corpus_table

# A document that loses a larger share of its characters than this is rejected.
MAX_LOST = 0.3

_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
# Sentence marks: Latin, Greek and Cyrillic; Arabic and Urdu; Devanagari; Armenian; Ethiopic; Khmer; Burmese; Chinese and Japanese.
_SENTENCE_END = re.compile(r"[.!?…:;؟؛۔।॥։።፧។။！？][\"'”’»)\]]*(?:\s|$)|[。！？]")
# Thai, Lao and Tibetan set no marks at the end of a sentence, or only few.
_UNMARKED_SCRIPT = re.compile("[\u0e00-\u0fff]")
_SEPARATORS = re.compile(r"\s[|>»›•·/]\s")
# Phrases of notices that no article is about.
_BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|privacy policy"
    r"|sign up for our newsletter|terms of (?:use|service)|use of cookies|uses cookies"
    r"|alle rechte vorbehalten|datenschutzerklärung|tous droits réservés|politique de confidentialité"
    r"|todos los derechos reservados|política de privacidad)\b", re.IGNORECASE)


class Cleaned(NamedTuple):
    """Counts over the whole text, what the line rules left, and the verdicts."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    lost_chars: int
    cleaned: str


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, lost_chars long, cleaned string")


def line_fails(line: str) -> bool:
    """True for navigation, boilerplate, shouting, symbol litter and long lines in which no sentence ends."""
    words = line.split()
    if len(words) >= 8 and not _SENTENCE_END.search(line) and not _UNMARKED_SCRIPT.search(line):
        return True
    if len(_SEPARATORS.findall(line)) >= max(2, len(words) // 10):
        return True
    if sum(map(line.count, _SYMBOLS)) > len(words) // 5 + 1:
        return True
    if len(words) >= 5 and line.isupper():
        return True
    return bool(_BOILERPLATE.search(line))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def clean_text(text: str | None, max_lost: float = MAX_LOST) -> Cleaned:
    """Count, drop the lines that fail a rule, and judge the document by what it lost.

    Null and blank texts have no words and fail. Words are runs of anything but ASCII white space.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(_SPACE)]
    repeated = _repeated_words(words)
    word_chars = len(text) - sum(map(text.count, _SPACE))
    failed = {line for line in set(filled) if line_fails(line)}
    lost = sum(len(line) for line in filled if line in failed)
    base_failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return Cleaned(
        n_words=len(words), word_chars=word_chars, n_symbols=sum(map(text.count, _SYMBOLS)),
        n_dup_lines=len(filled) - len(set(filled)), n_repeat_words=repeated, base_failed=base_failed,
        kept=not base_failed and lost <= max_lost * sum(map(len, filled)), lost_chars=lost,
        cleaned="\n".join(line for line in lines if line not in failed) if failed else text)


def cleaned_text(text: Column, max_lost: float = MAX_LOST) -> Column:
    """``clean_text`` of a column, as a struct."""
    @F.pandas_udf(RESULT)
    def clean(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clean_text(text, max_lost) for text in texts], columns=Cleaned._fields)

    return clean(text)


def line_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", cleaned_text(F.col("text")).alias("found")).select(
        "doc_id", *(f"found.{name}" for name in Cleaned._fields if name != "cleaned"))
