"""Quality rules that clean line by line first and judge what is left of the text.

Each line is checked on its own: for punctuation that prose does not have, for menus and
other navigation, and for boilerplate such as licence and cookie notices or lines seen
before in the text. Lines that fail are removed. A document is then rejected if it lost
too much of its text that way, or if it is too short or repeats itself too much.

Defined results: a null or empty text has no words, no lines and is rejected as too
short; repeated rows are judged alike; rows without an id are judged like any other.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
#: Share of a text's words that may stand in repeated windows of three words.
MAX_REPEATED = 0.5
#: Share of a text's words that may stand in lines that fail.
MAX_LOST = 0.4
#: Marks a word that a line may hold: symbols that prose rarely has, and doubled end marks.
MAX_MARKS = 0.3
#: Words a separator, at most, for a line to be a menu, and separators it needs.
MENU_WORDS, MENU_SIGNS = 6, 3
#: A shorter line without an end mark is a label or button.
LABEL_WORDS = 3

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = re.compile(r"[#*$%&|<>{}\\^~=]|[!?]{2,}")
SEPARATORS = re.compile(r"\s(?:[|>/·•»›]|::|--)(?=\s|$)")
END_MARKS = tuple(".!?:;,…\"'”’»)]。！？")
BOILERPLATE = re.compile(
    r"all rights reserved|copyright (?:\(c\)|©|\d{4})|licen[sc]ed under|terms (?:of (?:use|service)|and conditions)"
    r"|privacy policy|cookie (?:policy|settings)|(?:uses?|accept(?: all)?) cookies|enable javascript|subscribe to our"
    r"|sign up for|click here|skip to (?:main )?content|back to top|share (?:this|on)|powered by",
    re.IGNORECASE,
)


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with words looks like something other than prose."""
    if len(MARKS.findall(line)) > MAX_MARKS * n_words:
        return True
    separators = len(SEPARATORS.findall(line))
    if separators >= MENU_SIGNS and n_words <= MENU_WORDS * separators:
        return True
    if n_words <= LABEL_WORDS and not line.rstrip(SPACES).endswith(END_MARKS):
        return True
    return BOILERPLATE.search(line) is not None and n_words < 40


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in windows of three words found twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # keeps the windows' numbers within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def clean_lines(text: str) -> tuple[list[str], int, int]:
    """Lines that stay, words in the lines that go, and how many lines repeat an earlier one."""
    kept, lost, repeats, seen = [], 0, 0, set()
    for line in text.split("\n"):
        n_words = len(line.encode("utf-8", "surrogatepass").split())
        if n_words and line in seen:
            repeats += 1
            lost += n_words
        elif n_words and line_fails(line, n_words):
            lost += n_words
        else:
            kept.append(line)
        if n_words:
            seen.add(line)
    return kept, lost, repeats


def judge(text: str | None) -> tuple[int, int, int, int, int, bool, bool]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n, repeated = len(words), repeated_words(words)
    _, lost, repeats = clean_lines(text)
    failed = n < MIN_WORDS or repeated > MAX_REPEATED * n
    word_chars = len(text) - sum(map(text.count, SPACES))
    return n, word_chars, sum(map(text.count, SYMBOLS)), repeats, repeated, failed, not failed and lost <= MAX_LOST * n


def judged(text: Column) -> Column:
    """What the rules measure in a text, and whether the document is kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flags = ["base_failed", "kept"]

    @F.pandas_udf(", ".join([f"{c} long" for c in counts] + [f"{c} boolean" for c in flags]))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=counts + flags)

    return measure(text)


def clean(docs: DataFrame) -> DataFrame:
    """Documents that are kept, with the failing lines removed from ``text``; all columns as they were."""

    @F.pandas_udf("string")
    def kept_lines(texts: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(clean_lines(t)[0]) if judge(t)[-1] else None for t in texts], dtype=object)

    return docs.withColumn("text", kept_lines(F.col("text"))).where(F.col("text").isNotNull())
