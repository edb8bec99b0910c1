"""Ranked search, hard negatives and line cleaning against plain versions, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import hard_negatives, line_cleaning, queries, ranked_search

WORDS = "river Stone lantern market winter copper garden signal harbour velvet 42 été 東京 x_y".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", ",", "."]) for _ in range(words))


TEXTS = [None, "", " .,\n", "river", "STONE", prose(1, 4000)] + [prose(k % 150, 5 + k % 60) for k in range(300)]
ASKED = [(1, "river stone 42"), (1, "river stone 42"), (2, "Été 東京, harbour harbour"), (3, None), (4, "unheard of"), (5, prose(3, 80)), (None, "velvet"), (6, "x y")]


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, k):
    """Scores by the formula, with every document scored for every item."""
    terms = [plain_terms(t) for t in texts]
    n, length = sum(map(bool, terms)), sum(map(len, terms))
    held = Counter(t for doc in terms for t in set(doc))
    found = []
    for item, text in set(items):
        asked = {t for t in plain_terms(text) if held[t]}
        scores = []
        for doc_id, doc in enumerate(terms):
            spread, counts = 10 + 90 * len(doc) * n // max(length, 1), Counter(doc)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * spread))
                for t in asked if counts[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("cells, block_terms", [(8_000_000, 16_384), (700, 4)])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells, block_terms):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(TEXTS)], "doc_id long, text string, score int, item int")
    got = ranked_search.search(docs, spark.createDataFrame(ASKED, "item_id long, text string"), 7, block_terms)
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(TEXTS, ASKED, 7)


def test_search_of_empty_tables_and_of_documents_without_ids(spark):
    docs = spark.createDataFrame([(None, "river stone"), (7, "river stone"), (None, "river"), (8, "moor")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    got = [(r["rank"], r["doc_id"]) for r in ranked_search.search(docs, items).orderBy("rank").collect()]
    assert got == [(1, None), (2, 7), (3, None)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def vectors(n: int, dims: int):
    r = np.random.default_rng(5)
    x = r.integers(-3, 4, (n, dims)) / 8  # small steps make ties
    rows = [(k, x[k].tolist(), int(r.integers(3)), "extra") for k in range(n)]
    odd = [(500, None, 1, ""), (600, [], 1, ""), (700, [0.5, None], 1, ""), (None, [0.5] * dims, 1, ""), (800, [float("nan")] * dims, 1, ""), (900, [0.5] * dims, None, ""), (5, [1.0, -1.0], 1, "")]
    return rows, rows + odd + rows[:3]


def plain_negatives(rows, scale):
    found = []
    whole = {k: ([math.floor(scale * c) for c in x], label) for k, x, label, _ in rows}
    for a, (x, label) in whole.items():
        if a % 10:
            continue
        near = sorted((-sum(map(int.__mul__, x, y)), k, other) for k, (y, other) in whole.items() if k != a)
        for p, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and -80 * p <= -100 * n[0] <= -100 * p][:5]
            found += [(a, positive, rank, k, -p, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("dims, scale", [(8, 256), (13, 256), (3, 1 << 24)])
def test_negatives_equal_all_inner_products(spark, monkeypatch, dims, scale):
    for name, size in (("ANCHOR_BLOCK", 4), ("ROW_BLOCK", 30), ("STEP", 11)):
        monkeypatch.setattr(hard_negatives, name, size)
    clean, rows = vectors(120, dims)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string")
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, scale=scale)
    assert sorted(map(tuple, got.collect())) == plain_negatives(clean, scale)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


MENU = "Home | News | Sport | Weather | Travel | Culture | Shop | About"
SPEECH = "\n".join(" ".join(f"{w}{k * j}" for j, w in enumerate(WORDS)) + "." for k in range(20))


def test_measures_equal_plain_counts_and_lines_decide(spark):
    texts = TEXTS + [SPEECH, "a b c a b c a", "\x0b\n\x85 \x1c", "go on " * 40, MENU + "\n" + SPEECH, "\n".join(["A line of prose."] + [f"{MENU} | {k}" for k in range(20)]),
                     " ".join(f"### {w}{k}%%%" for k in range(9) for w in WORDS), SPEECH * 40]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "kept long, text string")
    got = docs.select("kept", line_cleaning.judged(F.col("text")).alias("j")).select(F.col("kept").alias("at"), "j.*").collect()
    for r in got:
        assert tuple(r)[1:7] == plain_measures(texts[r["at"]]), texts[r["at"]]
        assert r["kept"] <= (not r["base_failed"])
    kept = {r["at"]: r["kept"] for r in got}
    first = len(TEXTS)
    assert kept[first] and kept[first + 4] and not kept[first + 5] and not kept[first + 6]
    cleaned = {r["kept"]: r["text"] for r in line_cleaning.clean(docs).collect()}
    assert cleaned.keys() == {k for k, v in kept.items() if v} and cleaned[first + 4] == SPEECH
    assert line_cleaning.clean(docs.limit(0)).count() == 0


def test_jobs_over_stored_tables(spark, data_dir):
    found = queries.rank_documents(spark, f"{data_dir}/odd")
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.groupBy("item_id").count().where("count > 10").isEmpty()
    assert "kept" in queries.judge_lines(spark, f"{data_dir}/odd").columns
