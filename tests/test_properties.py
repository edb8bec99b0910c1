"""Queries without reference SQL, checked against brute force, exact round trips or accuracy."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import (
    classify,
    communities,
    entities,
)
from postlens.operators.ordering import dense_position, lines
from postlens.sources.tables import read_table


@pytest.fixture(scope="module")
def posts01(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "posts")


def line_rows(posts):
    return {(r.dataset_id, r.seq): r for r in lines(posts).collect()}


def test_dense_position_matches_sorted_order(spark):
    rows = [(g, random.Random(g * 7 + i).randint(0, 10**9)) for g in range(5) for i in range(200)]
    df = spark.createDataFrame(list({r for r in rows}), "g long, v long").repartition(7)
    got = {(r.g, r.v): r.position for r in dense_position(df, ["g"], ["v"]).collect()}
    by_group = defaultdict(list)
    for g, v in got:
        by_group[g].append(v)
    for g, vs in by_group.items():
        for i, v in enumerate(sorted(vs)):
            assert got[(g, v)] == i


def brute_matches(rows, limit=40):
    out = Counter()
    fps = {(d, f, a, b, c) for d, f, a, b, c in rows if None not in (a, b, c)}
    fps = sorted(fps)
    for i, x in enumerate(fps):
        for y in fps[i + 1:]:
            if x[0] != y[0] or x[1] == y[1]:
                continue
            d = [bin((p ^ q) & (2**64 - 1)).count("1") for p, q in zip(x[2:], y[2:])]
            if sum(d) <= limit:
                hi, lo = (x, y) if x[1] > y[1] else (y, x)
                out[(x[0], hi[1], lo[1], *([bin((p ^ q) & (2**64 - 1)).count("1")
                                             for p, q in zip(hi[2:], lo[2:])]), sum(d))] += 1
    return out


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_mention_components_equal_union_find(posts01):
    got = {(r.dataset_id, r.account): r.component for r in communities.mention_components(posts01).collect()}
    edges = defaultdict(list)
    nodes = defaultdict(set)
    for r in entities.mention_occurrences(posts01, dedupe=False).where(F.col("user").isNotNull()).collect():
        a, b = r.user.lower(), r.mentioned.lower()
        nodes[r.dataset_id] |= {a, b}
        edges[r.dataset_id].append((a, b))
    want = {}
    for ds in nodes:
        for n, c in union_find(edges[ds], nodes[ds]).items():
            want[(ds, n)] = c
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [(1, "a", "b", 2), (1, "b", "c", 1), (1, "c", "a", 1), (1, "a", "c", 1), (1, "c", "d", 3),
             (2, "x", "y", 1)]
    df = spark.createDataFrame(edges, "dataset_id long, src string, dst string, weight long")
    from postlens.operators.graph import pagerank

    got = {(r.dataset_id, r.node): r.rank for r in pagerank(df).collect()}
    for ds in (1, 2):
        es = [e for e in edges if e[0] == ds]
        names = sorted({e[1] for e in es} | {e[2] for e in es})
        idx = {n: i for i, n in enumerate(names)}
        n = len(names)
        m = np.zeros((n, n))
        for _, s, d, w in es:
            m[idx[d], idx[s]] += w
        out = m.sum(axis=0)
        r = np.full(n, 1.0 / n)
        for _ in range(1000):
            dangling = r[out == 0].sum()
            r = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
        for name in names:
            assert got[(ds, name)] == pytest.approx(r[idx[name]], abs=1e-8)
        assert sum(got[(ds, x)] for x in names) == pytest.approx(1.0, abs=1e-9)


def test_classifiers_on_held_out_posts(spark, data_dir):
    posts = read_table(spark, os.path.join(data_dir, "sf0.1"), "posts")
    truth = classify.labelled_posts(posts, "lang").where(
        F.col("label").isNotNull() & (F.col("label") != "und"))
    joined = classify.lang_classifier(posts).join(truth, "post_id").collect()
    assert all(r.post_id % 10 == 0 for r in joined)
    if len(joined) >= 200:
        assert sum(r.predicted == r.label for r in joined) >= 0.9 * len(joined)
    truth = classify.labelled_posts(posts, "possibly_sensitive").where(F.col("label").isNotNull())
    scored = classify.sensitive_classifier(posts).join(truth, "post_id").collect()
    assert all(0.0 <= r.score <= 1.0 for r in scored)
    pos = sum(r.label for r in scored)
    if pos >= 50:
        tp = sum(r.label and r.predicted for r in scored)
        pp = sum(r.predicted for r in scored)
        assert 2 * tp / (pp + pos) >= 0.6


def test_components_of_a_long_path_with_names_rising_from_both_ends(spark):
    """A path whose smallest names sit at its two ends is one component."""
    from postlens.operators.graph import connected_components

    n = 10_000
    names = [f"{2 * min(i, n - 1 - i) + (i >= n // 2):06d}" for i in range(n)]
    edges = spark.createDataFrame(
        [(1, a, b) for a, b in zip(names, names[1:])] + [(2, "x", "x"), (2, "b", "a")],
        "dataset_id long, src string, dst string",
    )
    nodes = spark.createDataFrame([(2, "lone"), (2, "a")], "dataset_id long, node string")
    got = {(r[0], r[1]): r[2] for r in connected_components(edges, nodes).collect()}
    assert {v for k, v in got.items() if k[0] == 1} == {"000000"}
    assert len(got) == n + 4
    assert {k[1]: v for k, v in got.items() if k[0] == 2} == {"x": "x", "a": "a", "b": "a", "lone": "lone"}
