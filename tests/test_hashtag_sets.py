"""Hashtag sets against all intersections of posts."""

from __future__ import annotations

import random

from postlens.operators.hashtag_sets import hashtag_sets
from postlens.sources.tables import read_table

LAYOUT = "post_id long, hashtags array<string>"


def plain_sets(posts, least):
    """Every intersection of posts' hashtags is a set that no larger one equals in posts."""
    known = {frozenset(t.lower() for t in tags or [] if t is not None) for tags in posts.values()}
    sets, new = set(known), known
    while new:
        new = {a & b for a in new for b in known} - sets
        new = {s for s in new if len(s) > 2}
        sets |= new
    own = [{t.lower() for t in tags or [] if t is not None} for tags in posts.values()]
    counted = {s: sum(s <= o for o in own) for s in sets if len(s) > 2}
    return sorted((sorted(s), len(s), n) for s, n in counted.items() if n >= least)


def found(df, least):
    return sorted((list(r.tags), r.size, r.posts) for r in hashtag_sets(df, least).select("tags", "size", "posts").collect())


def test_sets_equal_all_intersections(spark):
    r = random.Random(7)
    campaigns = [["Vote", "Now", "win", "été"], ["now", "WIN", "big"], [f"t{k}" for k in range(30)]]
    posts = {k: r.sample(c, r.randint(2, len(c))) + r.sample(["news", "Vote", "sun", "x "], r.randint(0, 3)) + [None] for k in range(60) for c in [r.choice(campaigns[:2])]}
    posts |= {100 + k: campaigns[2] + (["news"] if k % 2 else []) for k in range(8)}  # a long set on equal posts
    posts |= {200: None, 201: [], 202: ["a", "A", "a"]}
    rows = list(posts.items())
    table = spark.createDataFrame(rows + rows[:9], LAYOUT)
    for least in (1, 3, 5):
        assert found(table, least) == plain_sets(posts, least)
    assert hashtag_sets(table.limit(0)).count() == 0


def test_sets_of_stored_posts(spark, data_dir):
    table = read_table(spark, f"{data_dir}/odd", "live_posts").select("post_id", "hashtags")
    assert found(table, 3) == plain_sets({r.post_id: r.hashtags for r in table.collect()}, 3)
