"""Estimated audiences against exact counts, and bursts against a decoder that goes hour by hour."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from oracle_compare import duck
from postlens.operators import audience, bursts
from postlens.plans import jobs
from postlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_audiences_are_close_to_exact_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r.request_id, r.day): r.authors for r in jobs.combined_audience(spark, root).collect()}
    exact = {(r, d): n for r, d, n in duck(root).sql(audience.COMBINED_AUDIENCE_SQL).fetchall()}
    assert got.keys() == exact.keys() and len(got) > 0
    assert all(abs(got[k] - n) <= max(1, 0.02 * n) for k, n in exact.items())


def test_large_audiences_and_added_deliveries(spark, tmp_path):
    posts = spark.range(300_000).selectExpr(
        "id % 3 AS dataset_id", "'Wed Jun 24 06:30:30 +0000 2026' AS created_at", "struct(concat('u', id % 200000) AS screen_name) AS user"
    )
    store = str(tmp_path)
    for delivery in ("a", "b", "b"):  # a repeated delivery changes nothing
        audience.add_author_summaries(posts.where("dataset_id = 0" if delivery == "a" else "dataset_id > 0"), store, delivery)
    asked = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (2, 0)], "request_id long, dataset_id long")
    got = audience.combined_audience(audience.read_author_summaries(spark, store), asked).collect()
    exact = {1: 200_000, 2: 100_000}
    assert len(got) == 4 and all(abs(r.authors / exact[r.request_id] - 1) < 0.02 for r in got)


def plain_bursts(rows):
    """Best set of hours of each hashtag, going through all hours one by one."""
    posts = {i: (t.replace(minute=0, second=0, microsecond=0), {x.lower() for x in tags or [] if x is not None}) for i, t, tags in rows if t}
    hours = sorted({t for t, _ in posts.values()})
    found = []
    for tag in {x for _, tags in posts.values() for x in tags}:
        usual = math.log1p(sum(tag in tags for _, tags in posts.values()) / len(posts))
        outside, inside = (0.0, 0, []), (-math.inf, 0, [])
        for h in hours:
            day = [tags for t, tags in posts.values() if t == h]
            used = sum(tag in tags for tags in day)
            score = used * math.log(2) - len(day) * usual
            fresh = (outside[0] - math.log(len(hours)), outside[1], outside[2] + [[h, h, 0, 0.0]])
            base = max(inside, fresh, key=lambda s: (round(s[0], 9), s[1]))
            outside = max(outside, inside, key=lambda s: (round(s[0], 9), s[1]))
            first, _, posts_so_far, total = base[2][-1] if base[2] else fresh[2][-1]
            inside = (base[0] + score, base[1] - 1, base[2][:-1] + [[first, h, posts_so_far + used, total + score]])
        best = max(outside, inside, key=lambda s: (round(s[0], 9), s[1]))
        found += [(tag, a, b, n, round(score, 6)) for a, b, n, score in best[2]]
    return sorted(found)


def test_bursts_equal_a_decoder_that_goes_hour_by_hour(spark, data_dir):
    r = np.random.default_rng(3)
    start, rows = dt.datetime(2026, 6, 1), []
    for hour in range(60):
        if hour % 17 == 5:
            continue  # an hour without posts
        for _ in range(int(r.integers(1, 25))):
            tags = [t for t, share in (("Vote", 0.8 if 20 <= hour < 26 or hour == 50 else 0.05), ("rain", 0.2), ("Ünit", 0.9 if hour > 55 else 0.0), ("all", 1.0)) if r.random() < share]
            rows.append((len(rows), start + dt.timedelta(hours=hour, minutes=int(r.integers(60))), tags + tags[:1] + [None]))
    rows += [(9000, None, ["vote"]), (9001, start, None), (9002, start, [])]
    layout = "post_id long, posted_at timestamp, hashtags array<string>"
    got = bursts.hashtag_bursts(spark.createDataFrame(rows + rows[:9], layout)).collect()
    result = sorted((g.hashtag, g.first_hour, g.last_hour, g.posts, round(g.score, 6)) for g in got)
    assert result == plain_bursts(rows) and {"vote", "ünit"} <= {g.hashtag for g in got}
    assert bursts.hashtag_bursts(spark.createDataFrame([], layout)).count() == 0
    stored = read_table(spark, f"{data_dir}/odd", "live_posts")
    plain = plain_bursts([tuple(p) for p in stored.select("post_id", "posted_at", "hashtags").distinct().collect()])
    assert sorted((g.hashtag, g.first_hour, g.last_hour, g.posts, round(g.score, 6)) for g in bursts.hashtag_bursts(stored).collect()) == plain
