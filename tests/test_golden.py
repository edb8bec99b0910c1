"""Hand-worked results on a six-post search, an image chain and awkward URLs."""

from __future__ import annotations

import pytest

from postlens.functions.expressions import photo_id, url_authority, url_file


def as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}


def low(n):
    return (1 << n) - 1


URLS = [
    ("https://U@WWW.Example.com:8080/a/b.c.jpg?x=1#f", "u@www.example.com:8080", "b.c.jpg", "b"),
    ("http://example.com/a b.png", "example.com", "a b.png", "a b"),
    ("http://example.com/a;v=1/p.jpg;s=2?q=/z", "example.com", "p.jpg", "p"),
    ("example.com/p.jpg", "", "p.jpg", "p"),
    ("http://example.com/d/", "example.com", "", ""),
]


def test_url_parts(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URLS], "url string")
    got = df.select(
        "url", url_authority("url").alias("a"), url_file("url").alias("f"),
        photo_id(url_file("url")).alias("p"),
    ).collect()
    assert sorted((r.url, r.a, r.f, r.p) for r in got) == sorted(URLS)
