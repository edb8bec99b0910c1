"""Texts with very many matches or open tags, layouts no one trained on, and rows without ids.

All pages, credentials and questions here are made up.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import decontaminate, embeddings, html_text, secrets

ARTICLE = ["High water", "The river rose for three days and then fell again, as it does every spring in this valley.", "Nobody was hurt.",
           "Farmers say the fields will dry by May, if the weather holds and the dams are kept open."]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{t}</p>" for t in ARTICLE[1:])


@pytest.mark.parametrize("page", [
    f'<div class="post-body">{BODY}</div><div class="comment-list"><div>Ann wrote</div><div>I do not believe this. It was two days.</div></div><div>Copyright 2020</div>',
    f'<div class="navbar"><a href=/>Home</a></div><div id="main-content">{BODY}</div><div id="replies"><p>A strange story, I saw nothing of it.</p></div><div class="social">Follow us.</div>',
    f'<div class="toolbar">Log in or register</div><section class="entry">{BODY}</section><div class="login">Your name, please.</div><div>© 2024 Valley News.</div>',
    f'<div class="popup consent">Choose what you allow.</div><article>{BODY}</article><div class="promo">Half price until Sunday!</div>',
])
def test_layouts_that_no_example_has(page):
    model = html_text.fit(html_text.example_pages())
    blocks = html_text.leaf_blocks(page)
    assert [b.text for b, label in zip(blocks, model.decode(blocks)) if label] == ARTICLE


def test_every_name_has_a_weight():
    model = html_text.fit(html_text.example_pages(), rounds=1)
    assert {f"named {m}" for m in html_text.MEANINGS} <= model.names.keys()


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    assert len(html_text.leaf_blocks("<div class=menu>x" * 100_000)) == 100_000
    assert time.monotonic() - start < 20


def test_many_secrets_in_one_text(spark):
    r = random.Random(2)
    text = " ".join(f"token=abc{r.randrange(10**6):06d} é" for _ in range(100_000))
    pattern = secrets.PATTERNS[0]
    docs = spark.createDataFrame([(text,)], "text string")
    start = time.monotonic()
    got = docs.select(secrets.spans(F.col("text"), pattern).alias("s")).first().s
    found = [m.span() for m in re.finditer(r"token=[a-z0-9]+", text)]
    assert list(map(tuple, got)) == found
    assert time.monotonic() - start < 60


def test_running_sums(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        row = spark.createDataFrame([(list(range(n)),)], "v array<int>").select(secrets.running_sums(F.col("v")).alias("s")).first()
        assert row.s == np.cumsum(np.arange(n)).tolist()


def test_contaminated_texts_without_ids_go(spark):
    item = "How many copper lanterns does the old harbour market sell in winter before the garden closes"
    docs = spark.createDataFrame([(None, f"So. {item}. Indeed."), (None, "A clean text about nothing at all"), (3, item), (3, "Another clean text of some words"), (None, None)], "doc_id long, text string")
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((str(r.doc_id), str(r.text)[:9]) for r in left.collect()) == [("3", "Another c"), ("None", "A clean t"), ("None", "None")]


def test_all_links_without_cells(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(400, 8))
    x[200:] = x[:200] + r.normal(size=(200, 8)) * 0.35
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= embeddings.MIN_COSINE).sum(1) - 1
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {g.vec_id: g.n_links for g in embeddings.near_duplicates(table, cell_rows=None).collect()}
    assert got == dict(enumerate(links.tolist())) and links.sum() > 100
