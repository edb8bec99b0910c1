"""The jobs over stored tables and the whole corpus pipeline, on the small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from postlens.llm import queries
from postlens.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_secret_digests_equal_plain_patterns(spark, root, texts):
    patterns = [("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6), ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for r in queries.scan_secrets(spark, root).collect():
        found = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, least) in enumerate(patterns) for m in re.finditer(p, texts[r.doc_id] or "") if len(m[1]) >= least)
        assert r.base_sha256 == hashlib.sha256(",".join(f for _, _, f in found).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(found)


@pytest.mark.parametrize("job, folds, out", [(queries.score_quality, 5, 0), (queries.score_toxicity, 4, 2)])
def test_scores_and_folds(spark, root, texts, job, folds, out):
    rows = job(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == (fold(r.doc_id, folds) == out) for r in rows)


def test_languages(spark, root, texts):
    known = {r.lang for r in read_table(spark, root, "documents").select("lang").distinct().collect()} - {None}
    for r in queries.identify_languages(spark, root).collect():
        says_nothing = not any(map(str.isalpha, texts[r.doc_id] or ""))
        assert r.lang_pred == "und" if says_nothing else r.lang_pred in known
        assert 0 <= r.score <= 1 and r.held_out == (fold(r.doc_id, 4) == 2)


def test_main_texts(spark, root):
    pages = queries.extract_main_text(spark, root).collect()
    assert all(r.n_chars == len(r.text) for r in pages) and len(pages) == read_table(spark, root, "pages").count()


def test_taken_words_meet_targets(spark, root, texts):
    rows = queries.mix_sources(spark, root).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len((t or "").encode().split()) for k, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size + 1e-6 for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), rel=0.05)


@pytest.mark.parametrize("job, table, key", [
    (queries.link_embeddings, "embeddings", "vec_id"), (queries.group_near_duplicates, "documents", "doc_id"),
    (queries.remove_repeated_passages, "documents", "doc_id"),
])
def test_one_row_for_each_stored_row(spark, root, job, table, key):
    ids = lambda df: sorted(r[0] for r in df.select(key).collect())
    assert ids(job(spark, root)) == ids(read_table(spark, root, table))


def test_pipeline_keeps_columns_and_drops_what_its_stages_reject(spark, root):
    docs, mix = read_table(spark, root, "documents"), corpus_pipeline.run(spark, root)
    assert mix.columns == docs.columns
    items = {r.doc_id for r in queries.find_benchmark_items(spark, root).collect()}
    kept = {r.doc_id for r in mix.select("doc_id").collect()}
    assert items and kept and not kept & items and kept <= {r.doc_id for r in docs.collect()}
