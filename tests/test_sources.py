"""Round trips through the file sources and sinks."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from postlens.sources import tables


def test_malformed_lines_fail_or_are_set_aside(spark, tmp_path):
    (tmp_path / "posts").mkdir()
    # Made-up lines: two posts around a truncated one, a blank one and one that is no object.
    (tmp_path / "posts" / "a.json").write_text('{"id": 1, "text": "a"}\n{"id": 2, "te\n\n[3]\n{"id": 4, "text": "d"}\n')
    with pytest.raises(Exception, match="MALFORMED|Malformed|malformed"):
        tables.read_posts_json(spark, str(tmp_path / "posts")).collect()
    posts = tables.read_posts_json(spark, str(tmp_path / "posts"), 9, str(tmp_path / "aside"))
    assert sorted((r.dataset_id, r.seq, r.id, r.text) for r in posts.collect()) == [(9, 0, 1, "a"), (9, 1, 4, "d")]
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "aside")).collect()) == ["[3]", '{"id": 2, "te']


def test_count_csv_round_trip(spark, tmp_path):
    # Made-up tags with commas, quotes and a line break.
    df = spark.createDataFrame(
        [(1, 'a,b', 2), (1, 'say "x"', 3), (2, "line\nbreak", 1), (2, "", 4)],
        "dataset_id long, hashtag string, count long",
    )
    out = str(tmp_path / "counts")
    tables.write_per_dataset(df, out, fmt="csv")
    back = tables.read_count_csv(spark, out, "hashtag")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_report_files_hold_what_readers_expect(spark, data_dir):
    from postlens.plans import jobs, report

    out = jobs._write_report(spark, f"{data_dir}/sf0.001")
    summary = spark.read.json(f"{out}/summary").drop("dataset_id")
    assert "id" in summary.columns and len(summary.columns) == 5
    legacy = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/tweets_csv")
    assert len(legacy.drop("dataset_id").columns) == 34
    sample = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/sample")
    assert {"text", "tweet_url"} <= set(sample.columns)
    written = {r["result"] for r in report.written_files(spark, out).select("result").distinct().collect()}
    assert {"hashtags", "media_checksums", "index", "tweets_json", "sample"} <= written
    groups = spark.read.json(f"{out}/media_groups").collect()
    assert groups and all(len(g.files) > 1 for g in groups)
    assert all(re.fullmatch(r"[0-9a-f]{32} .+", r.value) for r in spark.read.text(f"{out}/media_checksums").collect())
    manifest = report.bundle_manifest(spark, out).collect()
    assert {m.result for m in manifest} == written - {"tweets_json"}
    path = f"{out}/{manifest[0].file.lstrip('/')}".removeprefix("file:")
    content = open(path, "rb").read()
    assert (manifest[0].bytes, manifest[0].md5) == (len(content), hashlib.md5(content).hexdigest())
