"""Stored and streaming state: catalog upserts, index loads and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from postlens.operators import entities
from postlens.plans import report
from postlens.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_index_load_skips_indexed_searches(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    posts = read_table(spark, root, "posts")
    fp = read_table(spark, root, "fingerprints")
    store = str(tmp_path / "index")
    first = report.load_search_index(spark, posts, fp, store).count()
    sets = rows(spark.read.parquet(f"{store}/sets"))
    counters = rows(spark.read.parquet(f"{store}/counters"))
    assert first == posts.select("dataset_id").distinct().count()
    assert report.load_search_index(spark, posts, fp, store).count() == 0
    assert rows(spark.read.parquet(f"{store}/sets")) == sets
    assert rows(spark.read.parquet(f"{store}/counters")) == counters
    tags = spark.read.parquet(f"{store}/counters").where(F.col("kind") == "hashtag")
    assert rows(tags.select("dataset_id", F.col("name").alias("hashtag"), "count")) == rows(
        entities.count_hashtags(posts).select("dataset_id", "hashtag", "count")
    )
