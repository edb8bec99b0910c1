"""Standing searches equal a collection over all posts, however the posts arrive."""

from __future__ import annotations

import pytest
from postlens.plans import jobs


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_following_the_stored_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert rows(jobs.stream_standing_searches(spark, root)) == rows(jobs.collect_search_datasets(spark, root))
