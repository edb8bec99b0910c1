"""Raw-line outcomes on hand-made deliveries, and results that ignore partitioning."""

from __future__ import annotations

import datetime as dt
import os
from hypothesis import strategies as st

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 30), st.lists(st.sampled_from(["A", "a", "b", "B", "ß"]), max_size=3)),
    min_size=1,
    max_size=40,
)


def test_lines_are_well_formed_as_a_whole(spark):
    """Lines made up here, each broken or odd in one way."""
    from postlens.operators.ingest import classify_lines

    cases = {
        '{"id":1} trailing': "malformed", '{"id":1}{"id":2}': "malformed", '{"id":1}]': "malformed",
        '{"id":1}}': "malformed", "{'id':1}": "malformed", '{"a":"x\ty"}': "malformed", '{"id":1': "malformed",
        '\t{"id":1}': "post", '{"id":1} ': "post", '{"id":100000000000000000000}': "not_post",
        '{"id":"1"}': "not_post", '{"id":1.5}': "not_post", "[1]": "not_post", "null": "not_post", " \t": "blank",
    }
    lines = spark.createDataFrame(
        [("data/run/tweets.json", k, None, line) for k, line in enumerate(cases)],
        "path string, line_no long, arrived_at timestamp, line string",
    )
    searches = spark.createDataFrame([(1, "run")], "id long, date_path string")
    got = {r["line_no"]: r["outcome"] for r in classify_lines(lines, searches).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())
