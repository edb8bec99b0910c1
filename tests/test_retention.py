"""Purges of deleted searches: what stays, and what a stop anywhere changes."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import retention
from postlens.sources.tables import read_table


@pytest.fixture
def tables(spark, data_dir):
    return {name: read_table(spark, f"{data_dir}/odd", name) for name in [*retention.STORED, "catalog_changes"]}


def content(spark, store):
    """Every stored row of every table."""
    return {
        name: Counter(map(repr, retention.read_archive_table(spark, store, name).select(sorted(columns)).collect()))
        for name, columns in ((n, retention.read_archive_table(spark, store, n).columns) for n in retention.STORED)
    }


def test_a_stop_anywhere_changes_neither_tables_nor_report(spark, tables, tmp_path, monkeypatch):
    changes = tables["catalog_changes"]
    gone = [r.dataset_id for r in retention.deleted_searches(changes).collect()]
    folders = [r.folder for r in retention.deleted_searches(changes).where("folder is not null").collect()]
    whole = str(tmp_path / "whole")
    retention.create_archive_store(tables, whole)
    assert content(spark, whole)["posts"] == Counter(map(repr, tables["posts"].select(sorted(tables["posts"].columns)).collect()))
    report = sorted(retention.purge_deleted_searches(spark, whole, changes, "june").collect())
    after = content(spark, whole)
    files = [f"data/{f}/tweets.json" for f in folders]
    for name in retention.STORED:
        stays = ~F.col("path").isin(files) if name == "post_lines" else ~F.col("dataset_id").isin(gone)
        left = tables[name].where(stays)
        assert after[name] == Counter(map(repr, left.select(sorted(left.columns)).collect()))
    assert sum(r.posts for r in report) > 0 and sorted(r.dataset_id for r in report) == sorted(gone)

    for stop in range(5):
        store = str(tmp_path / f"stopped {stop}")
        retention.create_archive_store(tables, store)
        left = stop

        class Stopped(dict):
            """Ends the purge after some tables."""

            def items(self):
                nonlocal left
                for item in super().items():
                    if left == 0:
                        raise InterruptedError
                    left -= 1
                    yield item

        if stop:  # the report's own count passes all tables first
            retention.stored_rows(spark, store, retention.deleted_searches(changes)).coalesce(1).write.parquet(f"{store}/purges/june")
        monkeypatch.setattr(retention, "STORED", Stopped(retention.STORED))
        if stop < 4:
            with pytest.raises(InterruptedError):
                retention.purge_deleted_searches(spark, store, changes, "june")
        monkeypatch.undo()
        for _ in range(2):
            assert sorted(retention.purge_deleted_searches(spark, store, changes, "june").collect()) == report
            assert content(spark, store) == after
    assert all(sum(r[1:]) == 0 for r in retention.purge_deleted_searches(spark, whole, changes, "july").collect())
