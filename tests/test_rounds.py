"""Jobs of many rounds against plain versions: components, ranks, coordination, removed work folders."""

from __future__ import annotations

import random

import pytest

from postlens.operators import graph
from postlens.session import WorkTables, dropping_work_dirs, path_exists, work_dir


def smallest_reachable(edges):
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return {n: label[n] for e in edges if e[0] != e[1] for n in e}


@pytest.mark.parametrize("small_graph", [0, 1_000_000])
def test_components_at_both_sizes(spark, monkeypatch, small_graph):
    monkeypatch.setattr(graph, "SMALL_GRAPH", small_graph)
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    edges += [(100 + (7 * k) % 23, 100 + (7 * k + 7) % 23) for k in range(20)]  # a path in mixed order
    edges += [(200, k) for k in range(201, 240)] + [(300, 300), (5, 5)]
    found = graph.star_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(edges)


def test_components_and_ranks_of_no_edges(spark):
    none = spark.createDataFrame([], "dataset_id long, src string, dst string, weight long")
    assert graph.connected_components(none).isEmpty()
    assert graph.pagerank(none).isEmpty()


def test_folders_of_a_block_are_removed_and_others_stay(spark):
    kept = work_dir(spark, "test")
    spark.range(3).write.parquet(kept)
    with dropping_work_dirs(spark):
        inside = work_dir(spark, "test")
        spark.range(3).write.parquet(inside)
        work_dir(spark, "test")  # named, never written
    assert path_exists(spark, kept) and not path_exists(spark, inside)


@pytest.mark.parametrize("job", [graph.core_numbers, graph.pagerank])
def test_rounds_bring_no_table_to_the_driver(spark, monkeypatch, job):
    plans, store = [], WorkTables.store

    def noted(tables, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(tables, df)

    monkeypatch.setattr(WorkTables, "store", noted)
    edges = [(1, a, b, 1) for a, b in (("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"))]
    job(spark.createDataFrame(edges, "dataset_id long, src string, dst string, weight long"))
    assert len(plans) > 2 and not any("BroadcastHashJoin" in plan for plan in plans[2:])
