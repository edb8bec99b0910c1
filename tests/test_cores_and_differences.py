"""Core numbers against peeling, and differences of values that look alike."""

from __future__ import annotations

import random

from postlens.operators import communities, differences, graph
from postlens.sources.tables import read_table


def peeled(links):
    """Core numbers by taking away the node with the fewest neighbours left, again and again."""
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    degrees, core, k = {n: len(x) for n, x in near.items()}, {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        core[node] = (degrees[node], k)
        for other in near.pop(node):
            near[other].discard(node)
    return core


def test_cores_equal_peeling(spark, data_dir):
    r = random.Random(4)
    links = [(1, f"a{r.randrange(40)}", f"a{r.randrange(40)}") for _ in range(260)]  # one dense part
    links += [(1, "hub", f"b{k}") for k in range(50)] + [(1, f"p{k}", f"p{k + 1}") for k in range(9)]
    links += [(2, f"c{a}", f"c{b}") for a in range(6) for b in range(a)] + [(2, "c0", "d"), (2, "d", "d")]
    got = graph.core_numbers(spark.createDataFrame(links, "dataset_id long, src string, dst string"))
    for dataset in (1, 2):
        rows = {g.node: (g.links, g.core) for g in got.collect() if g.dataset_id == dataset}
        assert rows == peeled([(a, b) for d, a, b in links if d == dataset])
    posts = read_table(spark, f"{data_dir}/odd", "posts")
    pairs = communities._mention_pairs(posts, dedupe=False).distinct().collect()
    cores = communities.mention_cores(posts).collect()
    assert len(cores) == len({(p.dataset_id, n) for p in pairs for n in (p.src, p.dst)}) == len({(c.dataset_id, c.account) for c in cores})
    for dataset in {p.dataset_id for p in pairs}:
        wanted = peeled([(p.src, p.dst) for p in pairs if p.dataset_id == dataset])
        assert {c.account: (c.links, c.core) for c in cores if c.dataset_id == dataset and c.links} == wanted
