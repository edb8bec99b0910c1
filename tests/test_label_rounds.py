"""Label propagation: the rounds move numbers only, and lone contexts count as one vote."""

from collections import Counter

from postlens.operators import graph


def _plain(edges):
    """Communities by the same rule, one search after another in plain Python."""
    out = set()
    for search in {e[0] for e in edges}:
        weight = Counter()
        for s, item, context, w in edges:
            if s == search:
                weight[item, context] += w
        label = {item: item for item, _ in weight}

        def majority(end, labels):
            votes = {}
            for pair, w in weight.items():
                votes.setdefault(pair[end], Counter())[labels[pair[1 - end]]] += w
            return {k: min(v, key=lambda name: (-v[name], name)) for k, v in votes.items()}

        while (new := majority(0, majority(1, label))) != label:
            label = new
        out |= {(search, item, community) for item, community in label.items()}
    return out


def test_rounds_move_numbers_and_lone_contexts_once(spark, monkeypatch):
    stored = []

    class Recorded(graph.WorkTables):
        def store(self, df):
            stored.append(super().store(df))
            sizes.append(stored[-1].count())
            return stored[-1]

    sizes = []
    monkeypatch.setattr(graph, "WorkTables", Recorded)
    edges = [(s, f"tag{i % 5}", f"lone{i}", 1) for s in (1, 2) for i in range(60)]
    edges += [(1, "tag0", "a", 20), (1, "tag1", "a", 15), (1, "tag1", "b", 4), (1, "tag2", "b", 4), (1, "été", "b", 9)]
    edges += [(2, "tag4", "a", 30), (2, "Tag", "a", 30), (2, "Tag", "b", 1), (2, "tag3", "b", 2), (2, "tag3", "b", 2)]
    found = graph.bipartite_label_propagation(
        spark.createDataFrame(edges, "dataset_id long, item string, context string, weight long")
    )
    assert {tuple(r) for r in found.select("dataset_id", "item", "community").collect()} == _plain(edges)
    rounds = [(df, n) for df, n in zip(stored, sizes) if set(df.columns) <= {"number", "shared", "weight", "label"}]
    assert rounds and all(kind == "bigint" for df, _ in rounds for _, kind in df.dtypes)
    assert max(n for _, n in rounds) <= 12  # the 120 lone contexts are gone
