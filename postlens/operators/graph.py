"""Graph algorithms over per-search edge tables, as iterated DataFrame joins.

Graphs are keyed by ``dataset_id`` so many searches run in one job; node keys
are strings. Each round is a join plus an aggregation partitioned by (search,
node), so a hot search is spread over all tasks. Rounds are cut with
``checkpoint()`` (reliable storage under ``spark.checkpoint.dir``) so lineage
stays short and a lost executor only recomputes the last round. Core numbers and
ranks take many rounds, so these join by a shuffle: a broadcast in each round would
bring the accounts to the driver again and again.

* ``connected_components``: alternating large-star and small-star steps; the
  label of each node is the smallest node of its component.
* ``core_numbers``: each node's number falls to what its neighbours' numbers support.
* ``pagerank``: what each account passes on along its links, summed until it settles.
* ``bipartite_label_propagation``: communities of one node kind through a
  second kind (hashtags through authors) without materialising the projected
  co-use graph, whose size is quadratic in an author's degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ordering import dense_position
from postlens.session import WorkTables

G = "dataset_id"


# Up to this many links, the component search broadcasts the smallest neighbour of
# each node; beyond it, those are stored and joined by a shuffle.
SMALL_GRAPH = 200_000


def star_components(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(*group_cols, node, component) of every node with an edge to another node.

    ``edges`` has (*group_cols, src, dst) with keys of any sortable type; the
    component is named by its smallest node. Large-star and small-star steps
    alternate: a node first hands its larger neighbours, then its smaller ones,
    to the smallest node it knows, so paths halve each round and the number of
    rounds grows with the logarithm of the longest path. Edges never outnumber
    those given.

    Each step's edges and minima are written under the shared work folder and
    read back: a lost executor repeats one step, size estimates stay real, and
    both join sides are plain shuffles, which adaptive execution splits when one
    node holds a large share of the edges. A graph of at most ``SMALL_GRAPH`` edges
    takes the same steps, but stores each round once.
    """
    keys = list(group_cols)
    tables = WorkTables(edges.sparkSession, "components")

    def to_minimum(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy(*keys, "u").agg(F.min(F.least("u", "v")).alias("m"))
        return pairs.join(F.broadcast(low) if small else tables.store(low), [*keys, "u"])

    def all_stars(links: DataFrame) -> bool:
        """Whether every node hangs on one centre, and no centre on another."""
        end = lambda name, hangs: F.struct(F.col(name).alias("node"), F.lit(hangs).alias("hangs"))
        ends = links.select(*keys, F.explode(F.array(end("u", 1), end("v", 0))).alias("e")).select(*keys, "e.*")
        nodes = ends.groupBy(*keys, "node").agg(F.sum("hangs").alias("on"), F.min("hangs").alias("lowest"))
        return nodes.where((F.col("on") > 1) | ((F.col("on") == 1) & (F.col("lowest") == 0))).isEmpty()

    # u is the larger end of every stored edge.
    links = tables.store(
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    small = links.count() <= SMALL_GRAPH
    while not all_stars(links):
        both = links.unionByName(links.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            to_minimum(both).where(F.col("v") > F.col("u"))
            .select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        links = tables.store(
            to_minimum(large if small else tables.store(large))
            .select(*keys, F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct()
        )
        tables.drop_all_but_last()
    stars = links.select(*keys, F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(*keys, F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(centres)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(dataset_id, node, component) with component = smallest node of the component.

    ``edges`` has (dataset_id, src, dst); ``nodes`` (dataset_id, node) may add
    isolated nodes, which are components of their own, as are self-loops.
    """
    linked = star_components(edges, (G,))
    alone = edges.where(F.col("src") == F.col("dst")).select(G, F.col("src").alias("node"))
    if nodes is not None:
        alone = alone.unionByName(nodes.select(G, "node"))
    alone = alone.distinct().join(linked.select(G, "node"), [G, "node"], "left_anti")
    return linked.unionByName(alone.withColumn("component", F.col("node")))


def core_numbers(edges: DataFrame) -> DataFrame:
    """(dataset_id, node, links, core) of every node that is linked to another one.

    ``edges`` has (dataset_id, src, dst) in any direction. A node's number starts as its
    number of neighbours and falls to the largest k for which k neighbours have numbers of
    k or more, until no number changes; then it is the core number. Neighbours are counted
    by their number before they meet, so a hub is never gathered in one task: n different
    numbers need some n*n/2 links.
    """
    tables = WorkTables(edges.sparkSession, "cores")
    links = edges.where(F.col("src") != F.col("dst")).select(G, F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    links = tables.store(links.select(G, F.col("e.src").alias("node"), F.col("e.dst").alias("other")).distinct())
    numbers = tables.store(links.groupBy(G, "node").agg(F.count(F.lit(1)).alias("links")).select("*", F.col("links").alias("core"), F.lit(True).alias("changed")))
    while not numbers.where("changed").isEmpty():
        at_least = Window.partitionBy(G, "node").orderBy(F.desc("core"))
        supported = (
            links.join(numbers.select(G, F.col("node").alias("other"), "core").hint("merge"), [G, "other"])
            .groupBy(G, "node", "core").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("n", F.sum("n").over(at_least))
            .groupBy(G, "node").agg(F.max(F.least("core", "n")).alias("supported"))
        )
        lower = F.col("supported") < F.col("core")
        numbers = tables.store(numbers.join(supported.hint("merge"), [G, "node"]).select(G, "node", "links", F.least("core", "supported").alias("core"), lower.alias("changed")))
        tables.drop_all_but_last(first=1)
    tables.drop_all_but_last()
    return numbers.drop("changed")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, rounds_per_job: int = 10) -> DataFrame:
    """Stationary weighted PageRank per search: (dataset_id, node, rank), ranks sum to 1.

    ``edges`` has (dataset_id, src, dst, weight) with positive weights and no
    self loops; nodes are the edge endpoints. Dangling nodes spread their rank
    evenly over all nodes of their search.

    What a node gets from dangling nodes and from the damping is the same for all nodes
    of a search, so ranks are proportional to the solution of ``worth = 1 + damping *
    (what in-links pass on)``. That needs no sum over dangling nodes: a round is one join
    along the links and one aggregation, and accounts that no circle of mentions leads to
    settle after a few rounds. Every ``rounds_per_job`` rounds the state is stored; the
    search ends when no node's worth grew by more than the share ``tol`` since the last time.
    Worths only grow and approach their limit by the factor ``damping`` a round, so it always ends.
    """
    tables = WorkTables(edges.sparkSession, "pagerank")
    w = edges.groupBy(G, "src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = w.groupBy(G, "src").agg(F.sum("w").alias("out_w"))
    share = F.lit(damping) * F.col("w") / F.col("out_w")
    links = tables.store(w.join(out_w, [G, "src"]).select(G, "src", "dst", share.alias("share")))
    nodes = links.select(G, F.explode(F.array("src", "dst")).alias("node")).distinct()
    ones = tables.store(nodes.withColumn("worth", F.lit(1.0)))
    worth, settled = ones, False
    while not settled:
        before = worth.withColumnRenamed("worth", "before")
        for _ in range(rounds_per_job):
            passed = links.join(worth.withColumnRenamed("node", "src").hint("merge"), [G, "src"]).select(
                G, F.col("dst").alias("node"), (F.col("share") * F.col("worth")).alias("worth")
            )
            worth = ones.unionByName(passed).groupBy(G, "node").agg(F.sum("worth").alias("worth"))
        worth = tables.store(worth)
        grown = F.col("worth") - F.col("before") > tol * F.col("worth")
        settled = worth.join(before.hint("merge"), [G, "node"]).where(grown).isEmpty()
        tables.drop_all_but_last(first=2)
    tables.drop_all_but_last()
    totals = worth.groupBy(G).agg(F.sum("worth").alias("total"))
    return worth.join(totals, G).select(G, "node", (F.col("worth") / F.col("total")).alias("rank"))


def _majority(votes: DataFrame, key: str) -> DataFrame:
    """For each ``key`` the label with the most votes, ties to the smallest; labels are numbers."""
    tallied = votes.groupBy(key, "label").agg(F.sum("weight").alias("votes"))
    # The best label is found before and after the exchange, so a node's labels never all move.
    best = F.max(F.struct("votes", (-F.col("label")).alias("minus_label")))
    return tallied.groupBy(key).agg(best.alias("best")).select(key, (-F.col("best.minus_label")).alias("label"))


def bipartite_label_propagation(edges: DataFrame) -> DataFrame:
    """Communities of ``item`` nodes linked through ``context`` nodes.

    ``edges`` has (dataset_id, item, context, weight). Items start with their
    own name as label; each round every context adopts the majority label of its
    items, then every item the majority label of its contexts (ties to the
    smallest label), until no label changes. That point is always reached: a step
    never lowers the weight of edges whose ends agree, and where the weight stays
    equal labels only get smaller. Weights are whole numbers.

    A context with a single item always hands that item's label back, so all such
    contexts of an item are kept as one vote for its own label. Items are numbered in
    the order of their names and contexts in any order, so the rounds move numbers only.
    Returns (dataset_id, item, community).
    """
    tables = WorkTables(edges.sparkSession, "labels")
    e = tables.store(edges.groupBy(G, "item", "context").agg(F.sum("weight").alias("weight")))
    items = tables.store(dense_position(e.select(G, "item").distinct(), [], [G, "item"], "number"))
    contexts = e.groupBy(G, "context").agg(
        F.count(F.lit(1)).alias("items"), F.min("item").alias("item"), F.sum("weight").alias("weight")
    )
    own = tables.store(
        contexts.where(F.col("items") == 1).groupBy(G, "item").agg(F.sum("weight").alias("weight"))
        .join(items, [G, "item"]).select("number", "weight")
    )
    # Stored before use, so that every reader sees the same numbers.
    shared = tables.store(
        contexts.where(F.col("items") > 1).select(G, "context", F.monotonically_increasing_id().alias("shared"))
    )
    links = tables.store(e.join(shared, [G, "context"]).join(items, [G, "item"]).select("number", "shared", "weight"))
    labels = items.select("number", F.col("number").alias("label"))
    changed = True
    while changed:
        adopted = _majority(links.join(labels, "number").select("shared", "label", "weight"), "shared")
        votes = links.join(adopted, "shared").select("number", "label", "weight").unionByName(
            own.join(labels, "number").select("number", "label", "weight")
        )
        new = tables.store(_majority(votes, "number"))
        before = labels.withColumnRenamed("label", "before")
        changed = not new.join(before, "number").where(F.col("label") != F.col("before")).isEmpty()
        labels = new
        tables.drop_all_but_last(first=5)
    names = items.select(F.col("number").alias("label"), F.col("item").alias("community"))
    result = tables.store(items.join(labels, "number").join(names, "label").select(G, "item", "community"))
    tables.drop_all_but_last()
    return result
