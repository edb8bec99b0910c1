"""Network views of a search: mention communities, account PageRank, hashtag communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.entities import hashtag_occurrences, mention_occurrences
from postlens.operators.graph import bipartite_label_propagation, connected_components, core_numbers, pagerank
from postlens.operators.oracle import LINES_CTE, ulower


def _mention_pairs(posts: DataFrame, dedupe: bool) -> DataFrame:
    return (
        mention_occurrences(posts, dedupe=dedupe)
        .where(F.col("user").isNotNull())
        .select("dataset_id", F.lower("user").alias("src"), F.lower("mentioned").alias("dst"))
    )


def mention_components(posts: DataFrame) -> DataFrame:
    """Connected communities of lower-cased accounts linked by mentions, per search."""
    pairs = _mention_pairs(posts, dedupe=False).distinct()
    nodes = pairs.select("dataset_id", F.col("src").alias("node")).unionByName(
        pairs.select("dataset_id", F.col("dst").alias("node"))
    )
    comp = connected_components(pairs.where(F.col("src") != F.col("dst")), nodes=nodes)
    return comp.select("dataset_id", F.col("node").alias("account"), "component")


def mention_cores(posts: DataFrame) -> DataFrame:
    """(dataset_id, account, links, core): how tightly each account is knit into a search's mentions.

    The core number is the largest k for which the account belongs to a set of accounts
    that are each linked to k others of the set. Accounts that only mention themselves
    have no links.
    """
    pairs = _mention_pairs(posts, dedupe=False).distinct()
    cores = core_numbers(pairs).withColumnRenamed("node", "account")
    alone = pairs.where(F.col("src") == F.col("dst")).select("dataset_id", F.col("src").alias("account"))
    alone = alone.join(cores, ["dataset_id", "account"], "left_anti")
    none = F.lit(0).cast("long")
    return cores.unionByName(alone.select("*", none.alias("links"), none.alias("core")))


def mention_pagerank(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of lower-cased accounts over the mention graph weighted by mention counts."""
    edges = (
        _mention_pairs(posts, dedupe=True)
        .where(F.col("src") != F.col("dst"))
        .groupBy("dataset_id", "src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return pagerank(edges, damping=damping).select(
        "dataset_id", F.col("node").alias("account"), "rank"
    )


def hashtag_label_propagation(posts: DataFrame) -> DataFrame:
    """Hashtag communities from the author-hashtag edge list.

    Two hashtags are close when the same authors use them. Labels travel
    hashtag -> author -> hashtag, which is label propagation over the co-use
    graph weighted by shared use, without building the co-use pairs.
    Returns (dataset_id, hashtag, community, size).
    """
    edges = (
        hashtag_occurrences(posts)
        .where(F.col("user").isNotNull())
        .select("dataset_id", F.col("hashtag").alias("item"), F.col("user").alias("context"),
                F.lit(1).cast("long").alias("weight"))
    )
    labels = bipartite_label_propagation(edges)
    sizes = labels.groupBy("dataset_id", "community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["dataset_id", "community"]).select(
        "dataset_id", F.col("item").alias("hashtag"), "community", "size"
    )


def hashtag_topic_clusters(posts: DataFrame) -> DataFrame:
    """Topics of hashtags used together in the same posts or by the same authors.

    Each hashtag links to the posts and the authors using it; a shared post
    weighs twice a shared author. Returns (dataset_id, hashtag, topic,
    topic_size, occurrences).
    """
    occ = hashtag_occurrences(posts)
    by_post = occ.where(F.col("post_id").isNotNull()).select(
        "dataset_id", F.col("hashtag").alias("item"),
        F.concat(F.lit("post:"), F.col("post_id").cast("string")).alias("context"),
        F.lit(2).cast("long").alias("weight"),
    )
    by_author = occ.where(F.col("user").isNotNull()).select(
        "dataset_id", F.col("hashtag").alias("item"),
        F.concat(F.lit("user:"), F.col("user")).alias("context"),
        F.lit(1).cast("long").alias("weight"),
    )
    labels = bipartite_label_propagation(by_post.unionByName(by_author))
    counts = occ.groupBy("dataset_id", F.col("hashtag").alias("item")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    sizes = labels.groupBy("dataset_id", "community").agg(F.count(F.lit(1)).alias("topic_size"))
    return (
        labels.join(sizes, ["dataset_id", "community"])
        .join(counts, ["dataset_id", "item"])
        .select(
            "dataset_id",
            F.col("item").alias("hashtag"),
            F.col("community").alias("topic"),
            "topic_size",
            "occurrences",
        )
    )


# --- reference SQL (DuckDB) stating what each query returns ----------------------

MENTION_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT dataset_id, {ulower('q.user.screen_name')} AS u, {ulower('m.screen_name')} AS v
  FROM posts q, unnest(q.entities.user_mentions) AS t(m)
  WHERE m.screen_name IS NOT NULL AND q.user.screen_name IS NOT NULL),
e AS (SELECT dataset_id, u, v FROM p WHERE u <> v UNION SELECT dataset_id, v, u FROM p WHERE u <> v),
n AS (SELECT dataset_id, u AS node FROM p UNION SELECT dataset_id, v FROM p),
r(dataset_id, node, reach) AS (
  SELECT dataset_id, node, node FROM n
  UNION
  SELECT r.dataset_id, r.node, e.v FROM r JOIN e ON e.dataset_id = r.dataset_id AND e.u = r.reach)
SELECT dataset_id, node AS account, min(reach COLLATE "C") AS component FROM r GROUP BY ALL
"""
