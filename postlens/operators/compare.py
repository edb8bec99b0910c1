"""Comparing searches: hashtag counts side by side, and post overlap between searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.expressions import strip_space
from postlens.operators.entities import COUNT_HASHTAGS_SQL, count_hashtags
from postlens.operators.ordering import dense_position
from postlens.session import ensure_checkpoint_dir


def request_datasets(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """(request_id, dataset_id, is_base) for each comparison request.

    A request's datasets are its base id, then each other id that, trimmed, is
    a run of ASCII digits; repeats collapse and ids absent from the catalog are
    dropped. A request whose base is not catalogued gives nothing.
    """
    known = searches.select(F.col("id").alias("dataset_id")).distinct()
    others = requests.select(
        "request_id", F.explode("other_ids").alias("raw")
    ).select(
        "request_id",
        F.when(
            strip_space("raw").rlike("^[0-9]+$"), strip_space("raw").try_cast("long")
        ).alias("dataset_id"),
        F.lit(False).alias("is_base"),
    )
    base = requests.select(
        "request_id", F.col("base_id").alias("dataset_id"), F.lit(True).alias("is_base")
    )
    picked = (
        base.unionByName(others)
        .where(F.col("dataset_id").isNotNull())
        .groupBy("request_id", "dataset_id")
        .agg(F.max("is_base").alias("is_base"))
        .join(known, "dataset_id", "left_semi")
    )
    has_base = picked.where("is_base").select("request_id")
    return picked.join(has_base, "request_id", "left_semi")


def compare_hashtags(posts: DataFrame, searches: DataFrame, requests: DataFrame) -> DataFrame:
    """Hashtag counts of each request's datasets side by side, zeros for gaps, ranked by the base.

    Long form (request_id, hashtag, dataset_id, count, base_count, rank); pivot
    it on dataset_id for the page's wide table. Counts are aggregated once per
    search and shared by every request naming it.
    """
    ds = request_datasets(requests, searches)
    ensure_checkpoint_dir(posts.sparkSession)
    asked = posts.join(ds.select("dataset_id").distinct(), "dataset_id", "left_semi")
    # Stored once: the counts are needed for the ranks and again for the grid.
    hits = count_hashtags(asked).join(ds, "dataset_id").checkpoint()
    tags = hits.groupBy("request_id", "hashtag").agg(
        F.coalesce(F.sum(F.when(F.col("is_base"), F.col("count"))), F.lit(0))
        .cast("long")
        .alias("base_count")
    )
    # A request naming a large search has many tags; number them without
    # sorting a request inside one task.
    ranked = dense_position(
        tags, ["request_id"], [F.col("base_count").desc(), F.col("hashtag")], "position"
    ).select("request_id", "hashtag", "base_count", (F.col("position") + 1).cast("int").alias("rank"))
    grid = ranked.join(ds.select("request_id", "dataset_id"), "request_id")
    return grid.join(
        hits.select("request_id", "dataset_id", "hashtag", "count"),
        ["request_id", "dataset_id", "hashtag"],
        "left",
    ).select(
        "request_id",
        "hashtag",
        "dataset_id",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "base_count",
        "rank",
    )


def comparison_table(compared: DataFrame, request_id: int, base_id: int) -> DataFrame:
    """One request's comparison as the page's wide table: a count column per search.

    A request names few searches, so the pivot values are listed up front (no
    extra pass to discover them); the base search's column comes first.
    """
    one = compared.where(F.col("request_id") == F.lit(request_id))
    others = sorted(
        r.dataset_id for r in one.select("dataset_id").distinct().collect() if r.dataset_id != base_id
    )
    ids = [base_id, *others]
    wide = one.groupBy("hashtag", "rank").pivot("dataset_id", ids).agg(F.first("count"))
    return wide.select(
        "rank", "hashtag", *[F.col(str(i)).alias(f"count_{i}") for i in ids]
    ).orderBy("rank")


def dataset_overlap(posts: DataFrame) -> DataFrame:
    """Shared distinct posts and Jaccard index for every two searches that share a post.

    Posts are first grouped by the exact set of searches holding them, and the
    pairs are expanded per distinct set with its post count. The pairs are pairs
    of catalogued searches, never pairs of posts, so the expansion is bounded by
    the catalog, and a post held by many searches is counted once per set.
    """
    held = posts.select("dataset_id", "id").where(F.col("id").isNotNull()).distinct()
    sizes = held.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("size"))
    signatures = (
        held.groupBy("id")
        .agg(F.array_sort(F.collect_list("dataset_id")).alias("sig"))
        .where(F.size("sig") > 1)
        .groupBy("sig")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        signatures.select("n", F.posexplode("sig").alias("i", "a"), "sig")
        .select("n", "a", F.explode(F.slice("sig", F.col("i") + 2, F.size("sig"))).alias("b"))
        .groupBy(F.col("a").alias("dataset_a"), F.col("b").alias("dataset_b"))
        .agg(F.sum("n").alias("shared"))
    )
    sa = sizes.select(F.col("dataset_id").alias("dataset_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("dataset_id").alias("dataset_b"), F.col("size").alias("size_b"))
    return (
        pairs.join(sa, "dataset_a")
        .join(sb, "dataset_b")
        .select(
            "dataset_a",
            "dataset_b",
            F.col("shared").cast("long").alias("shared"),
            F.col("size_a").cast("long").alias("size_a"),
            F.col("size_b").cast("long").alias("size_b"),
            (
                F.col("shared").cast("double")
                / (F.col("size_a") + F.col("size_b") - F.col("shared")).cast("double")
            ).alias("jaccard"),
        )
    )


# --- reference SQL (DuckDB) stating what each query returns ----------------------

COMPARE_HASHTAGS_SQL = f"""
WITH counts AS ({COUNT_HASHTAGS_SQL}),
raw AS (
  SELECT request_id, base_id AS dataset_id, true AS is_base FROM compare_requests
  UNION ALL
  SELECT request_id, TRY_CAST(regexp_replace(o, '^\\s+|\\s+$', '', 'g') AS BIGINT), false
  FROM compare_requests, unnest(other_ids) AS t(o)
  WHERE regexp_full_match(regexp_replace(o, '^\\s+|\\s+$', '', 'g'), '[0-9]+')),
ds AS (
  SELECT request_id, dataset_id, bool_or(is_base) AS is_base FROM raw
  WHERE dataset_id IN (SELECT id FROM searches) GROUP BY ALL),
req AS (SELECT request_id FROM ds WHERE is_base),
ds2 AS (SELECT * FROM ds WHERE request_id IN (SELECT request_id FROM req)),
hits AS (SELECT ds2.request_id, ds2.dataset_id, ds2.is_base, c.hashtag, c.count
         FROM ds2 JOIN counts c USING (dataset_id)),
tags AS (SELECT request_id, hashtag,
                coalesce(sum(count) FILTER (WHERE is_base), 0)::BIGINT AS base_count
         FROM hits GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id
                                        ORDER BY base_count DESC, hashtag COLLATE "C")::INTEGER AS rank
           FROM tags)
SELECT r.request_id, r.hashtag, d.dataset_id, coalesce(h.count, 0)::BIGINT AS count,
       r.base_count, r.rank
FROM ranked r JOIN ds2 d USING (request_id)
LEFT JOIN hits h ON h.request_id = r.request_id AND h.dataset_id = d.dataset_id
                 AND h.hashtag = r.hashtag
"""

DATASET_OVERLAP_SQL = """
WITH held AS (SELECT DISTINCT dataset_id, id FROM posts WHERE id IS NOT NULL),
sizes AS (SELECT dataset_id, count(*) AS size FROM held GROUP BY ALL),
pairs AS (SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, count(*) AS shared
          FROM held a JOIN held b ON a.id = b.id AND a.dataset_id < b.dataset_id GROUP BY ALL)
SELECT dataset_a, dataset_b, shared::BIGINT AS shared, sa.size::BIGINT AS size_a,
       sb.size::BIGINT AS size_b, shared::DOUBLE / (sa.size + sb.size - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.dataset_id = dataset_a JOIN sizes sb ON sb.dataset_id = dataset_b
"""
