"""Top-N lists of the summary page and the most reposted posts.

Every list gives a total order (count descending, then the key ascending in
code-point order) so results do not depend on partitioning. Ranking runs per
search after aggregation; with a literal limit Spark applies the limit inside
each partition before the shuffle (``WindowGroupLimit``), so a search with
millions of distinct keys moves only ``n`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import accounts, entities
from postlens.operators.oracle import LINES_CTE
from postlens.operators.ordering import top_n

# Page sizes of the summary page lists.
TOP_HASHTAGS = 24
TOP_MENTIONS = 24
TOP_DOMAINS = 25
TOP_URLS = 25
TOP_ACCOUNTS = 25
TOP_RETWEETS = 100


def top_entities(counts: DataFrame, key: str, n: int | None, value: str = "count") -> DataFrame:
    """The ``n`` largest rows of a count table per search, ties by key, ranked from 1."""
    return top_n(counts, n, [F.col(value).desc(), F.col(key).asc()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_hashtags(posts: DataFrame, n: int = TOP_HASHTAGS) -> DataFrame:
    return top_entities(entities.count_hashtags(posts), "hashtag", n)


def top_mentions(posts: DataFrame, n: int = TOP_MENTIONS) -> DataFrame:
    return top_entities(entities.count_mentions(posts), "screen_name", n)


def top_domains(posts: DataFrame, n: int = TOP_DOMAINS) -> DataFrame:
    return top_entities(entities.count_domains(posts), "url", n)


def top_urls(posts: DataFrame, n: int = TOP_URLS) -> DataFrame:
    return top_entities(entities.count_urls(posts), "url", n)


def top_follower_accounts(posts: DataFrame, n: int = TOP_ACCOUNTS) -> DataFrame:
    counts = accounts.count_followers(posts).where(F.col("count").isNotNull())
    return top_entities(counts, "user", n)


def top_follow_ratios(posts: DataFrame, n: int = TOP_ACCOUNTS) -> DataFrame:
    return top_entities(accounts.follow_ratio(posts), "user", n)


def retweet_sightings(posts: DataFrame) -> DataFrame:
    """First sighting of each reposted (or counted) post per search.

    Over lines with a positive ``retweet_count``, the post id is the reposted
    original's when the line is a repost, else the line's own. Each id keeps the
    count of its smallest-seq line: the first sighting, not the largest.
    """
    rs = F.col("retweeted_status")
    tweet_id = F.when(rs.isNotNull(), rs.getField("id_str")).otherwise(F.col("id_str"))
    return (
        posts.where(F.coalesce(F.col("retweet_count"), F.lit(0)) > 0)
        .select("dataset_id", "seq", "retweet_count", tweet_id.alias("tweet_id"))
        .where(F.col("tweet_id").isNotNull())
        .groupBy("dataset_id", "tweet_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("retweet_count", "seq").alias("count"),
        )
    )


def count_retweets(posts: DataFrame, k: int = TOP_RETWEETS) -> DataFrame:
    """The ``k`` most reposted posts per search by first-sighting count, ties by that seq."""
    ranked = top_n(retweet_sightings(posts), k, [F.col("count").desc(), F.col("first_seq").asc()])
    return ranked.select(
        "dataset_id", "tweet_id", "count", F.col("rank").cast("int").alias("rank")
    )


# --- reference SQL (DuckDB) stating what each query returns ----------------------


def _top_sql(counts_sql: str, key: str, n: int, value: str = "count", where: str = "") -> str:
    return f"""
WITH counts AS ({counts_sql})
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id
                               ORDER BY {value} DESC, {key} COLLATE "C" ASC)::INTEGER AS rank
  FROM counts {where})
WHERE rank <= {n}
"""


TOP_HASHTAGS_SQL = _top_sql(entities.COUNT_HASHTAGS_SQL, "hashtag", TOP_HASHTAGS)
TOP_MENTIONS_SQL = _top_sql(entities.COUNT_MENTIONS_SQL, "screen_name", TOP_MENTIONS)
TOP_DOMAINS_SQL = _top_sql(entities.COUNT_DOMAINS_SQL, "url", TOP_DOMAINS)
TOP_URLS_SQL = _top_sql(entities.COUNT_URLS_SQL, "url", TOP_URLS)
TOP_FOLLOWER_ACCOUNTS_SQL = _top_sql(
    accounts.COUNT_FOLLOWERS_SQL, "user", TOP_ACCOUNTS, where="WHERE count IS NOT NULL"
)
TOP_FOLLOW_RATIOS_SQL = _top_sql(accounts.FOLLOW_RATIO_SQL, "user", TOP_ACCOUNTS)

COUNT_RETWEETS_SQL = f"""
WITH {LINES_CTE},
s AS (
  SELECT dataset_id, seq, retweet_count,
         CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.id_str ELSE id_str END
           AS tweet_id
  FROM lines WHERE coalesce(retweet_count, 0) > 0),
firsts AS (
  SELECT dataset_id, tweet_id, min(seq) AS first_seq, arg_min(retweet_count, seq) AS count
  FROM s WHERE tweet_id IS NOT NULL GROUP BY ALL)
SELECT dataset_id, tweet_id, count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id
                               ORDER BY count DESC, first_seq ASC)::INTEGER AS rank
  FROM firsts)
WHERE rank <= {TOP_RETWEETS}
"""
