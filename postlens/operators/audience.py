"""How many different authors any set of searches reached, from stored daily summaries.

A summary is a sketch of the authors of one search on one day. Sketches of any searches
and days can be merged, so a request never reads posts, and new posts add summaries of
their own without those of older posts being read or written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.expressions import parse_post_time

#: 2^17 registers: a standard error of 0.3%, so the promised 2% are seven of them.
REGISTERS_LOG2 = 17


def author_summaries(posts: DataFrame) -> DataFrame:
    """(dataset_id, day, authors): a sketch of the authors per search and UTC day, null where a time is unreadable."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_post_time("created_at")) / 86400).cast("int"))
    return (
        posts.where(F.col("user.screen_name").isNotNull())
        .groupBy("dataset_id", day.alias("day"))
        .agg(F.hll_sketch_agg("user.screen_name", REGISTERS_LOG2).alias("authors"))
    )


def add_author_summaries(posts: DataFrame, store: str, delivery: str) -> None:
    """Store the summaries of newly delivered posts; a repeated delivery replaces its own."""
    author_summaries(posts).write.mode("overwrite").parquet(f"{store}/delivery={delivery}")


def combined_audience(summaries: DataFrame, request_datasets: DataFrame) -> DataFrame:
    """(request_id, day, authors): estimated authors of each request's searches, per day and over all (null day)."""
    daily = (
        summaries.join(request_datasets.select("request_id", "dataset_id"), "dataset_id")
        .groupBy("request_id", "day")
        .agg(F.hll_union_agg("authors").alias("authors"))
    )
    overall = daily.groupBy("request_id").agg(F.hll_union_agg("authors").alias("authors"))
    rows = daily.where(F.col("day").isNotNull()).unionByName(overall.withColumn("day", F.lit(None).cast("date")))
    return rows.select("request_id", "day", F.hll_sketch_estimate("authors").alias("authors"))


def read_author_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).drop("delivery")


# --- reference SQL (DuckDB): the exact numbers that the estimates are close to ----------

COMBINED_AUDIENCE_SQL = """
WITH picked AS (
  SELECT request_id, base_id AS dataset_id FROM compare_requests
  UNION SELECT request_id, try_cast(trim(o, E' \\t\\n\\r') AS BIGINT) FROM compare_requests, unnest(other_ids) AS t(o)
  WHERE regexp_full_match(trim(o, E' \\t\\n\\r'), '[0-9]+')),
asked AS (
  SELECT DISTINCT p.* FROM picked p JOIN compare_requests r USING (request_id)
  WHERE p.dataset_id IN (SELECT id FROM searches) AND r.base_id IN (SELECT id FROM searches)),
seen AS (
  SELECT request_id, "user".screen_name AS author,
         (try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC')::DATE AS day
  FROM posts JOIN asked USING (dataset_id) WHERE "user".screen_name IS NOT NULL)
SELECT request_id, day, count(DISTINCT author) AS authors FROM seen WHERE day IS NOT NULL GROUP BY ALL
UNION ALL
SELECT request_id, NULL, count(DISTINCT author) FROM seen GROUP BY ALL
"""
