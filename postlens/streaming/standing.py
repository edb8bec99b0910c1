"""Standing searches: every saved search's dataset, kept current while posts arrive.

The stream's state holds, for each post, which terms of any search it has matched so far,
since its rows may arrive in different batches. It grows with the posts, however many
searches share a term.

A post that has matched all terms of a search joins its dataset, which keeps the newest posts
up to the search's count. Each batch publishes all datasets as one snapshot, made from the
snapshot before it. Two snapshots take turns, so a batch repeated after a stop finds the
one it started from, and storage does not grow with the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.search import find_newest, newest_matches, post_terms, search_tokens
from postlens.session import dropping_work_dirs, ensure_checkpoint_dir, path_exists
from postlens.streaming.streams import run_batches, use_rocksdb_state

LAYOUT = "search_id long, rank long, post_id long, batch long"


def read_snapshot(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """(search_id, rank, post_id): the datasets as last published, or as before a batch."""
    turns = [t for t in (0, 1) if path_exists(spark, f"{out}/datasets/turn={t}/_SUCCESS")]
    if before is not None:
        turns = [t for t in turns if t == (before - 1) % 2]
    if not turns:
        return spark.createDataFrame([], LAYOUT).drop("batch")
    rows = spark.read.schema(LAYOUT).parquet(*[f"{out}/datasets/turn={t}" for t in turns])
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(last)).drop("batch")


def run_standing_searches(posts: DataFrame, searches: DataFrame, out: str) -> DataFrame:
    """Consume what has arrived on the stream ``posts``; returns the datasets after it.

    ``out`` holds the progress, the state and the snapshots; run again with it to go on.
    """
    spark = searches.sparkSession
    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    matched = post_terms(posts, search_tokens(searches))

    def publish(batch: DataFrame, batch_id: int) -> None:
        with dropping_work_dirs(spark):
            known = read_snapshot(spark, out, batch_id).select("search_id", "post_id")
            datasets = newest_matches(known.unionByName(find_newest(batch, searches)).distinct(), searches)
            datasets.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/datasets/turn={batch_id % 2}")

    run_batches(matched, "update", publish, f"{out}/checkpoint")
    return read_snapshot(spark, out)
