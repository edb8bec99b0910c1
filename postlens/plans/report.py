"""Whole-report plans: every standard result of many searches in one run.

``full_report`` builds all result tables, each from a scan of the columns it
needs, with copied lines removed within that narrow projection; ``write_report``
writes them as one folder per result and search, and ``bundle_manifest`` lists each
search's shareable files (all but the raw post JSON) with sizes and MD5.

``search_index`` is the lookup sets the reporting site queries, and
``load_search_index`` stores them per search with occurrence counters. A
search is marked done only after its sets and counters are written, and
searches already marked are skipped, so a rerun after a stop never indexes a
search twice; writes overwrite per-search partitions, so counters are never
incremented twice either.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import (
    accounts,
    entities,
    export,
    photos,
    ranking,
    sampling,
    summary,
)
from postlens.session import ensure_checkpoint_dir
from postlens.sources.tables import write_checksums, write_per_dataset

SHOWN_RETWEETS = 12
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def full_report(
    posts: DataFrame,
    searches: DataFrame,
    fingerprints: DataFrame | None = None,
    media_files: DataFrame | None = None,
    as_of: dt.datetime | str = "1970-01-01T00:00:00Z",
) -> dict[str, DataFrame]:
    """Every standard result, keyed by result name; each table has dataset_id first.

    Each result scans only the columns it needs, so the posts are not kept in memory.
    """
    results = {
        "hashtags": entities.count_hashtags(posts),
        "mentions": entities.count_mentions(posts),
        "urls": entities.count_urls(posts),
        "domains": entities.count_domains(posts),
        "media": entities.count_media(posts),
        "edgelist_hashtags": entities.hashtag_edgelist(posts),
        "edgelist_mentions": entities.mention_edgelist(posts),
        "followers": accounts.count_followers(posts),
        "follow_ratio": accounts.follow_ratio(posts),
        "retweets": ranking.count_retweets(posts),
        "summary": summary.dataset_summary(posts, searches, as_of).withColumnRenamed("id", "dataset_id"),
        "tweet_ids": export.extract_post_ids(posts),
        "tweets_csv": export.posts_csv_export(posts),
        "tweets_json": export.export_post_json(posts),
        "sample": sampling.sample_draws(posts, searches),
    }
    if fingerprints is not None:
        # Stored once for the three results that need them.
        ensure_checkpoint_dir(posts.sparkSession)
        groups = photos.image_groups(fingerprints).checkpoint()
        results["media_groups"] = groups
        results["media_group_stats"] = photos.image_group_stats(groups, posts)
        results["index"] = search_index(posts, groups)
    if media_files is not None:
        results["media_checksums"] = photos.fetch_media_checksums(posts, media_files)
    return results


# How each result is written: format and row order within a search.
WRITE_PLAN = {
    "hashtags": ("csv", None),
    "mentions": ("csv", None),
    "urls": ("csv", None),
    "domains": ("csv", None),
    "media": ("csv", None),
    "edgelist_hashtags": ("csv", None),
    "edgelist_mentions": ("csv", None),
    "followers": ("csv", None),
    "follow_ratio": ("csv", None),
    "retweets": ("csv", ["rank"]),
    "summary": ("json", None),
    "tweet_ids": ("text", ["seq"]),
    "tweets_csv": ("csv", ["seq"]),
    "tweets_json": ("text", ["seq"]),
    "sample": ("csv", ["position"]),
    "media_group_stats": ("csv", None),
}
# Results with a writer of their own: one JSON line per photo group, one '<md5> <file>' line per photo.
WRITERS = {"media_groups": photos.write_groups_json, "media_checksums": write_checksums}
RAW_POSTS_RESULT = "tweets_json"


def write_report(results: dict[str, DataFrame], out: str) -> None:
    """Write every result under ``out/<result>/dataset_id=<id>/``.

    Most results are small tables with a file for every search, which one or a few
    tasks create one after another. So the results are written side by side.
    """
    with ThreadPoolExecutor(len(results) or 1) as pool:
        writes = [
            pool.submit(inheritable_thread_target(df.sparkSession)(_write_result), results, name, out)
            for name, df in results.items()
        ]
    for write in writes:
        write.result()


def _write_result(results: dict[str, DataFrame], name: str, out: str) -> None:
    df = results[name]
    if name in WRITERS:
        WRITERS[name](df, f"{out}/{name}")
        return
    fmt, order = WRITE_PLAN.get(name, ("csv", None))
    if name == "retweets":
        df = df.select("dataset_id", "rank", "tweet_id", "count")
    elif name == "tweet_ids":
        df = df.select("dataset_id", "seq", F.coalesce("id_str", F.lit("")).alias("value"))
    elif name == "tweets_json":
        df = df.select("dataset_id", "seq", F.col("json").alias("value"))
    elif name == "summary":  # the folder's name takes the partition column out of the file
        df = df.select("dataset_id", F.col("dataset_id").alias("id"), *df.columns[1:])
    elif name == "tweets_csv":
        export.write_posts_csv(df, f"{out}/{name}")
        return
    elif name == "sample":
        df = df.select("dataset_id", "seq", "position").join(results["tweets_csv"], ["dataset_id", "seq"])
        df = df.select("dataset_id", "position", *export.FLAT_COLUMNS)
    if order:
        keys = ["dataset_id", *order]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        df = df.drop("seq") if fmt == "text" else df
        df = df.drop("rank") if name == "retweets" else df
        df = df.drop("position") if name == "sample" else df
    write_per_dataset(df, f"{out}/{name}", fmt=fmt, presorted=bool(order))


def _report_files(spark: SparkSession, report_root: str, results: str = "*") -> DataFrame:
    """The part files of a report's results, as Spark's binary files.

    The folders of all searches are named to Spark at once, so it lists them in one job
    instead of one for each result. Starting a task takes far longer than listing a folder
    of a few files, so each task lists many folders rather than one.
    """
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 8 * spark.sparkContext.defaultParallelism)
    try:
        return (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
            .load(f"{report_root}/{results}/*")
        )
    finally:
        spark.conf.set(LISTING_TASKS, tasks)


def written_files(spark: SparkSession, report_root: str) -> DataFrame:
    """(dataset_id, result, files, bytes): what ``write_report`` left; no file is opened."""
    return (
        _report_files(spark, report_root).groupBy(
            F.regexp_extract("path", r"/dataset_id=(-?[0-9]+)/", 1).cast("long").alias("dataset_id"),
            F.regexp_extract("path", r"/([^/]+)/dataset_id=-?[0-9]+/[^/]+$", 1).alias("result"),
        )
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    )


def bundle_manifest(spark: SparkSession, report_root: str) -> DataFrame:
    """Each search's shareable files with size and MD5; the raw post JSON is not read."""
    shareable = [r for r in (*WRITE_PLAN, *WRITERS, "index") if r != RAW_POSTS_RESULT]
    files = _report_files(spark, report_root, "{" + ",".join(shareable) + "}")
    rel = F.regexp_extract("path", r"/([^/]+)/dataset_id=(-?[0-9]+)/([^/]+)$", 0)
    return (
        files.select(
            F.regexp_extract("path", r"/([^/]+)/dataset_id=-?[0-9]+/[^/]+$", 1).alias("result"),
            F.regexp_extract("path", r"/dataset_id=(-?[0-9]+)/", 1).cast("long").alias("dataset_id"),
            rel.alias("file"),
            F.col("length").alias("bytes"),
            F.md5("content").alias("md5"),
        )
        .select("dataset_id", "result", "file", "bytes", "md5")
    )


def summary_page_data(posts: DataFrame, searches: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Everything each search's summary page shows, as (dataset_id, section, rank, key, value).

    Sections: the catalog row, the six top lists, the ten largest image
    groups, the shown reposts and the standard sample.
    """

    def section(df: DataFrame, name: str, key: str, value: str) -> DataFrame:
        return df.select(
            "dataset_id",
            F.lit(name).alias("section"),
            F.col("rank").cast("int").alias("rank"),
            F.col(key).cast("string").alias("key"),
            F.col(value).cast("string").alias("value"),
        )

    catalog_row = searches.select(
        F.col("id").alias("dataset_id"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v"))
                    for c in ("text", "date_path", "user", "status", "created", "published", "count")
                ]
            )
        ).alias("kv"),
    ).select("dataset_id", F.lit("catalog").alias("section"), F.lit(None).cast("int").alias("rank"),
             F.col("kv.k").alias("key"), F.col("kv.v").alias("value"))
    stats = photos.image_group_stats(photos.image_groups(fingerprints), posts)
    retweets = ranking.count_retweets(posts).where(F.col("rank") <= SHOWN_RETWEETS)
    sample = sampling.sample_draws(posts, searches).withColumn("rank", F.col("position") + 1)
    parts = [
        catalog_row,
        section(ranking.top_hashtags(posts), "top_hashtags", "hashtag", "count"),
        section(ranking.top_mentions(posts), "top_mentions", "screen_name", "count"),
        section(ranking.top_domains(posts), "top_domains", "url", "count"),
        section(ranking.top_urls(posts), "top_urls", "url", "count"),
        section(ranking.top_follower_accounts(posts), "top_followers", "user", "count"),
        section(ranking.top_follow_ratios(posts), "top_follow_ratios", "user", "count"),
        section(photos.top_image_groups(stats), "image_groups", "file", "total"),
        section(retweets, "retweets", "tweet_id", "count"),
        section(sample, "sample", "seq", "id_str"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_index(posts: DataFrame, photo_groups: DataFrame) -> DataFrame:
    """(dataset_id, kind, name, member): the per-search lookup sets, members as strings."""
    post = entities.distinct_posts(posts).select(
        "dataset_id", F.lit("post").alias("kind"), F.lit("").alias("name"),
        F.col("post_id").cast("string").alias("member"),
    )
    tag = entities.hashtag_index(posts).select(
        "dataset_id", F.lit("hashtag").alias("kind"), F.col("hashtag").alias("name"),
        F.col("post_id").cast("string").alias("member"),
    )
    mention = entities.mention_index(posts).select(
        "dataset_id", F.lit("mention").alias("kind"), F.col("screen_name").alias("name"),
        F.col("post_id").cast("string").alias("member"),
    )
    photo = entities.photo_index(posts).select(
        "dataset_id", F.lit("photo").alias("kind"), F.col("photo_id").alias("name"),
        F.col("post_id").cast("string").alias("member"),
    )
    match = photos.photo_matches(photo_groups).select(
        "dataset_id", F.lit("photomatch").alias("kind"), F.col("photo_id").alias("name"),
        F.col("match_id").alias("member"),
    )
    return post.unionByName(tag).unionByName(mention).unionByName(photo).unionByName(match)


def index_counters(posts: DataFrame) -> DataFrame:
    """(dataset_id, kind, name, count): occurrence counters for hashtags, mentions and photos."""
    shared = posts
    tags = entities.count_hashtags(shared).select(
        "dataset_id", F.lit("hashtag").alias("kind"), F.col("hashtag").alias("name"), "count"
    )
    mentions = entities.count_mentions(shared).select(
        "dataset_id", F.lit("mention").alias("kind"), F.col("screen_name").alias("name"), "count"
    )
    pics = entities.photo_counts(shared).select(
        "dataset_id", F.lit("photo").alias("kind"), F.col("photo_id").alias("name"), "count"
    )
    return tags.unionByName(mentions).unionByName(pics)


def load_search_index(spark: SparkSession, posts: DataFrame, fingerprints: DataFrame, store: str) -> DataFrame:
    """Store the index and counters of searches not yet indexed; return the searches loaded now."""
    done_path = f"{store}/indexed"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(done_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    todo = posts.select("dataset_id").distinct()
    if fs.exists(path):
        todo = todo.join(spark.read.parquet(done_path), "dataset_id", "left_anti")
    todo = todo.cache()
    pending_posts = posts.join(todo, "dataset_id", "left_semi")
    pending_fp = fingerprints.join(todo, "dataset_id", "left_semi")
    for name, df in (
        ("sets", search_index(pending_posts, photos.image_groups(pending_fp))),
        ("counters", index_counters(pending_posts)),
    ):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "dataset_id"
        ).parquet(f"{store}/{name}")
    todo.write.mode("append").parquet(done_path)
    return todo


# --- reference SQL (DuckDB) stating what the index holds -------------------------

POPULATE_SEARCH_INDEX_SQL = f"""
SELECT dataset_id, 'post' AS kind, '' AS name, post_id::VARCHAR AS member
FROM ({entities.DISTINCT_POSTS_SQL})
UNION
SELECT dataset_id, 'hashtag', hashtag, post_id::VARCHAR FROM ({entities.HASHTAG_INDEX_SQL})
UNION
SELECT dataset_id, 'mention', screen_name, post_id::VARCHAR FROM ({entities.MENTION_INDEX_SQL})
UNION
SELECT dataset_id, 'photo', photo_id, post_id::VARCHAR FROM ({entities.PHOTO_INDEX_SQL})
UNION
SELECT dataset_id, 'photomatch', photo_id, match_id FROM ({photos.PHOTO_MATCHES_SQL})
"""
