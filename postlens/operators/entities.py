"""Entity counts, edge lists, photo references and inverted indexes.

Each operator takes the stored posts table and works on every search at once,
keyed by ``dataset_id``. Counts are occurrences over collected lines (a tag used
twice in one post counts twice; the same post at another position counts
again), so they de-duplicate copies of a line first. Set-valued results
(indexes, distinct posts) need no de-duplication: copies add nothing to a set.

Explodes reach a single nested leaf (``entities.hashtags.text``), so the
Parquet scan reads only that leaf. Aggregations are hash aggregations with a
map-side partial stage, which also absorbs very frequent tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.expressions import photo_id, url_authority, url_file
from postlens.operators.oracle import AUTHORITY_RE, LINES_CTE, ulower, url_file_sql
from postlens.operators.ordering import lines

def author():
    """The post author's screen name as written."""
    return F.col("user.screen_name")


# --- unnested occurrences -------------------------------------------------------


def _context(context: bool) -> list:
    return [F.col("id").alias("post_id"), author().alias("user")] if context else []


def hashtag_occurrences(posts: DataFrame, dedupe: bool = True, context: bool = True) -> DataFrame:
    """(dataset_id, seq, post_id, user, tag, hashtag) per hashtag entry with non-null text.

    ``context=False`` leaves out post_id and user, so de-duplicating lines
    shuffles only the tags.
    """
    cols = [*_context(context), F.col("entities.hashtags.text").alias("tags")]
    src = lines(posts, *cols) if dedupe else posts.select("dataset_id", "seq", *cols)
    keep = ["post_id", "user"] if context else []
    return (
        src.select("dataset_id", "seq", *keep, F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .withColumn("hashtag", F.lower("tag"))
    )


def mention_occurrences(posts: DataFrame, dedupe: bool = True, context: bool = True) -> DataFrame:
    """(dataset_id, seq, post_id, user, mentioned) per mention with non-null name."""
    cols = [*_context(context), F.col("entities.user_mentions.screen_name").alias("names")]
    src = lines(posts, *cols) if dedupe else posts.select("dataset_id", "seq", *cols)
    keep = ["post_id", "user"] if context else []
    return src.select(
        "dataset_id", "seq", *keep, F.explode("names").alias("mentioned")
    ).where(F.col("mentioned").isNotNull())


def url_occurrences(posts: DataFrame, dedupe: bool = True) -> DataFrame:
    """(dataset_id, url) per URL entry with non-null expanded_url."""
    cols = [F.col("entities.urls.expanded_url").alias("urls")]
    src = lines(posts, *cols) if dedupe else posts.select("dataset_id", "seq", *cols)
    return src.select("dataset_id", F.explode("urls").alias("url")).where(F.col("url").isNotNull())


def photo_refs(posts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every photo reference of every line: post_id, url, stored file and photo id.

    Photo entries are media entries whose type is exactly 'photo' with a
    non-null ``media_url``; a null media list has none.
    """
    media = F.arrays_zip(
        F.col("entities.media.type").alias("type"),
        F.col("entities.media.media_url").alias("media_url"),
    )
    cols = [F.col("id").alias("post_id"), media.alias("media")]
    src = lines(posts, *cols) if dedupe else posts.select("dataset_id", "seq", *cols)
    return (
        src.select("dataset_id", "seq", "post_id", F.explode("media").alias("m"))
        .where((F.col("m.type") == "photo") & F.col("m.media_url").isNotNull())
        .select(
            "dataset_id",
            "seq",
            "post_id",
            F.col("m.media_url").alias("url"),
            url_file("m.media_url").alias("file"),
        )
        .withColumn("photo_id", photo_id("file"))
    )


# --- count tables ---------------------------------------------------------------


def count_hashtags(posts: DataFrame) -> DataFrame:
    """Occurrences per lower-cased hashtag: (dataset_id, hashtag, count)."""
    return hashtag_occurrences(posts, context=False).groupBy("dataset_id", "hashtag").agg(
        F.count(F.lit(1)).alias("count")
    )


def count_mentions(posts: DataFrame) -> DataFrame:
    """Occurrences per lower-cased mentioned account: (dataset_id, screen_name, count)."""
    return (
        mention_occurrences(posts, context=False)
        .groupBy("dataset_id", F.lower("mentioned").alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_urls(posts: DataFrame) -> DataFrame:
    """Occurrences per exact expanded URL: (dataset_id, url, count)."""
    return url_occurrences(posts).groupBy("dataset_id", "url").agg(F.count(F.lit(1)).alias("count"))


def count_domains(posts: DataFrame) -> DataFrame:
    """Occurrences per lower-cased URL authority; the key column is named ``url``."""
    return (
        url_occurrences(posts)
        .groupBy("dataset_id", url_authority("url").alias("url"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_media(posts: DataFrame) -> DataFrame:
    """Photo occurrences per media URL with the file it is stored under."""
    return (
        photo_refs(posts)
        .groupBy("dataset_id", "url", "file")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def photo_counts(posts: DataFrame) -> DataFrame:
    """Photo occurrences per photo id, merging URLs that share a file stem."""
    return photo_refs(posts).groupBy("dataset_id", "photo_id").agg(F.count(F.lit(1)).alias("count"))


# --- edge lists -----------------------------------------------------------------


def hashtag_edgelist(posts: DataFrame) -> DataFrame:
    """Author-to-hashtag edges, one per hashtag entry (author case kept, tag lower-cased)."""
    return (
        hashtag_occurrences(posts)
        .where(F.col("user").isNotNull())
        .select("dataset_id", "user", "hashtag")
    )


def mention_edgelist(posts: DataFrame) -> DataFrame:
    """Author-to-mentioned-account edges, one per mention, both ends as written."""
    return (
        mention_occurrences(posts)
        .where(F.col("user").isNotNull())
        .select("dataset_id", F.col("user").alias("from_user"), F.col("mentioned").alias("to_user"))
    )


# --- sets and inverted indexes --------------------------------------------------


def distinct_posts(posts: DataFrame) -> DataFrame:
    """The set of distinct non-null post ids of each search."""
    return (
        posts.select("dataset_id", F.col("id").alias("post_id"))
        .where(F.col("post_id").isNotNull())
        .distinct()
    )


def hashtag_index(posts: DataFrame) -> DataFrame:
    """Lower-cased hashtag -> distinct posts using it, per search."""
    return (
        hashtag_occurrences(posts, dedupe=False)
        .where(F.col("post_id").isNotNull())
        .select("dataset_id", "hashtag", "post_id")
        .distinct()
    )


def mention_index(posts: DataFrame) -> DataFrame:
    """Lower-cased mentioned account -> distinct posts mentioning it, per search."""
    return (
        mention_occurrences(posts, dedupe=False)
        .where(F.col("post_id").isNotNull())
        .select("dataset_id", F.lower("mentioned").alias("screen_name"), "post_id")
        .distinct()
    )


def photo_index(posts: DataFrame) -> DataFrame:
    """Photo id -> distinct posts showing it, per search."""
    return (
        photo_refs(posts, dedupe=False)
        .where(F.col("post_id").isNotNull())
        .select("dataset_id", "photo_id", "post_id")
        .distinct()
    )


# --- hashtag reach and lookup ---------------------------------------------------


def hashtag_user_reach(posts: DataFrame) -> DataFrame:
    """Per search and hashtag: occurrences, distinct authors and distinct posts."""
    return hashtag_occurrences(posts).groupBy("dataset_id", "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("user").alias("users"),
        F.countDistinct("post_id").alias("posts"),
    )


def posts_for_hashtag(posts: DataFrame, tag: str) -> DataFrame:
    """Posts of every search carrying ``tag`` (case ignored) with their first line's text."""
    wanted = F.lower(F.lit(tag))
    hit = F.exists(F.col("entities.hashtags.text"), lambda t: F.lower(t) == wanted)
    return (
        posts.where(F.col("id").isNotNull() & hit)
        .groupBy("dataset_id", F.col("id").alias("post_id"))
        .agg(F.min("seq").alias("first_seq"), F.min_by("text", "seq").alias("text"))
    )


# --- reference SQL (DuckDB) stating what each query returns ----------------------

_TAG = ulower("h.text")
_MENTION = ulower("m.screen_name")
_PHOTOS = f"""photos AS (
  SELECT l.dataset_id, l.seq, l.id AS post_id, md.media_url AS url,
         {url_file_sql('md.media_url')} AS file
  FROM lines l, unnest(l.entities.media) AS t(md)
  WHERE md.type = 'photo' AND md.media_url IS NOT NULL)"""

COUNT_HASHTAGS_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, {_TAG} AS hashtag, count(*)::BIGINT AS count
FROM lines l, unnest(l.entities.hashtags) AS t(h)
WHERE h.text IS NOT NULL
GROUP BY ALL
"""

COUNT_MENTIONS_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, {_MENTION} AS screen_name, count(*)::BIGINT AS count
FROM lines l, unnest(l.entities.user_mentions) AS t(m)
WHERE m.screen_name IS NOT NULL
GROUP BY ALL
"""

COUNT_URLS_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, u.expanded_url AS url, count(*)::BIGINT AS count
FROM lines l, unnest(l.entities.urls) AS t(u)
WHERE u.expanded_url IS NOT NULL
GROUP BY ALL
"""

COUNT_DOMAINS_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, lower(regexp_extract(u.expanded_url, '{AUTHORITY_RE}', 1)) AS url,
       count(*)::BIGINT AS count
FROM lines l, unnest(l.entities.urls) AS t(u)
WHERE u.expanded_url IS NOT NULL
GROUP BY ALL
"""

COUNT_MEDIA_SQL = f"""
WITH {LINES_CTE}, {_PHOTOS}
SELECT dataset_id, url, file, count(*)::BIGINT AS count FROM photos GROUP BY ALL
"""

PHOTO_COUNTS_SQL = f"""
WITH {LINES_CTE}, {_PHOTOS}
SELECT dataset_id, split_part(file, '.', 1) AS photo_id, count(*)::BIGINT AS count
FROM photos GROUP BY ALL
"""

PHOTO_REFS_SQL = f"""
WITH {LINES_CTE}, {_PHOTOS}
SELECT dataset_id, seq, post_id, url, file, split_part(file, '.', 1) AS photo_id FROM photos
"""

HASHTAG_EDGELIST_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, l.user.screen_name AS user, {_TAG} AS hashtag
FROM lines l, unnest(l.entities.hashtags) AS t(h)
WHERE h.text IS NOT NULL AND l.user.screen_name IS NOT NULL
"""

MENTION_EDGELIST_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, l.user.screen_name AS from_user, m.screen_name AS to_user
FROM lines l, unnest(l.entities.user_mentions) AS t(m)
WHERE m.screen_name IS NOT NULL AND l.user.screen_name IS NOT NULL
"""

DISTINCT_POSTS_SQL = """
SELECT DISTINCT dataset_id, id AS post_id FROM posts WHERE id IS NOT NULL
"""

HASHTAG_INDEX_SQL = f"""
SELECT DISTINCT dataset_id, {_TAG} AS hashtag, p.id AS post_id
FROM posts p, unnest(p.entities.hashtags) AS t(h)
WHERE h.text IS NOT NULL AND p.id IS NOT NULL
"""

MENTION_INDEX_SQL = f"""
SELECT DISTINCT dataset_id, {_MENTION} AS screen_name, p.id AS post_id
FROM posts p, unnest(p.entities.user_mentions) AS t(m)
WHERE m.screen_name IS NOT NULL AND p.id IS NOT NULL
"""

PHOTO_INDEX_SQL = f"""
WITH {LINES_CTE}, {_PHOTOS}
SELECT DISTINCT dataset_id, split_part(file, '.', 1) AS photo_id, post_id
FROM photos WHERE post_id IS NOT NULL
"""

HASHTAG_USER_REACH_SQL = f"""
WITH {LINES_CTE}
SELECT dataset_id, {_TAG} AS hashtag, count(*)::BIGINT AS occurrences,
       count(DISTINCT l.user.screen_name)::BIGINT AS users,
       count(DISTINCT l.id)::BIGINT AS posts
FROM lines l, unnest(l.entities.hashtags) AS t(h)
WHERE h.text IS NOT NULL
GROUP BY ALL
"""


def posts_for_hashtag_sql(tag: str) -> str:
    """Reference SQL for ``posts_for_hashtag`` with a literal tag."""
    quoted = tag.replace("'", "''")
    return f"""
WITH hits AS (
  SELECT p.dataset_id, p.id AS post_id, p.seq, p.text FROM posts p
  WHERE p.id IS NOT NULL
    AND len(list_filter(p.entities.hashtags,
            lambda h: {ulower('h.text')} = {ulower(f"'{quoted}'")})) > 0)
SELECT dataset_id, post_id, min(seq) AS first_seq, arg_min_null(text, seq) AS text
FROM hits GROUP BY ALL
"""
