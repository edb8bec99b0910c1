"""How accounts and hashtags act together: co-used tags, repost cascades, coordination, sharing.

All results are keyed by search (``dataset_id``). Repeated rows never change a
result: posts and reposts are sets of ids, and lines are de-duplicated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.expressions import parse_post_time
from postlens.operators.entities import HASHTAG_INDEX_SQL, author, hashtag_index
from postlens.operators.oracle import ulower
from postlens.operators.ordering import lines, top_n
from postlens.session import ensure_checkpoint_dir

# Two reposts of one original within this many seconds count as coordinated.
REPOST_WINDOW = 3600
# Accounts must share this many originals to be reported.
MIN_SHARED = 2


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Hashtags used together in posts: (dataset_id, tag_a, tag_b, posts, posts_a, posts_b, jaccard).

    Pairs are formed inside each post's own sorted tag set, so no join matches
    the posts of a popular tag with each other.
    """
    index = hashtag_index(posts)
    used = index.groupBy("dataset_id", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    tags = index.groupBy("dataset_id", "post_id").agg(F.array_sort(F.collect_set("hashtag")).alias("tags"))
    together = (
        tags.where(F.size("tags") > 1)
        .select("dataset_id", "tags", F.posexplode("tags").alias("at", "tag_a"))
        .select("dataset_id", "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
        .groupBy("dataset_id", "tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    for side in ("a", "b"):
        sizes = used.select("dataset_id", F.col("hashtag").alias(f"tag_{side}"), F.col("n").alias(f"posts_{side}"))
        together = together.join(sizes, ["dataset_id", f"tag_{side}"])
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    return together.select(
        "dataset_id", "tag_a", "tag_b", "posts", "posts_a", "posts_b", (F.col("posts") / either).alias("jaccard")
    )


def _reposts(posts: DataFrame, *cols: Column | str) -> DataFrame:
    original = F.col("retweeted_status.id_str")
    return posts.where(original.isNotNull()).select(
        "dataset_id", original.alias("original_id"), parse_post_time("created_at").alias("at"), *cols
    )


def repost_cascades(posts: DataFrame) -> DataFrame:
    """How each original spread: its author, reposts, accounts, and first, middle and last time.

    Times are counted per second before they are put in order, so the order of
    a much reposted original covers the seconds it was reposted in, not its reposts.
    """
    key = ["dataset_id", "original_id"]
    rows = _reposts(
        posts.where(F.col("id").isNotNull()), "id", "seq", author().alias("account"),
        F.col("retweeted_status.user.screen_name").alias("original_author"),
    )
    named = F.when(F.col("original_author").isNotNull(), F.struct("seq", "original_author"))
    accounts = (
        rows.groupBy(*key, "account").agg(F.min(named).alias("named"))
        .groupBy(*key).agg(F.min("named")["original_author"].alias("original_author"), F.count("account").alias("accounts"))
    )
    seconds = (
        rows.groupBy(*key, "id").agg(F.min("at").alias("at"))
        .groupBy(*key, "at").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("timed", F.when(F.col("at").isNotNull(), F.col("n")).otherwise(0))
    )
    group = Window.partitionBy(*key)
    half = F.col("upto") * 2 >= F.col("all")
    times = (
        seconds.withColumn("upto", F.sum("timed").over(group.orderBy("at")))
        .withColumn("all", F.sum("timed").over(group))
        .groupBy(*key)
        .agg(F.sum("n").alias("reposts"), F.min("at").alias("first_at"), F.min(F.when(half, F.col("at"))).alias("half_at"), F.max("at").alias("last_at"))
    )
    return times.join(accounts, key).select(
        *key, "original_author", "reposts", "accounts", "first_at", "half_at", "last_at"
    )


def coordinated_reposts(posts: DataFrame, window: int = REPOST_WINDOW, min_shared: int = MIN_SHARED) -> DataFrame:
    """Pairs of accounts that reposted ``min_shared`` originals within ``window`` seconds of each other.

    Reposts meet in cells of time as wide as the window, each reaching into the
    cells beside its own. Accounts with fewer reposted originals than
    ``min_shared`` cannot qualify and leave before the join.

    A viral original would pair all accounts that reposted it. But of ``min_shared``
    shared originals at least one is outside the ``min_shared - 1`` most reposted ones
    of the search, so pairs are found without those, which are then looked up for the
    found pairs alone.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    reposts = (
        _reposts(posts, F.lower(author()).alias("account"))
        .where(F.col("account").isNotNull() & F.col("at").isNotNull())
        .withColumn("at", F.unix_seconds("at"))
        .distinct()
    )
    active = (
        reposts.select("dataset_id", "account", "original_id").distinct()
        .groupBy("dataset_id", "account").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_shared)
    )
    width = max(1, window)
    reposts = (
        reposts.join(active, ["dataset_id", "account"], "left_semi")
        .withColumn("cell", F.floor(F.col("at") / width))
        .checkpoint()
    )
    original = ["dataset_id", "original_id"]
    sizes = reposts.groupBy(*original).agg(F.count(F.lit(1)).alias("n"))
    viral = top_n(sizes, min_shared - 1, [F.desc("n"), F.col("original_id")]).select(*original)
    pair = ["dataset_id", "account_a", "account_b"]

    def shared(rows: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
        """(*pair, shared): originals among ``rows`` that two accounts, or the given pairs, share."""
        first = rows.withColumnRenamed("account", "account_a")
        second = rows.select(
            *original, F.col("account").alias("account_b"), F.col("at").alias("at_b"),
            F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell"),
        )
        on = [*original, "cell"]
        if pairs is not None:
            first, on = first.join(pairs.select(*pair), ["dataset_id", "account_a"]), [*on, "account_b"]
        return (
            first.join(second, on)
            .where((F.col("account_a") < F.col("account_b")) & (F.abs(F.col("at") - F.col("at_b")) <= window))
            .select(*pair, "original_id").distinct()
            .groupBy(*pair).agg(F.count(F.lit(1)).alias("shared"))
        )

    found = shared(reposts.join(viral, original, "left_anti")).checkpoint()
    more = shared(reposts.join(viral, original, "left_semi"), found)
    return (
        found.unionByName(more)
        .groupBy(*pair).agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= min_shared)
    )


def pseudonym(name: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the lower-cased name, in hex; null stays null.

    The secret's padded forms are part of the query plan, so keep plans and event
    logs of the export as private as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.lower(name).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymised_export(posts: DataFrame, secret: str) -> DataFrame:
    """Who interacts with whom, one row per line, every account name replaced by its pseudonym."""
    names = F.filter("entities.user_mentions.screen_name", lambda n: n.isNotNull())
    return lines(
        posts,
        pseudonym(author(), secret).alias("author"),
        pseudonym(F.col("in_reply_to_screen_name"), secret).alias("reply_to"),
        pseudonym(F.col("retweeted_status.user.screen_name"), secret).alias("repost_of"),
        F.array_join(F.transform(names, lambda n: pseudonym(n, secret)), " ").alias("mentions"),
        "created_at", "lang", "favorite_count", "retweet_count",
    )


# --- reference SQL (DuckDB) stating what each query returns ----------------------

HASHTAG_COOCCURRENCE_SQL = f"""
WITH idx AS ({HASHTAG_INDEX_SQL}),
n AS (SELECT dataset_id, hashtag, count(*) AS n FROM idx GROUP BY ALL),
p AS (SELECT a.dataset_id, a.hashtag AS tag_a, b.hashtag AS tag_b, count(*)::BIGINT AS posts
      FROM idx a JOIN idx b ON a.dataset_id = b.dataset_id AND a.post_id = b.post_id AND a.hashtag < b.hashtag
      GROUP BY ALL)
SELECT p.*, na.n::BIGINT AS posts_a, nb.n::BIGINT AS posts_b, p.posts / (na.n + nb.n - p.posts)::DOUBLE AS jaccard
FROM p JOIN n na ON na.dataset_id = p.dataset_id AND na.hashtag = tag_a
       JOIN n nb ON nb.dataset_id = p.dataset_id AND nb.hashtag = tag_b
"""

_TIME = "try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')"

REPOST_CASCADES_SQL = f"""
WITH r AS (
  SELECT dataset_id, seq, id, retweeted_status.id_str AS original_id, user.screen_name AS account,
         retweeted_status.user.screen_name AS original_author, {_TIME} AT TIME ZONE 'UTC' AS moment
  FROM posts WHERE id IS NOT NULL AND retweeted_status.id_str IS NOT NULL),
t AS (SELECT dataset_id, original_id, id, min(moment) AS moment FROM r GROUP BY ALL),
s AS (SELECT dataset_id, original_id, count(*)::BIGINT AS reposts,
             list_sort(list(moment) FILTER (WHERE moment IS NOT NULL)) AS ats FROM t GROUP BY ALL),
a AS (SELECT dataset_id, original_id, count(DISTINCT account)::BIGINT AS accounts,
             arg_min(original_author, seq) FILTER (WHERE original_author IS NOT NULL) AS original_author
      FROM r GROUP BY ALL)
SELECT dataset_id, original_id, original_author, reposts, accounts,
       ats[1] AS first_at, ats[(len(ats) + 1) // 2] AS half_at, ats[len(ats)] AS last_at
FROM s JOIN a USING (dataset_id, original_id)
"""

COORDINATED_REPOSTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT dataset_id, retweeted_status.id_str AS original_id, {ulower('user.screen_name')} AS account,
         epoch({_TIME}) AS moment
  FROM posts WHERE retweeted_status.id_str IS NOT NULL AND user.screen_name IS NOT NULL AND {_TIME} IS NOT NULL)
SELECT a.dataset_id, a.account AS account_a, b.account AS account_b, count(DISTINCT a.original_id)::BIGINT AS shared
FROM r a JOIN r b ON a.dataset_id = b.dataset_id AND a.original_id = b.original_id
                 AND a.account < b.account AND abs(a.moment - b.moment) <= {REPOST_WINDOW}
GROUP BY ALL HAVING count(DISTINCT a.original_id) >= {MIN_SHARED}
"""
