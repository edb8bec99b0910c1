"""What is known of an account at the time of a post, from the account's own posts.

An as-of join of mentions to the mentioned accounts' posts. Both sides are first reduced
to one row per account and second. An hour holds at most 3,600 of those, however active
an account is, so the latest earlier sighting is found within an account's hour, and what
was known before that hour is carried over from its earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.expressions import hour_start, parse_post_time
from postlens.operators.oracle import ulower


def latest_sightings(sightings: DataFrame, asked: DataFrame) -> DataFrame:
    """(account, at, seen_at, followers): the latest sighting at or before each asked moment.

    ``sightings`` has (account, at, followers) and ``asked`` (account, at). Of several
    sightings at one moment the largest number of followers counts; without an earlier
    sighting both values are null.
    """
    points = (
        sightings.select("account", "at", "followers", F.lit(False).alias("asked"))
        .unionByName(asked.select("account", "at", F.lit(None).cast("long").alias("followers"), F.lit(True).alias("asked")))
        .groupBy("account", "at")
        .agg(F.max("followers").alias("followers"), F.max("asked").alias("asked"))
        .withColumn("hour", hour_start("at"))
        .withColumn("seen", F.when(F.col("followers").isNotNull(), F.struct(F.col("at").alias("seen_at"), "followers")))
    )
    so_far = Window.partitionBy("account", "hour").orderBy("at")
    earlier_hours = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        points.groupBy("account", "hour")
        .agg(F.max("seen").alias("last"))
        .select("account", "hour", F.max("last").over(earlier_hours).alias("carried"))
    )
    return (
        points.withColumn("seen", F.max("seen").over(so_far))
        .where("asked")
        .join(carried, ["account", "hour"])
        .select("account", "at", F.coalesce("seen", "carried").alias("seen"))
        .select("account", "at", "seen.seen_at", "seen.followers")
    )


def mentioned_account_state(posts: DataFrame) -> DataFrame:
    """Followers of every mentioned account when it was mentioned, per line and account.

    Lines without a readable time are left out; accounts are compared without case.
    """
    timed = posts.select("dataset_id", "seq", parse_post_time("created_at").alias("at"), "user", "entities.user_mentions.screen_name")
    timed = timed.where(F.col("at").isNotNull())
    sightings = timed.select(F.lower("user.screen_name").alias("account"), "at", F.col("user.followers_count").alias("followers"))
    mentions = (
        timed.select("dataset_id", "seq", "at", F.explode("screen_name").alias("account"))
        .where(F.col("account").isNotNull())
        .select("dataset_id", "seq", "at", F.lower("account").alias("account"))
        .distinct()
    )
    known = latest_sightings(
        sightings.where(F.col("account").isNotNull() & F.col("followers").isNotNull()), mentions.select("account", "at").distinct()
    )
    return mentions.join(known, ["account", "at"]).select("dataset_id", "seq", "account", "seen_at", "followers")


# --- reference SQL (DuckDB) stating what the query returns ----------------------

_AT = "try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'"
MENTIONED_ACCOUNT_STATE_SQL = f"""
WITH sightings AS (
  SELECT {ulower('"user".screen_name')} AS account, {_AT} AS seen_at, max("user".followers_count) AS followers
  FROM posts WHERE "user".screen_name IS NOT NULL AND "user".followers_count IS NOT NULL AND {_AT} IS NOT NULL GROUP BY ALL),
mentions AS (
  SELECT DISTINCT dataset_id, seq, {_AT} AS at, {ulower('m.screen_name')} AS account
  FROM posts, unnest(entities.user_mentions) AS t(m) WHERE m.screen_name IS NOT NULL AND {_AT} IS NOT NULL)
SELECT m.dataset_id, m.seq, m.account, s.seen_at, s.followers
FROM mentions m ASOF LEFT JOIN sightings s ON m.account = s.account AND m.at >= s.seen_at
"""
