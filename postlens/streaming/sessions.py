"""Sessions of activity of every account, followed while posts arrive late and out of order.

A session is a chain of an account's posts, each at most half an hour after the one before
it. A late post may fill the gap between two sessions and make them one. Each batch merges
its posts with the sessions that are still open. A session is closed, stored for good and
forgotten once no post that is still accepted can reach it.

Posts are first chained within the hour. At most two chains start in an hour, so joining
these into sessions takes few rows, however active an account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.expressions import hour_start
from postlens.session import ensure_checkpoint_dir, path_exists
from postlens.streaming.streams import run_batches

GAP_SECONDS = 30 * 60
LATE_SECONDS = 24 * 3600
SESSION = "screen_name string, started timestamp, ended timestamp, posts long"


def later(moment: str, seconds: int):
    return F.timestamp_micros(F.unix_micros(moment) + seconds * 1_000_000)


def chained(parts: DataFrame, group: list[str]) -> DataFrame:
    """Joins the parts of sessions in each group that lie no more than the gap apart."""
    order = Window.partitionBy(*group).orderBy("started", "ended")
    reached = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(reached.isNull() | (F.unix_micros("started") - F.unix_micros(reached) > GAP_SECONDS * 1_000_000), 1).otherwise(0)
    return (
        parts.withColumn("new", new)
        .withColumn("chain", F.sum("new").over(order))
        .groupBy(*group, "chain")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("posts").alias("posts"))
        .drop("chain")
    )


def merged_sessions(parts: DataFrame) -> DataFrame:
    """(screen_name, started, ended, posts): sessions made of posts and parts of sessions."""
    hourly = chained(parts.withColumn("hour", hour_start("started")), ["screen_name", "hour"])
    return chained(hourly.drop("hour"), ["screen_name"])


def _read(spark: SparkSession, path: str, layout: str) -> DataFrame:
    return spark.read.schema(layout).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], layout)


def run_account_sessions(posts: DataFrame, out: str) -> DataFrame:
    """Consume what has arrived on the stream ``posts``; returns all sessions, open ones included.

    The stream follows ``arrived_at``: its column ``complete_until`` tells up to which
    arrival all posts have been in earlier rows. Posts without an account or time, and
    those that arrived over a day after it, are set aside in ``out/dropped``. Run again
    with the same ``out`` to go on.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        now, before = f"{out}/open/turn={batch_id % 2}", f"{out}/open/turn={(batch_id - 1) % 2}"
        seen_now, seen_before = (f"{p}/seen" for p in (now, before))
        arrival = "post_id long, arrived_at timestamp"
        batch = batch.persist()
        complete = batch.agg(F.max("complete_until")).first()[0]
        # A repeated delivery has the same arrival, so only the latest arrivals can come again.
        seen = _read(spark, seen_before, arrival)
        fresh = batch.dropDuplicates(["post_id"]).join(seen, "post_id", "left_anti")
        again = seen.unionByName(fresh.select("post_id", "arrived_at"))
        again.where(F.lit(complete).isNull() | (F.col("arrived_at") >= F.lit(complete))).write.mode("overwrite").parquet(seen_now)

        in_time = F.col("screen_name").isNotNull() & (F.col("arrived_at") <= later("posted_at", LATE_SECONDS))
        in_time = F.coalesce(in_time, F.lit(False))
        fresh.where(~in_time).drop("complete_until").write.mode("overwrite").parquet(f"{out}/dropped/batch={batch_id}")
        points = fresh.where(in_time).select(
            "screen_name", F.col("posted_at").alias("started"), F.col("posted_at").alias("ended"), F.lit(1).cast("long").alias("posts")
        )
        sessions = merged_sessions(_read(spark, f"{before}/sessions", SESSION).unionByName(points)).persist()
        # Posts still to come arrive after `complete`, so they are at most a day older than that.
        closed = F.coalesce(later("ended", GAP_SECONDS + LATE_SECONDS) < F.lit(complete), F.lit(False))
        sessions.where(closed).write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")
        sessions.where(~closed).write.mode("overwrite").parquet(f"{now}/sessions")
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(f"{now}/batch")
        sessions.unpersist()
        batch.unpersist()

    run_batches(posts, "append", publish, f"{out}/checkpoint")
    turns = [(r["batch"], t) for t in (0, 1) for r in _read(spark, f"{out}/open/turn={t}/batch", "batch long").collect()]
    still_open = _read(spark, f"{out}/open/turn={max(turns)[1]}/sessions", SESSION) if turns else spark.createDataFrame([], SESSION)
    return still_open.unionByName(_read(spark, f"{out}/closed", SESSION).select(still_open.columns))


# --- reference SQL (DuckDB): once all posts have arrived ----------------------

STREAM_ACCOUNT_SESSIONS_SQL = """
WITH counted AS (
  SELECT DISTINCT post_id, screen_name, posted_at FROM live_posts
  WHERE screen_name IS NOT NULL AND arrived_at <= posted_at + INTERVAL 24 HOUR),
marked AS (
  SELECT *, CASE WHEN posted_at <= lag(posted_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM counted WINDOW w AS (PARTITION BY screen_name ORDER BY posted_at)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY screen_name ORDER BY posted_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT screen_name, min(posted_at) AS started, max(posted_at) AS ended, count(*) AS posts
FROM numbered GROUP BY screen_name, session
"""
