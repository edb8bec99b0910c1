"""Sets of hashtags that posts repeatedly use together, by distributed prefix-tree growth.

Every set is sought with its rarest hashtag. A post is therefore dealt to each of its
hashtags, with only those hashtags that are more frequent, and equal rows are counted
before they meet. A very frequent hashtag has few that are more frequent, so its rows
collapse to few, however many posts use it.

A set is reported only if every larger one is on fewer posts. Sets on the same posts are
known by their number of posts and a combined hash of these, and the largest one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_POSTS = 5
MIN_SIZE = 3


def closed_sets(rows: list[tuple[int, int, int]], least: int) -> Iterator[tuple[int, int, int]]:
    """(set, posts, hash) of every set of bits that no larger one equals in posts.

    ``rows`` are (bits, posts, hash). A set grows by one bit at a time, and then by all
    bits that all its rows share. If that adds a bit below the one it grew by, the same
    set is reached another way, and is left to that one.
    """
    todo = [(rows, -1, 0)]
    while todo:
        rows, last, below = todo.pop()
        shared, posts, combined, seen = -1, 0, 0, 0
        for bits, n, h in rows:
            shared, posts, combined, seen = shared & bits, posts + n, combined ^ h, seen | bits
        if posts < least or (last >= 0 and (shared ^ below) & ((1 << last) - 1)):
            continue
        yield shared, posts, combined
        more = (seen & ~shared) >> (last + 1) << (last + 1)
        while more:
            bit = more & -more
            todo.append(([r for r in rows if r[0] & bit], bit.bit_length() - 1, shared))
            more ^= bit


def hashtag_sets(live_posts: DataFrame, min_posts: int = MIN_POSTS) -> DataFrame:
    """(tags, size, posts): sets of three or more hashtags on ``min_posts`` posts or more."""
    tags = F.array_distinct(F.transform(F.filter("hashtags", lambda t: t.isNotNull()), F.lower))
    posts = live_posts.select("post_id", tags.alias("tags")).where(F.size("tags") >= MIN_SIZE).distinct()
    used = posts.select("post_id", F.explode("tags").alias("tag"))
    frequent = used.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_posts)
    ordered = (
        used.join(frequent, "tag")
        .groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "tag")))["tag"].alias("tags"))
        .where(F.size("tags") >= MIN_SIZE)
        .groupBy("tags").agg(F.count(F.lit(1)).alias("posts"), F.bit_xor(F.xxhash64("post_id")).alias("hash"))
    )
    dealt = (
        ordered.select("posts", "hash", "tags", F.posexplode("tags").alias("at", "rarest")).where(F.col("at") >= MIN_SIZE - 1)
        .groupBy("rarest", F.slice("tags", 1, F.col("at")).alias("others"))
        .agg(F.sum("posts").alias("posts"), F.bit_xor("hash").alias("hash"))
        .groupBy("rarest").agg(F.collect_list(F.struct("others", "posts", "hash")).alias("rows"))
    )

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rarest, rows in zip(batch["rarest"], batch["rows"]):
                number: dict[str, int] = {}
                bits = [sum(1 << number.setdefault(t, len(number)) for t in r["others"]) for r in rows]
                names = list(number)
                found = [
                    ([rarest] + [names[k] for k in range(len(names)) if s >> k & 1], n, h)
                    for s, n, h in closed_sets([(b, int(r["posts"]), int(r["hash"])) for b, r in zip(bits, rows)], min_posts)
                    if s.bit_count() >= MIN_SIZE - 1
                ]
                yield pd.DataFrame(found, columns=["tags", "posts", "hash"])

    grown = dealt.mapInPandas(grow, "tags array<string>, posts long, hash long")
    largest = grown.groupBy("posts", "hash").agg(F.max_by("tags", F.size("tags")).alias("tags"))
    return largest.select(F.array_sort("tags").alias("tags"), F.size("tags").alias("size"), "posts")
