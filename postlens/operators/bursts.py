"""Hours in which a hashtag is used far more than usual.

An hour scores by how much better its posts fit a doubled rate of the hashtag than its
usual one, and every burst costs a fixed amount, so that a few lively posts are none.
The best set of hours is found by a two-state model, in a burst or not.

What matters of the model's past is one number: how far "in a burst" lies behind "not in
one", kept between the cost of a burst and nothing. An hour adds its score to it. Such
bounded additions can be combined before they are applied, so all hours of many hashtags
are decoded together, in a few passes over arrays, not hour by hour.

A hashtag has at most one row an hour, whatever its number of posts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.expressions import hour_start

#: Totals this close are equal; then the set with fewer hours is taken.
EQUAL = 1e-9


def running_lag(score: np.ndarray, first: np.ndarray, cost: float) -> np.ndarray:
    """How far "in a burst" is ahead after each step; ``first`` marks each hashtag's first step.

    The value before a step lies within -cost and 0. A step is the function "add, then keep
    within bounds"; combining each with the one 1, 2, 4, ... steps earlier covers all of them.
    """
    start = np.clip(score - cost, -cost, 0)
    add, low, high = score.copy(), np.where(first, start, -cost), np.where(first, start, 0.0)
    step = 1
    while step < len(score):
        clipped = [np.clip(x[:-step] + add[step:], low[step:], high[step:]) for x in (low, high)]
        add[step:] = add[:-step] + add[step:]
        low[step:], high[step:] = clipped
        step *= 2
    before = np.append(-cost, low[:-1])
    before[first] = -cost
    return before + score


def burst_steps(score: np.ndarray, first: np.ndarray, cost: float) -> np.ndarray:
    """Whether each step belongs to a burst in the best set of steps."""
    ahead = running_lag(score, first, cost)
    last = np.append(first[1:], True)
    decided = last | (ahead > EQUAL) | (ahead <= -cost + EQUAL)
    at = np.where(decided, np.arange(len(score)), len(score))
    return (ahead > EQUAL)[np.minimum.accumulate(at[::-1])[::-1]]  # an open step goes with the next decided one


def hashtag_bursts(live_posts: DataFrame) -> DataFrame:
    """(hashtag, first_hour, last_hour, posts, score): every burst of every hashtag.

    Posts without a time are left out; hours without posts are skipped, so that the hours
    on either side are neighbours.
    """
    tags = F.array_distinct(F.transform(F.filter("hashtags", lambda t: t.isNotNull()), F.lower))
    posts = live_posts.where(F.col("posted_at").isNotNull()).select("post_id", hour_start("posted_at").alias("hour"), tags.alias("tags")).distinct()
    counted = posts.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    n_hours, n_posts = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    cost = float(np.log(max(n_hours, 1)))
    # One row an hour: the calendar bounds this window, not the number of posts.
    before = F.coalesce(F.sum("n").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = counted.select("hour", "n", before.alias("before"))
    uses = posts.select("hour", F.explode("tags").alias("hashtag")).groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("posts"))
    series = (
        uses.join(hours, "hour")
        .groupBy("hashtag")
        .agg(F.array_sort(F.collect_list(F.struct("hour", "n", "before", "posts"))).alias("hours"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hours = batch.column("hours")
            length, rows = hours.value_lengths().to_numpy(), hours.flatten()
            n, before, posts = (rows.field(c).to_numpy() for c in ("n", "before", "posts"))
            tag = np.repeat(np.arange(len(batch)), length)
            new = np.append(True, tag[1:] != tag[:-1])[: len(tag)]
            usual = np.log1p(np.bincount(tag, posts, len(batch)) / n_posts)[tag]
            # Between two hours with the hashtag, those without it are one step, maybe an empty one.
            quiet = np.where(new, 0, before - np.append(0, (before + n)[:-1]))
            score = np.stack([-quiet * usual, posts * np.log(2) - n * usual], axis=1).ravel() - EQUAL / n_hours
            first = np.stack([new, np.zeros_like(new)], axis=1).ravel()
            inside = burst_steps(score, first, cost)
            starts = np.flatnonzero(inside & (first | ~np.append(False, inside[:-1])))
            ends = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True)) + 1
            if not len(starts):
                continue
            total = np.append(0.0, np.cumsum(score + EQUAL / n_hours))
            used = np.append(0, np.cumsum(posts))
            a, b = starts // 2, ends // 2  # steps come in pairs: the hours before, the hour itself
            hour = rows.field("hour")
            yield pa.RecordBatch.from_pydict({
                "hashtag": batch.column("hashtag").take(pa.array(tag[a])), "first_hour": hour.take(pa.array(a)),
                "last_hour": hour.take(pa.array(b - 1)), "posts": used[b] - used[a], "score": total[ends] - total[starts],
            })

    return series.mapInArrow(decode, "hashtag string, first_hour timestamp, last_hour timestamp, posts long, score double")
