"""Mixing sources to target weights by weighted fair queueing.

Each source has a target in words, its weight's share of the whole mix. Documents
wait in their source's queue in shuffled order, and each gets a virtual finish time:
the words its source has sent once the document is through, divided by the source's
target. All queues are then served in order of finish time until the total is
reached, which brings every source close to its target at every moment. A source
with a target above its size goes round its queue again.

No source is numbered in one task. A queue is cut into ranges of shuffled order, and
finish times into ranges of time; sums of earlier ranges, tables of fixed size for
each source, are added to the sums within a range.

Only DataFrame functions are used. Defined results: null and empty texts have size
zero and are never taken; documents without a source are a source of their own,
ordered last; repeated rows wait in the queue one by one, and the mix takes all of them
as often as the one it takes least; order follows a hash of
id and text, so reruns agree; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

#: Weights of the sources in order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: No source is used more often than this.
MAX_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of each queue and of finish time.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, total) from (source, source_size).

    Shares of the total follow the weights. A source whose share exceeds
    ``max_repeats`` times its size stops there and the others take over the rest by
    weight. Sources reach their cap in order of cap by weight, so running sums over
    that order give the level at which the rest is shared, without repeated rounds.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
        # The level each source would see if all before it were capped and none after.
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
        .withColumn("shared", F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "place", "level"))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * F.col("shared")).alias("target"))
        .withColumn("total", F.sum("target").over(everything))
    )


def take_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, order, source, size, source_size, target, times): how often the mix takes each document."""
    ensure_checkpoint_dir(docs.sparkSession)
    queue = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("order"))
    queue = queue.withColumn("range", F.floor((F.col("order") / 2.0**64 + 0.5) * RANGES)).checkpoint()

    # Words waiting before each range of each queue.
    ranges = queue.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(queue.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeats)
    known = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).select(
        ranges["source"].alias("_source"), F.col("range").alias("_range"), "before", "source_size", "target", "total"
    )
    within = Window.partitionBy("source", "range").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = (
        queue.withColumn("through", F.sum("size").over(within))
        .join(known, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .select("doc_id", "order", "source", "size", "source_size", "target", "total", (F.col("before") + F.col("through")).alias("through"))
    )
    # Each time round the queue a document finishes one source size later.
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    finish = F.try_divide(F.col("through") + F.col("round") * F.col("source_size"), F.col("target"))
    served = (
        sent.withColumn("round", F.explode(rounds))
        .withColumn("finish", F.when(F.col("size") > 0, finish))
        .withColumn("slot", F.floor(RANGES * F.col("finish") / (1 + F.col("finish"))))
        .checkpoint()
    )
    # Serve by finish time until the total is reached: whole ranges first, then the one that crosses it.
    in_time = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = served.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.sum("size").alias("words"), F.max("total").alias("total"))
    slots = slots.withColumn("sent", F.coalesce(F.sum("words").over(in_time), F.lit(0))).select(
        "slot", "sent", (F.col("sent") + F.col("words") <= F.col("total")).alias("whole"), (F.col("sent") < F.col("total")).alias("open")
    )
    reached = served.join(slots.where("open"), "slot", "left")
    order = Window.partitionBy("slot").orderBy("finish", "order", "doc_id", "round")
    last = reached.where(F.col("open") & ~F.col("whole")).withColumn("sent", F.col("sent") + F.sum("size").over(order))
    taken = F.when(F.coalesce("whole", F.lit(False)), 1).otherwise(0)
    counted = reached.where(~F.coalesce(F.col("open") & ~F.col("whole"), F.lit(False))).withColumn("take", taken).unionByName(
        last.withColumn("take", (F.col("sent") <= F.col("total")).cast("int"))
    )
    return counted.groupBy("doc_id", "order", "source", "size", "source_size", "target", "through").agg(F.sum("take").alias("times")).drop("through")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns as they were."""
    times = take_counts(docs, weights, total_share, max_repeats).groupBy(
        F.col("doc_id").alias("_id"), F.col("order").alias("_order")
    ).agg(F.min("times").alias("_times")).where(F.col("_times") > 0)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("doc_id", "text") == F.col("_order"))
    return docs.join(times, same).withColumn("_round", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*docs.columns)
