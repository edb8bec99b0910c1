"""Line identity and order-based numbering that scale past one task per search.

Order is data: a post's position in its search's output decides last-wins,
first-wins and samples. Rows with equal ``(dataset_id, seq)`` are copies left
by a restarted write, so ``lines`` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir


def lines(posts: DataFrame, *cols: Column | str) -> DataFrame:
    """One row per collected line: drop exact copies sharing (dataset_id, seq).

    With ``cols`` the line is first projected to (dataset_id, seq, *cols) and the
    copies, identical rows by the table's promise, are removed with a hash
    distinct, so only the projected (and nested-pruned) fields are scanned and
    shuffled, with map-side de-duplication.

    Without ``cols`` whole rows are kept. Shuffling every whole post to find
    the rare copies would move the entire archive, so only the keys are
    aggregated to find copied lines; rows with a unique key pass through an
    anti-join (a broadcast when the copied keys are few, which adaptive
    execution decides at run time) and only copied rows are de-duplicated.
    """
    if cols:
        return posts.select("dataset_id", "seq", *cols).distinct()
    key = ["dataset_id", "seq"]
    copied = (
        posts.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select(*key)
    )
    unique = posts.join(copied, key, "left_anti")
    repeated = posts.join(copied, key, "left_semi").dropDuplicates(key)
    return unique.unionByName(repeated)


def dense_position(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column | str],
    out_col: str = "position",
) -> DataFrame:
    """Number rows 0, 1, ... within each ``group_cols`` group in ``order``.

    A row-number window would sort each group inside one task, which fails for
    a search holding a large share of the archive. Instead rows are range
    partitioned on (group, order), numbered inside each partition, and each
    partition's offset within its group is the sum of the earlier partitions'
    counts (a table of at most groups + partitions rows). The numbered rows are
    checkpointed once so both uses see the same partition ids even if an
    executor is lost. Order keys should be unique within a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_exprs = [F.col(c) for c in group_cols] + [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .select(
            "*",
            F.spark_partition_id().alias("_dp_part"),
            F.monotonically_increasing_id().alias("_dp_mid"),
        )
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy(*group_cols, "_dp_part").agg(
        F.count(F.lit(1)).alias("_dp_n"), F.min("_dp_mid").alias("_dp_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_dp_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.select(
        *group_cols,
        "_dp_part",
        "_dp_first",
        F.coalesce(F.sum("_dp_n").over(before), F.lit(0)).alias("_dp_offset"),
    )
    joined = tagged.join(stats, [*group_cols, "_dp_part"]) if group_cols else tagged.join(stats, "_dp_part")
    return joined.withColumn(
        out_col, (F.col("_dp_offset") + F.col("_dp_mid") - F.col("_dp_first")).cast("long")
    ).drop("_dp_part", "_dp_mid", "_dp_first", "_dp_offset")


def top_n(
    df: DataFrame,
    n: int | None,
    order: list[Column],
    group_cols: tuple[str, ...] = ("dataset_id",),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``n`` first rows of each group in ``order``, numbered from 1.

    With a literal ``n`` Spark plans a per-partition group limit before the
    shuffle, so only ``n`` rows per group and partition move. ``order`` must be
    a total order (end with the key) so ties are stable. ``n=None`` ranks all.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(int(n)))
    return ranked
