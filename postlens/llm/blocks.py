"""Comparing all rows of a bucket without ever holding a whole bucket.

Candidate search puts rows into buckets, and a bucket may hold any share of all
rows. Each bucket is dealt into blocks of bounded size, and every pair of blocks
becomes one array row, compared by a vectorised function. A small bucket is one
block; a hot one is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, bucket: list[str], id_col: str, size: int) -> DataFrame:
    """(*bucket, b1, b2, rows): every two blocks of each bucket with two rows or more.

    ``rows`` is an array of structs of the other columns with ``block``, the block
    of each row. Two rows of a bucket meet in exactly one array of two blocks; two
    rows of one block meet in that block's own array (b1 = b2).
    """
    counts = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    n_blocks = F.ceil(F.col("_n") / size)
    values = [c for c in rows.columns if c not in bucket]
    return (
        rows.join(counts, bucket)
        .withColumn("block", F.pmod(F.xxhash64(id_col), n_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
        .groupBy(*bucket, F.least("block", "_other").alias("b1"), F.greatest("block", "_other").alias("b2"))
        .agg(F.collect_list(F.struct("block", *values)).alias("rows"))
    )


def compare_blocks(
    pairs: DataFrame, compare: Callable[[dict, pa.StructArray, np.ndarray, np.ndarray], dict | None], schema: str
) -> DataFrame:
    """Runs ``compare`` on each array that ``block_pairs`` made.

    It gets the bucket's columns, the rows, and the positions of the two blocks
    (the same ones twice for a block with itself), and returns columns or nothing.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select([c for c in batch.schema.names if c != "rows"]).to_pylist()
            for key, rows in zip(keys, batch.column("rows")):
                block = rows.values.field("block").to_numpy()
                a, b = np.flatnonzero(block == key["b1"]), np.flatnonzero(block == key["b2"])
                if len(a) and len(b) and (out := compare(key, rows.values, a, b)):
                    yield pa.RecordBatch.from_pydict(out)

    return pairs.mapInArrow(scan, schema)


def spanning_links(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links (left, right) among n rows connect.

    Every connected row is linked to the first row of its component, so a dense
    group of m rows gives m - 1 links and not one for each of its pairs.
    """
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(before, root):
            break
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]
