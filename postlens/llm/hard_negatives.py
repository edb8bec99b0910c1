"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors become integers, so that scores are exact. An anchor's components are taken in
groups of eight, and for each group a table holds the sums of all its 256 subsets. Of the
candidates, bit k of eight components is one byte, which picks a sum from that table: the
inner product is those sums, added up over the groups and shifted by k. No candidate is
left out.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks is
one unit of work, which returns a few rows an anchor. The first pass finds the positives
among rows of equal label; the second finds, for the scores of those, the negatives.

Defined results: rows without an id or a label, and null or empty vectors and those with
null or non-finite components take no part; vectors of different length never meet; equal
rows count once, and rows with the anchor's id are not its partners; scores are 64-bit
integers and wrap beyond.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score lies between this share (in percent) of the positive's score and that score.
LEAST_PERCENT = 80
ANCHOR_BLOCK, ROW_BLOCK = 512, 8192
#: Candidates scored at once.
STEP = 1024
GROUP = 8


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): sums of every subset of eight components, by the subset's bits."""
    n, dims = anchors.shape
    parts = np.zeros((n, -(-dims // GROUP) * GROUP), anchors.dtype)
    parts[:, :dims] = anchors
    parts = parts.reshape(n, -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((len(parts), 1, n), anchors.dtype)
    for k in range(GROUP):
        sums = np.concatenate([sums, sums + parts[:, k : k + 1]], axis=1)
    return sums


def bit_planes(rows: np.ndarray, planes: int) -> np.ndarray:
    """(rows, planes, groups): bit k of eight components in a byte; the last plane is the sign."""
    return np.stack([np.packbits((rows >> k) & 1, axis=1, bitorder="little") for k in range(planes)], axis=1)


def score(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors): inner products from the anchors' tables and the rows' bit planes."""
    total = None
    for k in range(planes.shape[1] - 1, -1, -1):
        part = sums[0][planes[:, k, 0]]
        for g in range(1, len(sums)):
            part += sums[g][planes[:, k, g]]
        total = -part if total is None else (total << 1) + part
    return total


def first_rows(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) positions of each anchor's ``n`` best allowed rows; ties by the smaller id."""
    if len(ids) > n:  # only rows that reach an anchor's n-th best score need sorting
        masked = np.where(allowed, scores, np.iinfo(scores.dtype).min)
        allowed = allowed & (masked >= np.partition(masked, len(ids) - n, axis=0)[-n])
    row, anchor = np.nonzero(allowed)
    order = np.lexsort((ids[row], ~scores[row, anchor], anchor))
    row, anchor = row[order], anchor[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[place < n], row[place < n]


def block_grid(anchors: DataFrame, rows: DataFrame, bucket: list[str]) -> DataFrame:
    """(*bucket, anchors, rows): every block of anchors with every block of rows of its bucket, as arrays."""
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def blocks(side: DataFrame, name: str, size: int) -> tuple[DataFrame, DataFrame]:
        counts = side.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / size).alias(f"n_{name}"))
        dealt = side.join(counts, bucket).withColumn(f"{name}_at", F.pmod(F.xxhash64("row"), F.col(f"n_{name}")))
        values = F.struct(*[c for c in side.columns if c not in bucket])
        return dealt.groupBy(*bucket, f"{name}_at").agg(F.collect_list(values).alias(name)), counts

    left, n_left = blocks(anchors, "anchors", ANCHOR_BLOCK)
    right, n_right = blocks(rows, "rows", ROW_BLOCK)
    left = left.join(n_right, bucket).withColumn("rows_at", each("n_rows"))
    right = right.join(n_left, bucket).withColumn("anchors_at", each("n_anchors"))
    return left.join(right, [*bucket, "anchors_at", "rows_at"]).select(*bucket, "anchors", "rows")


def score_grid(
    grid: DataFrame, planes: int, pick: Callable[[np.ndarray, pa.StructArray, pa.StructArray], Iterator[dict]], schema: str
) -> DataFrame:
    """Scores all pairs of blocks; ``pick`` gets (scores, anchors, rows) of some rows and yields columns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(batch.column("anchors"), batch.column("rows")):
                anchors, rows = anchors.values, rows.values
                a = anchors.field("vector").flatten().to_numpy().reshape(len(anchors), -1)
                largest = a.shape[1] * max(-int(a.min()), int(a.max())) << planes
                sums = subset_sums(a.astype(np.int32) if largest < 2**31 else a)
                for k in range(0, len(rows), STEP):
                    part = rows.slice(k, STEP)
                    bits = np.frombuffer(b"".join(part.field("bits").to_pylist()), np.uint8)
                    scores = score(sums, bits.reshape(len(part), planes, -1))
                    for found in pick(scores, anchors, part):
                        yield pa.RecordBatch.from_pydict(found)

    return grid.mapInArrow(scan, schema)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    ``vectors`` has (vec_id, embedding, label). A positive without negatives gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & whole
    rows = (
        vectors.where(usable)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
            F.col("label").cast("long").alias("label"), F.size("embedding").cast("long").alias("dims"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        )
        .distinct()
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    planes = 1 + max(~(low or 0), high or 0).bit_length()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):  # rows of one length at a time
                part = batch.take(pa.array(np.flatnonzero(dims == size)))
                bits = bit_planes(part.column("vector").flatten().to_numpy().reshape(-1, size), planes)
                packed = pa.array([b.tobytes() for b in bits], pa.binary())
                yield part.select(["row", "dims", "label", "vec_id"]).append_column("bits", packed)

    packed = rows.select("row", "dims", "label", "vec_id", "vector").mapInArrow(
        pack, "row long, dims long, label long, vec_id long, bits binary"
    )
    anchors = rows.where("is_anchor").select("row", "dims", "label", "vec_id", "vector")

    def own_kind(scores, a, r):
        ids = r.field("vec_id").to_numpy()
        at, row = first_rows(scores, ids, ids[:, None] != a.field("vec_id").to_numpy(), positives)
        yield {"row": a.field("row").take(pa.array(at)), "positive_id": ids[row], "positive_score": scores[row, at].astype(np.int64)}

    near = score_grid(block_grid(anchors, packed, ["dims", "label"]), planes, own_kind, "row long, positive_id long, positive_score long")
    order = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    pairs = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    known = pairs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("known"))

    def other_kinds(scores, a, r):
        ids, own = r.field("vec_id").to_numpy(), a.field("known")
        other = r.field("label").to_numpy()[:, None] != a.field("label").to_numpy()
        first, n_known = own.offsets.to_numpy()[:-1], own.value_lengths().to_numpy()
        goal = own.values.field("positive_score").to_numpy()
        for k in range(n_known.max()):
            place = first + np.minimum(k, n_known - 1)
            most = goal[place]
            fits = other & (n_known > k) & (scores <= most) & (100 * scores.astype(np.int64) >= least_percent * most)
            at, row = first_rows(scores, ids, fits, negatives)
            positive = own.values.take(pa.array(place[at]))
            yield {
                "row": a.field("row").take(pa.array(at)), "anchor_id": a.field("vec_id").take(pa.array(at)),
                "place": positive.field("place"), "positive_id": positive.field("positive_id"), "negative_id": ids[row],
                "positive_score": positive.field("positive_score"), "negative_score": scores[row, at].astype(np.int64),
            }

    far = score_grid(
        block_grid(anchors.join(known, "row"), packed, ["dims"]), planes, other_kinds,
        "row long, anchor_id long, place int, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
