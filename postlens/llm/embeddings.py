"""Near-duplicate embeddings: spherical k-means cells, compared block by block.

Vectors are assigned to their nearest centroids, several each, so that close vectors
on the two sides of a border still share a cell. Within a cell and label all cosines
are matrix products in double precision, over blocks of bounded size. A pair that
shares several cells counts in the first of them only.

Equal vectors of one label are one row until the end, and dense groups report only
the links needed to connect them, with link counts as sums.

Defined results: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing, and neither do vectors without a label; vectors of
different length never link; rows with equal ids are one vector seen twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import block_pairs, compare_blocks, spanning_links
from postlens.operators.graph import star_components
from postlens.session import ensure_checkpoint_dir

MIN_COSINE = 0.93
#: Vectors aimed at per cell, and the most cells that are trained.
CELL_ROWS, MAX_CELLS = 2048, 1024
#: Vectors that the centroids are fitted on, per cell.
SAMPLE_PER_CELL = 32
BLOCK = 1024


def normalised(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # very large or small components keep their squares
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k unit centroids of the unit vectors ``x``: assign by cosine, average, normalise."""
    centroids = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        cell = (x @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, x)
        size = np.sqrt((sums * sums).sum(1, keepdims=True))
        centroids = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centroids)
    return centroids


def joined_cells(cells: int) -> int:
    """Cells that each vector joins: 4 of up to 32, 8 of 1,024.

    Of the pairs at a cosine of 0.93 this finds all but a few in a thousand, whatever
    the number of cells.
    """
    return max(4, round(0.8 * np.log2(cells)))


def fit_cells(vectors: DataFrame, cell_rows: int) -> dict[int, np.ndarray]:
    """Centroids for each vector length, fitted on a bounded sample in hash order."""
    counts = vectors.groupBy(F.size("embedding").alias("dim")).agg(F.count(F.lit(1)).alias("n")).collect()
    cells = {}
    for r in counts:
        k = min(MAX_CELLS, -(-r["n"] // cell_rows))
        if k > 1:
            sample = vectors.where(F.size("embedding") == r["dim"]).select("embedding").orderBy(F.xxhash64("embedding")).limit(k * SAMPLE_PER_CELL)
            cells[r["dim"]] = spherical_kmeans(normalised(np.stack(sample.toArrow().to_pandas()["embedding"].to_numpy())), k)
    return cells


def near_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int | None = CELL_ROWS
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors of equal label with a cosine of ``min_cosine`` or more are linked. The
    vector with the smallest id of each connected group is kept. Without ``cell_rows``
    there are no cells: all vectors of a label are compared, and no link is lost.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    copy = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")))
    rows = vectors.select("vec_id", copy.alias("copy"))
    distinct = (
        vectors.select("vec_id", "label", "embedding", copy.alias("copy")).where(F.col("copy").isNotNull())
        .groupBy("copy")
        .agg(F.min("vec_id").alias("first"), F.countDistinct("vec_id").alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    cells = fit_cells(distinct, cell_rows) if cell_rows else {}

    def assign(batches):
        for batch in batches:
            at = batch.schema.get_field_index("embedding")
            found = []
            for vector in batch.column(at):
                x = vector.values.to_numpy()
                centroids = cells.get(len(x))
                found.append([0] if centroids is None else np.sort(np.argsort(-(centroids @ normalised(x[None])[0]))[: joined_cells(len(centroids))]).tolist())
            yield batch.append_column("cells", pa.array(found, pa.list_(pa.int32())))

    def compare(bucket, rows, a, b):
        size = bucket["dim"]
        x = normalised(rows.field("embedding").flatten().to_numpy().reshape(-1, size))
        i, j = np.nonzero(x[a] @ x[b].T >= min_cosine)
        i, j = a[i], b[j]
        if bucket["b1"] == bucket["b2"]:
            i, j = i[i < j], j[i < j]
        # A pair counts in the first cell that its vectors share.
        joined = rows.field("cells").to_pylist()
        width = max(map(len, joined))
        cells_of = np.array([c + [-1 - k] * (width - len(c)) for k, c in enumerate(joined)])
        earlier = np.zeros(len(i), bool)
        for k in range(width):
            mine = cells_of[i, k]
            earlier |= (mine >= 0) & (mine < bucket["cell"]) & (cells_of[j] == mine[:, None]).any(1)
        i, j = i[~earlier], j[~earlier]
        if not len(i):
            return None
        n, first = rows.field("n").to_numpy(), rows.field("first").to_numpy()
        links = np.bincount(i, n[j], len(n)) + np.bincount(j, n[i], len(n))
        to = np.arange(len(n))
        linked, root = spanning_links(i, j, len(n))
        to[linked] = root
        some = np.flatnonzero(links)
        return {"src": first[some], "dst": first[to[some]], "links": links[some].astype(np.int64)}

    kept = "first long, n long, label int, embedding array<" + dict(vectors.dtypes)["embedding"][6:-1] + ">, cells array<int>"
    in_cells = (
        distinct.select("first", "n", F.col("label").cast("int").alias("label"), "embedding").mapInArrow(assign, kept)
        .withColumn("dim", F.size("embedding"))
        .withColumn("cell", F.explode("cells"))
    )
    found = compare_blocks(
        block_pairs(in_cells, ["dim", "label", "cell"], "first", BLOCK), compare, "src long, dst long, links long"
    ).checkpoint()
    links = found.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("links"))
    parts = star_components(found.select("src", "dst")).withColumnRenamed("node", "first")
    classes = (
        distinct.select("copy", "first", "n").join(links, "first", "left").join(parts, "first", "left")
        .select("copy", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
        .checkpoint()
    )
    return rows.join(classes, "copy", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
