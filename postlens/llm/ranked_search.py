"""Ranked lexical search: the best documents for each item of a query set.

Documents are read in segments. Within a segment every asked term has a posting list,
cut into blocks of similar documents, and each block keeps the largest weight of every
asked term among its documents. The weights of an item's terms, summed over such a
summary, are the most that any document of the block can score: a block is skipped only
when that bound stays below the item's k-th best score so far, so the result is exact.

Items are asked in blocks of bounded vocabulary, the only thing that is sent to all
tasks; a task returns k documents an item, and Spark ranks those.

Scores are integers. A term's weight falls with the documents that hold it, and its
share of that weight rises with its occurrences and falls with the document's length.

Defined results: a null or empty text has no terms and is never found; an item without
terms, or whose terms no document holds, gives no rows; equal scores are ranked by
ascending id, missing ids last; repeated documents are ranked one by one; items equal in
id and text count once, items that share only the id are ranked each on its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import drop_work_dir, ensure_checkpoint_dir, work_dir

BEST = 10
#: Terms asked at once, about: an item is never split.
BLOCK_TERMS = 16_384
#: Entries (documents x asked terms) of a segment's weight table.
CELLS = 8_000_000
#: Documents aimed at per block of a posting list, and numbers in a document's sketch.
BLOCK_DOCS, SKETCH = 32, 32
NO_ID = np.iinfo(np.int64).max

#: Bytes of a UTF-8 text: digits, letters and all beyond ASCII belong to terms, A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


class Segment:
    """Weights of the asked terms in some documents, with posting lists in blocks made on first use."""

    def __init__(self, shares: np.ndarray, weights: np.ndarray):
        self.shares, self.weights = shares, weights  # shares: documents x terms, 0 where absent
        self.most = shares.max(0) * weights
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (len(weights), SKETCH))
        sketch = (shares * weights.astype(np.float32)) @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that hold a term, ordered by block; the block of each; the blocks' summaries."""
        if term not in self.lists:
            rows = np.flatnonzero(self.shares[:, term])
            heads = self.sketch[rows[::BLOCK_DOCS]]
            nearest = (self.sketch[rows] @ heads.T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            rows, nearest = rows[order], nearest[order]
            new = np.append(True, nearest[1:] != nearest[:-1])
            self.lists[term] = rows, np.cumsum(new) - 1, np.maximum.reduceat(self.shares[rows], np.flatnonzero(new), axis=0)
        return self.lists[term]

    def search(self, terms: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best documents of an item after this segment, given those before it."""
        k, weights = len(scores), self.weights[terms]
        seen = np.zeros(len(ids), bool)
        order = np.argsort(-self.most[terms], kind="stable")
        left = np.cumsum(self.most[terms][order][::-1])[::-1]  # the most that this term and all later ones add up to
        for at, most in zip(order, left):
            least = max(1, scores[-1])
            if most < least:
                break
            rows, block, summaries = self.blocks(terms[at])
            rows = rows[((summaries[:, terms] @ weights) >= least)[block]]
            rows = rows[~seen[rows]]
            if not len(rows):
                continue
            seen[rows] = True
            score = self.shares[np.ix_(rows, terms)] @ weights
            good = score >= least
            scores, found = np.append(scores, score[good]), np.append(found, ids[rows[good]])
            first = np.lexsort((found, -scores))[:k]
            scores, found = scores[first], found[first]
        return scores, found


def search_block(docs: DataFrame, item_ids: pa.Array, items: list[list[bytes]], k: int) -> DataFrame:
    """(item, item_id, doc_id, score): candidates for the items, the k best ones of each among them."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for terms in items for t in terms}))}
    asked = [np.array(sorted({vocabulary[t] for t in terms}), np.int64) for terms in items]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, held, times = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                size.append(len(words))
                held.append(list(counts))
                times.append(list(counts.values()))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": pa.array(size, pa.int64()), "held": pa.array(held, lists), "times": pa.array(times, lists)})

    folder = work_dir(spark, "ranked_search")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, held array<int>, times array<int>"
    ).where("n > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = term_weights(n_docs, holding)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(k, np.int64), np.full(k, NO_ID)) for _ in asked]
        step = max(1, CELLS // len(vocabulary))
        for batch in batches:
            for a in range(0, len(batch), step):
                part = batch.slice(a, step)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                row = np.repeat(np.arange(len(part)), part.column("held").value_lengths().to_numpy())
                spread = 100 - 90 + 90 * part.column("n").to_numpy() * n_docs // length
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                shares = np.zeros((len(part), len(vocabulary)), np.int32)
                shares[row, part.column("held").flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * spread[row])
                segment = Segment(shares, weights)
                best = [segment.search(terms, ids, *b) if len(terms) else b for terms, b in zip(asked, best)]
        scores, found = (np.concatenate(x) for x in zip(*best))
        item = np.repeat(np.arange(len(asked)), k)[scores > 0]
        found, scores = found[scores > 0], scores[scores > 0]
        yield pa.RecordBatch.from_pydict(
            {"item": pa.array(item), "item_id": item_ids.take(pa.array(item)), "doc_id": pa.array(found, mask=found == NO_ID), "score": pa.array(scores)}
        )

    best = counted.mapInArrow(scan, "item long, item_id long, doc_id long, score long").checkpoint()
    drop_work_dir(spark, folder)
    return best


def search(docs: DataFrame, items: DataFrame, k: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item, best first.

    ``docs`` has (doc_id, text), ``items`` (item_id, text).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * block_terms)  # some six characters a term
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()
        terms = [terms_of(t) for t in rows.column("text").to_pylist()]
        if any(terms):
            part = search_block(docs, rows.column("item_id").combine_chunks(), terms, k).withColumn("block", F.lit(b))
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
