"""SimHash near-duplicates, found by pigeonring filtering.

A text's 64-bit fingerprint takes the majority of each bit over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Fingerprints
are cut into a ring of segments. If two differ in at most d bits, then from some
segment on every chain of l consecutive segments differs in at most l*d/m bits.
That rule is used twice: chains of two segments make the join key (the first
segment exact, the next with at most one differing bit, hence one of its halves
exact), and longer chains prune the candidates before the full distance is taken.

Equal fingerprints are one row throughout, and large buckets are compared in
blocks that report only the links needed to connect them.

Defined results: a text without words, null or empty, has fingerprint zero and is
linked like any other; a text with fewer words than a shingle is one shingle;
a group in which no row has an id has a null one; of every group exactly one row is
kept, also where ids are null or repeated; an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import block_pairs, compare_blocks, spanning_links
from postlens.operators.graph import star_components
from postlens.session import ensure_checkpoint_dir, work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 4096
SEGMENTS, SEGMENT_BITS = 4, 16


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased, which is what
    ``bytes`` does on UTF-8.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], dtype="<u8"
    )
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 8192):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[k : k + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def chain_keys(fp: Column) -> Column:
    """Join keys of a fingerprint: each segment with either half of the next one."""
    bits, half = SEGMENT_BITS, SEGMENT_BITS // 2
    keys = []
    for k in range(SEGMENTS):
        first = F.shiftrightunsigned(fp, bits * k).bitwiseAND(2**bits - 1)
        following = F.shiftrightunsigned(fp, bits * ((k + 1) % SEGMENTS)).bitwiseAND(2**bits - 1)
        for j, part in enumerate((following.bitwiseAND(2**half - 1), F.shiftrightunsigned(following, half))):
            keys.append(F.lit(2 * k + j) * 2 ** (bits + half) + first * 2**half + part)
    return F.array(*keys)


def ring_pairs(key: int, fps: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) whose fingerprints differ in at most ``max_bits`` bits.

    ``key`` tells at which segment the chains start. Chains grow segment by
    segment, and a pair leaves at the first chain over its proportional budget.
    """
    start = key >> (SEGMENT_BITS + SEGMENT_BITS // 2) >> 1
    mask = np.uint64(2**SEGMENT_BITS - 1)
    segment = lambda x, k: (x >> np.uint64(SEGMENT_BITS * ((start + k) % SEGMENTS))) & mask
    left, right = [], []
    for a in range(0, len(fps), 512):  # bounded memory
        i, j = np.nonzero(np.bitwise_count(segment(fps[a : a + 512], 1)[:, None] ^ segment(others, 1)) <= 2 * max_bits // SEGMENTS)
        i += a
        spent = np.bitwise_count(segment(fps[i], 1) ^ segment(others[j], 1)).astype(np.int64)
        for k in range(2, SEGMENTS):
            spent += np.bitwise_count(segment(fps[i], k) ^ segment(others[j], k))
            fits = spent <= (k + 1) * max_bits // SEGMENTS
            i, j, spent = i[fits], j[fits], spent[fits]
        close = np.bitwise_count(fps[i] ^ others[j]) <= max_bits
        left.append(i[close])
        right.append(j[close])
    return np.concatenate(left), np.concatenate(right)


def close_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be below {SEGMENTS}, the number of segments")

    def compare(bucket, rows, a, b):
        fp = rows.field("fp").to_numpy()
        i, j = ring_pairs(bucket["key"], fp[a].view(np.uint64), fp[b].view(np.uint64), max_bits)
        linked, to = spanning_links(a[i], b[j], len(fp))
        return {"src": fp[linked], "dst": fp[to]} if len(linked) else None

    keyed = fps.select(F.explode(chain_keys(F.col("fp"))).alias("key"), "fp")
    return compare_blocks(block_pairs(keyed, ["key"], "fp", BLOCK), compare, "src long, dst long").distinct()


def classes(marked: DataFrame, first: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, first, component): the group of every fingerprint, with the smallest ``first`` among its rows."""
    distinct = marked.groupBy("fp").agg(F.min(first).alias("first")).checkpoint()
    parts = star_components(close_fingerprints(distinct.select("fp"), max_bits))
    return distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )


def groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable by links, the document's own included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")).checkpoint()
    grouped = classes(marked, F.col("doc_id"), max_bits)
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    names = grouped.join(named, "component").select("fp", "component_id").checkpoint()
    return marked.join(names, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, the one with the smallest id; all columns as they were.

    Rows are told apart by a number of their own, since ids may be null or repeated.
    They are stored with it, so that a row keeps its number when it is read again.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near_duplicates")
    ensure_checkpoint_dir(spark)
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    marked = rows.select("_row", "doc_id", fingerprint(F.col("text"), words).alias("fp"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = classes(marked, order, max_bits).groupBy("component").agg(F.min("first")["_row"].alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
