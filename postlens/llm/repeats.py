"""Removal of long repeated passages, byte by byte, with suffix arrays.

A byte goes if a string of ``min_bytes`` bytes that covers it also starts anywhere
else in the corpus. Suffix arrays find those strings: a two-stage sort orders only the
suffixes smaller than their successor directly and induces the others bucket by
bucket, and neighbours in the order with a long enough common prefix are repeats.

No array holds the corpus. Every start is filed under an anchor, the smallest hash
of the shorter strings within its ``min_bytes``, so equal strings have equal anchors
and only texts around shared anchors can repeat. Neighbouring starts with one anchor
form a run. Runs that are equal as a whole are one row, however many copies there
are, and the distinct runs of each anchor meet in a suffix array, in blocks of
bounded size.

Defined results: null and empty texts have no bytes; texts shorter than ``min_bytes``
stay whole; repeated rows repeat each other; matches never cross documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import block_pairs
from postlens.session import work_dir

MIN_BYTES = 400
BLOCK = 1024
#: An anchor with more than this fraction (one in HOT) of all runs is handled apart.
HOT = 1000
#: Starts handled at once, and bytes of one suffix array.
CHUNK, ARRAY_BYTES = 1 << 20, 1 << 22
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, _U)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hashes of all substrings of a text in constant time each."""

    up, down = _powers(_BASE, 1 << 12), _powers(pow(_BASE, -1, 2**64), 1 << 12)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Hashes.up):
            size = 2 * len(data)
            Hashes.up, Hashes.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(_VALUES[data] * Hashes.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * Hashes.down[start]
        h = (h ^ (h >> _U(31))) * _U(0x7FB5D329728EA185)
        h = (h ^ (h >> _U(27))) * _U(0x81DADEF4BC2DD44D)
        return h ^ (h >> _U(33))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(x) // width) * width, 2**64 - 1, _U)
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - width + 1], ahead[width - 1 : len(x)])


def runs_of(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash of the whole run, first start, end of starts) of every run of a text."""
    found = []
    gram = min_bytes // 2
    for k in range(0, len(data) - min_bytes + 1, CHUNK):
        part = data[k : k + CHUNK + min_bytes - 1]
        hashes = Hashes(part)
        at = np.arange(len(part) - gram + 1)
        grams = hashes.of(at, at + gram)
        anchors = sliding_minimum(grams, min_bytes - gram + 1)
        # A run ends where the anchor changes or, in periodic text, moves to its next place.
        lo = np.append(0, np.flatnonzero((anchors[1:] != anchors[:-1]) | (grams[: len(anchors) - 1] == anchors[:-1])) + 1)
        hi = np.append(lo[1:], len(anchors))
        found.append((anchors[lo], hashes.of(lo, hi - 1 + min_bytes), lo + k, hi + k))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.empty(0, t) for t in (_U, _U, int, int))


def words_of(text: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them; zeros follow the text."""
    n = len(text) + beyond
    padded = np.concatenate([text, np.zeros(beyond + 8, np.uint8)]).astype(_U)
    word = np.zeros(n, _U)
    for k in range(8):
        word = (word << _U(8)) | padded[k : k + n]
    return word


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` in the order of their first ``depth`` bytes at least.

    Stage one sorts the suffixes that are smaller than their successor, eight bytes
    at a time and only where still tied. Stage two scans the buckets of first bytes
    upwards: the other suffixes follow the order of their successors, already placed.
    """
    n = len(text)
    word = words_of(text, depth)
    # The next differing byte tells whether a suffix is smaller than its successor.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    last = change[np.searchsorted(change, np.arange(n))]
    smaller = text < np.append(text, 0)[last + 1]
    direct = np.flatnonzero(smaller)
    order = np.argsort(word[direct], kind="stable")
    direct = direct[order]
    tied, key = np.arange(len(direct)), word[direct]
    group = np.zeros(len(direct), np.int64)
    for k in range(8, depth + 8, 8):
        # Only suffixes that still equal a neighbour go on, and only groups that differ next are sorted.
        group = np.cumsum(np.append(0, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))[: len(group)])
        more = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        tied, group = tied[more], group[more]
        if not len(tied) or k >= depth:
            break
        key = word[direct[tied] + k]
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[1:][(group[1:] == group[:-1]) & (key[1:] != key[:-1])]] = True
        part = np.flatnonzero(mixed[group])
        order = part[np.lexsort((key[part], group[part]))]
        direct[tied[part]], key[part] = direct[tied[order]], key[order]
    # Places of the buckets: within one first byte, induced suffixes come before direct ones.
    sizes = np.bincount(text, minlength=256)
    bucket = np.cumsum(sizes) - sizes
    induced = np.flatnonzero(~smaller)
    after = bucket + np.bincount(text[induced], minlength=256)
    rank = np.full(n + 1, -1, np.int64)
    first = text[direct]
    begin = np.searchsorted(first, np.arange(256))
    rank[direct] = after[first] + np.arange(len(direct)) - begin[first]
    # A longer repetition of the first byte comes later, and waits for the shorter ones.
    repeat = last[induced] - induced
    steps = np.lexsort((repeat, text[induced]))
    induced, kind = induced[steps], text[induced].astype(np.int64)[steps] * (n + 1) + repeat[steps]
    edges = np.append(np.flatnonzero(np.append(True, kind[1:] != kind[:-1])), len(kind))
    filled = bucket.copy()
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = induced[a:b]
        part = part[np.argsort(rank[part + 1], kind="stable")]
        c = text[part[0]]
        rank[part] = filled[c] + np.arange(len(part))
        filled[c] += len(part)
    array = np.empty(n, np.int64)
    array[rank[:n]] = np.arange(n)
    return array


def repeated_starts(text: np.ndarray, valid: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which valid starts share ``min_bytes`` bytes with another valid start of ``text``."""
    order = suffix_array(text, min_bytes)
    order = order[valid[order]]
    # Common prefixes of neighbours, as far as needed.
    same, word = np.arange(len(order) - 1), words_of(text, min_bytes)
    for k in [*range(0, min_bytes - 7, 8), max(0, min_bytes - 8)]:
        differ = word[order[same] + k] ^ word[order[same + 1] + k]
        same = same[differ >> _U(8 * max(0, 8 - min_bytes)) == 0]
    found = np.zeros(len(text), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found


def intervals(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def row_key() -> Column:
    """Identity of a document: equal rows are copies of each other."""
    return F.xxhash64("doc_id", "text")


def repeated_stretches(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(key, stretches): the starts, as (lo, hi) ranges, of strings that occur elsewhere too."""
    spark = docs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "repeats")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def find_runs(batches):
        for batch in batches:
            for key, text in zip(batch.column("key").to_numpy(), batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
                anchor, run, lo, hi = runs_of(data, min_bytes)
                if len(lo):
                    yield pa.RecordBatch.from_pydict({
                        "key": np.full(len(lo), key), "anchor": anchor.view(np.int64), "run": run.view(np.int64),
                        "lo": lo.astype(np.int32), "hi": hi.astype(np.int32),
                    })

    texts = docs.select(row_key().alias("key"), F.col("text").cast("binary").alias("text"))
    runs = stored(texts.mapInArrow(find_runs, "key long, anchor long, run long, lo int, hi int"))
    shared = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    # Fewer than HOT anchors can hold over 1/HOT of all runs, so these may be broadcast. Their
    # runs are never gathered by anchor: copies are combined first and then dealt by run.
    hot = F.broadcast(shared.where(F.col("n") > runs.count() / HOT).select("anchor"))
    others = runs.join(hot, "anchor", "left_anti").join(shared.select("anchor"), "anchor", "left_semi")

    def combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "lo", "hi")).alias("one"))

    classes = stored(combined(runs.join(hot, "anchor", "left_semi")).unionByName(combined(others)))
    # Runs with a copy repeat throughout; the others are compared with all distinct runs of their anchor.
    whole = runs.join(classes.where(F.col("n") > 1).select("anchor", "run"), ["anchor", "run"]).select("key", "lo", "hi")
    mixed = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("least")).where((F.col("k") > 1) & (F.col("least") == 1))
    pieces = classes.join(mixed.select("anchor"), "anchor", "left_semi").select("anchor", "run", "n", "one.*")
    needed = pieces.groupBy("key").agg(F.collect_list(F.struct("anchor", "run", "n", "lo", "hi")).alias("pieces"))
    cut = (
        texts.join(needed, "key").dropDuplicates(["key"])
        .select("key", "text", F.explode("pieces").alias("p"))
        .select("p.anchor", "p.run", "key", "p.lo", "p.hi", (F.col("p.n") == 1).alias("open"),
                F.expr(f"substring(text, p.lo + 1, p.hi - p.lo + {min_bytes - 1})").alias("bytes"))
    )

    def joined(anchors, ends, bounds):
        """Where suffix arrays end: each takes as many whole arrays of runs as fit, and no anchor twice.

        The arrays of an anchor with several blocks share runs, which would repeat themselves.
        """
        taken, begin = set(), 0
        for k, anchor in enumerate(anchors):
            if taken and (anchor in taken or ends[k] - begin > ARRAY_BYTES):
                yield bounds[k - 1]
                taken, begin = set(), ends[k - 1]
            taken.add(anchor)
        if taken:
            yield bounds[-1]

    def compare(batches):
        for batch in batches:
            rows = batch.column("rows").flatten()
            size = np.array([len(x) for x in rows.field("bytes").to_pylist()])
            ends = np.cumsum(rows.field("block").to_numpy() * 0 + size)
            bounds = np.cumsum([len(x) for x in batch.column("rows")])
            a = 0
            for b in joined(batch.column("anchor").to_pylist(), ends[bounds - 1].tolist(), bounds.tolist()):
                begin = ends[a - 1] if a else 0
                part = rows.slice(a, b - a)
                text = np.frombuffer(b"".join(part.field("bytes").to_pylist()), np.uint8)
                offset = np.append(0, ends[a:b] - begin)
                lo, hi = part.field("lo").to_numpy(), part.field("hi").to_numpy()
                valid = np.zeros(len(text), bool)
                for at, n in zip(offset[:-1].tolist(), (hi - lo).tolist()):
                    valid[at : at + n] = True
                start, end = intervals(repeated_starts(text, valid, min_bytes))
                of = np.searchsorted(offset, start, "right") - 1
                keep = part.field("open").to_numpy(zero_copy_only=False)[of]
                start, end, of = start[keep], end[keep], of[keep]
                yield pa.RecordBatch.from_pydict({
                    "key": part.field("key").to_numpy()[of],
                    "lo": (start - offset[of] + lo[of]).astype(np.int32), "hi": (end - offset[of] + lo[of]).astype(np.int32),
                })
                a = b

    compared = block_pairs(cut, ["anchor"], "run", BLOCK).select("anchor", "rows").mapInArrow(compare, "key long, lo int, hi int")
    return whole.unionByName(compared).distinct().groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("stretches"))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256) of every document.

    ``kept`` holds the bytes left; cuts may fall inside a character.
    """

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, stretches in zip(*(batch.column(c) for c in ("doc_id", "text", "stretches"))):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                if stretches.is_valid:
                    np.add.at(edge, stretches.values.field("lo").to_numpy(), 1)
                    np.add.at(edge, stretches.values.field("hi").to_numpy() + min_bytes - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = data[~gone].tobytes()
                out.append((doc_id.as_py(), kept, len(data), int(gone.sum()), len(intervals(gone)[0]), hashlib.sha256(kept).hexdigest()))
            names = ("doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()))], names
            ) if out else pa.RecordBatch.from_pylist([])

    stretches = repeated_stretches(docs, min_bytes)
    return (
        docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .join(stretches, "key", "left")
        .select("doc_id", "text", "stretches")
        .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )
