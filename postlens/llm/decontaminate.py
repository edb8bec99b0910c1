"""Benchmark decontamination by template canonicalisation.

Numbers, units and names inside sentences become typed placeholders, so a question
whose figures or people were changed keeps its template. A capital at the start of a
sentence may mean a name or not, so windows with such a word are taken in both forms.
Windows of five template words are hash-joined with those of the benchmark; matches
along one alignment must then fill the slots consistently: one value of the item stands
for one value of the document, the most frequent one, and windows that say otherwise
do not count. An item is found in a document when the others cover at least 0.8 of its
windows.

Everyday windows stand in many documents and items. An item that is found covers all but
a fifth of its windows, so at least one of its rarest fifth and one more: only documents
that hold one of those are compared with the item at all.

The benchmark may have any size. What every task holds of it is a bitmap of fixed
size that lets through the few windows worth shuffling; the join itself is exact.

Defined results: null and empty texts match nothing, on either side; texts under
five words are one window; windows with fewer than two plain words say nothing and
are left out on both sides; copies of an item are found like the item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

WINDOW_WORDS = 5
MIN_COVERED = 0.8
MIN_PLAIN_WORDS = 2
#: Words of several texts that are hashed together.
POOL_WORDS = 16_384
#: Entries of the bitmap of benchmark windows.
BITMAP_SIZE = 2**22
#: Units of measure, recognised right after a number.
UNITS = frozenset(
    "% mm cm m km in ft mi mg g kg t oz lb ml l gal s sec min h hr hrs ms day days week weeks month months "
    "year years hour hours minute minutes second seconds meter meters metre metres kilometer kilometers mile "
    "miles gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent "
    "cents usd eur gbp degrees percent kmh mph".split()
)
PUNCTUATION = ".,;:!?\"'()[]{}«»“”„…*#&$%"
#: Flags in the low bits of a word's code.
NUMBER, CAPITAL, ENDS, UNIT = 1, 2, 4, 8
#: Codes of the placeholders.
SLOT_NUMBER, SLOT_NAME, SLOT_UNIT = 16, 32, 48
_WINDOWS = "doc_id long, window long, at int, slots array<string>"


class WordCodes(dict):
    """Code of each word: a hash of its lower-cased letters with flags in the low bits."""

    def __missing__(self, word: str) -> int:
        # Most words are plain letters, which the first test of each line tells.
        core = word if word.isalpha() else word.strip(PUNCTUATION) or word
        lower = core.lower()
        flags = NUMBER if not core.isalpha() and any(map(str.isdigit, core)) else 0
        if core[0].isupper():
            flags |= CAPITAL
        if lower in UNITS:
            flags |= UNIT
        if not word[-1].isalpha() and word.rstrip("\"'”»)")[-1:] in (".", "!", "?", ":"):
            flags |= ENDS
        if len(self) > 500_000:  # bounded memory
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(lower) & ~15 | flags
        return code


def pooled(texts: Iterable[tuple[int, str | None]]) -> Iterator[tuple[list[int], list[str], np.ndarray]]:
    """(ids, words, where each text starts): the words of many texts in one list; a text below a window is alone."""
    ids, words, starts = [], [], []
    for key, text in texts:
        own = text.split() if text else []
        if 0 < len(own) < WINDOW_WORDS:
            yield [key], own, np.zeros(1, np.int64)
        elif own:
            ids.append(key)
            starts.append(len(words))
            words += own
            if len(words) > POOL_WORDS:
                yield ids, words, np.array(starts)
                ids, words, starts = [], [], []
    if ids:
        yield ids, words, np.array(starts)


def template_windows(words: list[str], codes: WordCodes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(window hashes, which of them say enough, first word of each, its slots as bits) of texts that start at ``starts``.

    Every capitalised first word of a sentence gives its windows twice, as a word and as a name.
    """
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    flag = (code & np.uint64(15)).astype(np.int64)
    number = flag & NUMBER > 0
    first = np.append(True, flag[:-1] & ENDS > 0)
    after_number = np.append(False, number[:-1])
    first[starts], after_number[starts] = True, False
    unit = (flag & UNIT > 0) & after_number
    capital = (flag & CAPITAL > 0) & ~number & ~unit
    name, either = capital & ~first, capital & first
    slot = (number | name | unit).astype(np.int64)
    word = code & ~np.uint64(15)
    word[number], word[unit], word[name] = SLOT_NUMBER, SLOT_UNIT, SLOT_NAME
    n = min(WINDOW_WORDS, len(words))
    count = len(words) - n + 1

    def mixed(hashes: np.ndarray, following: np.ndarray | np.uint64) -> np.ndarray:
        hashes = (hashes ^ following) * np.uint64(0x9E3779B97F4A7C15)
        return hashes ^ hashes >> np.uint64(29)

    hashes, slots = np.zeros(count, np.uint64), np.zeros(count, np.int64)
    # Windows with a first word read as a name: where they start, their hashes and slots.
    at, named, filled = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for k in range(n):
        new, again = np.flatnonzero(either[k : k + count]), either[at + k]
        branch = mixed(np.concatenate([hashes[new], named[again]]), np.uint64(SLOT_NAME))
        branch_filled = np.concatenate([slots[new], filled[again]]) | 1 << k
        branch_at = np.concatenate([new, at[again]])
        named, filled = mixed(named, word[at + k]), filled | slot[at + k] << k
        hashes, slots = mixed(hashes, word[k : k + count]), slots | slot[k : k + count] << k
        at, named, filled = np.concatenate([at, branch_at]), np.concatenate([named, branch]), np.concatenate([filled, branch_filled])
    slots, at = np.concatenate([slots, filled]), np.concatenate([np.arange(count), at])
    said = n - np.bitwise_count(slots) >= min(MIN_PLAIN_WORDS, n)
    crossing = np.zeros(count, bool)  # windows that begin in one text and end in the next
    for k in range(1, n):
        crossing[starts[starts >= k] - k] = True
    return np.concatenate([hashes, named]), said & ~crossing[at], at, slots


def _windows(texts: DataFrame, id_col: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """Template windows of every text; with ``bitmap`` only those it lets through."""

    def scan(batches):
        codes = WordCodes()
        for batch in batches:
            ids, windows, at, slots = [], [], [], []
            for keys, words, begins in pooled(zip(batch["id"], batch["text"])):
                hashes, said, starts, filled = template_windows(words, codes, begins)
                if bitmap is not None:
                    k = hashes & np.uint64(BITMAP_SIZE - 1)
                    said &= (bitmap[k >> np.uint64(3)] >> (k & np.uint64(7)).astype(np.uint8)) & 1 > 0
                text = np.searchsorted(begins, starts[said], "right") - 1
                ids += [keys[k] for k in text.tolist()]
                at += (starts[said] - begins[text]).tolist()
                for p, bits in zip(starts[said].tolist(), filled[said].tolist()):
                    slots.append([words[p + q].strip(PUNCTUATION).lower() for q in range(WINDOW_WORDS) if bits >> q & 1])
                windows.append(hashes[said].view(np.int64))
            if ids:
                yield pd.DataFrame({"doc_id": ids, "window": np.concatenate(windows), "at": at, "slots": slots})

    return (
        texts.where(F.col(id_col).isNotNull() & F.col("text").isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), "text")
        .mapInPandas(scan, _WINDOWS)
    )


def consistent(windows: list[dict]) -> dict:
    """Windows of an alignment whose slots all hold the most frequent value for the item's value.

    Among equally frequent values the unchanged one is taken, then the last in order.
    """
    fills = [[(f["item_slots"], f["slots"]) for f in w["fills"]] for w in windows]
    votes = Counter(f for fill in fills for f in fill)
    chosen = dict(sorted(votes, key=lambda f: (votes[f], f[0] == f[1], f)))  # the last one stays
    kept = [k for k, fill in enumerate(fills) if all(chosen[a] == b for a, b in fill)]
    return {"found": sorted({windows[k]["item_at"] for k in kept}), "changed": any(a != b for k in kept for a, b in fills[k])}


def rarest_windows(items: DataFrame, windows: DataFrame, min_covered: float) -> DataFrame:
    """(item_id, window): so many of each item's rarest places that whoever covers the item holds one of them."""
    often = windows.groupBy("window").agg(F.count(F.lit(1)).alias("often"))
    # A place with a capitalised first word has several windows.
    places = items.join(often, "window", "left").groupBy("item_id", "item_at").agg(F.coalesce(F.sum("often"), F.lit(0)).alias("often"))
    item = Window.partitionBy("item_id")
    may_miss = F.floor(F.count(F.lit(1)).over(item) * (1 - min_covered) + 1e-9)
    rank = F.row_number().over(item.orderBy("often", "item_at"))
    asked = places.select("item_id", "item_at", rank.alias("rank"), may_miss.alias("may_miss")).where("rank <= may_miss + 1")
    return items.join(asked, ["item_id", "item_at"]).select("item_id", "window").distinct()


def find_items(docs: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """(doc_id, item_id, covered, changed): benchmark items found in documents.

    ``covered`` is the share of the item's windows found, ``changed`` tells whether
    some slot holds another value than in the item.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = _windows(benchmark, "item_id").select(
        F.col("doc_id").alias("item_id"), "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots")
    ).distinct()
    places = items.select(F.col("window").bitwiseAND(BITMAP_SIZE - 1).alias("k")).distinct()
    bitmap = np.zeros(BITMAP_SIZE, np.uint8)
    bitmap[places.toPandas()["k"].to_numpy()] = 1
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n"))
    pairs = F.arrays_zip("item_slots", "slots")
    windows = _windows(docs, "doc_id", np.packbits(bitmap, bitorder="little")).checkpoint()
    candidates = windows.join(rarest_windows(items, windows, min_covered), "window").select("doc_id", "item_id").distinct()

    @F.pandas_udf("found array<int>, changed boolean")
    def settle(alignments: pd.Series) -> pd.DataFrame:
        nothing = {"found": None, "changed": None}
        return pd.DataFrame([nothing if a is None else consistent(a) for a in alignments], columns=["found", "changed"])

    aligned = (
        windows.join(candidates, "doc_id")
        .join(items, ["item_id", "window"])
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set(F.struct("item_at", pairs.alias("fills"))).alias("windows"))
        .withColumn("fills", F.array_distinct(F.flatten("windows.fills")))
        # Only alignments in which one value of the item stands for several need their windows sorted out.
        .withColumn("mixed", F.size("fills") > F.size(F.array_distinct("fills.item_slots")))
        .withColumn("settled", settle(F.when(F.col("mixed"), F.col("windows"))))
    )
    return (
        aligned.select(
            "doc_id",
            "item_id",
            F.explode(F.when(F.col("mixed"), F.col("settled.found")).otherwise(F.col("windows.item_at"))).alias("item_at"),
            F.when(F.col("mixed"), F.col("settled.changed")).otherwise(F.exists("fills", lambda x: x["item_slots"] != x["slots"])).alias("changed"),
        )
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("item_at").alias("found"), F.every("changed").alias("changed"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("covered"), "changed")
        .where(F.col("covered") >= min_covered)
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """The documents that hold no benchmark item; all columns as they were.

    Documents are known by a hash of their text, so those without an id are judged too,
    and those that share an id each by their own text.
    """
    text_hash = F.xxhash64("text")
    found = find_items(docs.select(text_hash.alias("doc_id"), "text"), benchmark, min_covered).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["text"].isNotNull() & (text_hash == F.col("_found")), "left_anti").select(*docs.columns)
