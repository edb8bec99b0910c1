"""Toxicity: misspelling-tolerant lexicon search with context-window scores.

``fit`` learns a lexicon of abusive words and word stems from labelled documents.
The lexicon's trie is intersected with the Levenshtein automaton of distance one
into a single deterministic automaton, which reads every word of a text once and
finds the terms, the stems that start a word, and single-edit misspellings
(``id1ot``, ``morron``). Each hit is then weighed by its context window: abuse
aimed at a reader keeps its weight, a lone term inside quotation marks loses most
of it. A document's score is the chance that at least one hit is real abuse.

Defined results: null and empty texts score 0; without labelled toxic rows the
lexicon is empty and every text scores 0; repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.samples import labelled_texts
from postlens.session import ensure_checkpoint_dir

#: Documents with this score or more are rejected.
REJECT_AT = 0.3
#: Characters on either side of a hit that decide whether it is quoted.
WINDOW = 80
#: What is left of a hit's weight when it stands alone inside quotation marks.
QUOTED_WEIGHT = 0.2
QUOTES = "\"“”„«»‹›"
#: Signs that count as letters when they stand between letters, as in "id*ot".
MASKS = "*@$!"
#: Share of the learned terms that may owe their place to chance.
MAX_CHANCE = 0.1
#: Each mask orders the hashes of a text's word pairs anew; near copies share the first of most orders.
COPY_MASKS = (0, 0x5A3C96E10F784B2D, 0x2DC3A5691E87F0B4, 0x71E8D20BC64F93A5)
WORD, STEM, MISSPELT = 0, 1, 2


@dataclass
class Lexicon:
    """Terms with the share of labelled documents using them that are toxic."""

    terms: list[tuple[str, bool]]  # (letters, is a stem)
    weights: np.ndarray  # (terms, 3): as a word, as a stem, misspelt
    codes: np.ndarray = field(init=False)  # code point -> column of the table; 0: not part of a word
    table: np.ndarray = field(init=False)  # (state, column) -> state; 0 is dead, 1 starts a word
    found: np.ndarray = field(init=False)  # state -> term * 3 + kind at a word's end, or -1

    def __post_init__(self):
        self.codes, self.table, self.found = automaton(self.terms)


def automaton(terms: list[tuple[str, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deterministic automaton of the terms' trie within one edit.

    A state is the set of (trie node, edits so far) that the letters read allow;
    states are made on first sight. Misspellings are sought for whole words of
    five letters or more, since a short word has too many neighbours.
    """
    nodes: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    fuzzy: set[int] = {0}  # nodes on the path of a term that may be misspelt
    for k, (letters, is_stem) in enumerate(terms):
        at = 0
        for c in letters:
            if c not in nodes[at]:
                nodes.append({})
                nodes[at][c] = len(nodes) - 1
            at = nodes[at][c]
            if not is_stem and len(letters) >= 5:
                fuzzy.add(at)
        ends[at] = k
    letters = sorted({c for t, _ in terms for c in t})
    codes = np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.uint16, 0x110000)
    codes[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)

    def closed(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds skipped letters, and keeps a node only at its fewest edits."""
        out = set(items)
        for node, edits in items:
            if edits == 0:
                out |= {(n, 1) for n in nodes[node].values() if n in fuzzy}
        return frozenset((n, e) for n, e in out if e == 0 or (n, 0) not in out)

    def step(state: frozenset[tuple[int, int]], c: str | None) -> frozenset[tuple[int, int]]:
        out = set()
        for node, edits in state:
            if c in nodes[node]:
                out.add((nodes[node][c], edits))
            if edits == 0 and node in fuzzy:
                out.add((node, 1))  # a letter too many
                out |= {(n, 1) for n in nodes[node].values() if n in fuzzy}  # another letter
        return closed({x for x in out if x[1] == 0 or x[0] in fuzzy})

    def stem_of(state: frozenset[tuple[int, int]]) -> int:
        return next((ends[n] for n, e in state if e == 0 and n in ends and terms[ends[n]][1]), -1)

    start = closed({(0, 0)})
    ids, todo = {frozenset(): 0, start: 1}, [start]
    rows, found = {0: np.zeros(len(letters) + 2, np.int32)}, {0: -1, 1: -1}
    while todo:
        state = todo.pop()
        k = ids[state]
        if (stem := stem_of(state)) >= 0:  # whatever follows, the word starts with the stem
            rows[k], found[k] = np.full(len(letters) + 2, k, np.int32), stem * 3 + STEM
            continue
        ended = sorted((e, ends[n]) for n, e in state if n in ends and not terms[ends[n]][1])
        found[k] = ended[0][1] * 3 + (MISSPELT if ended[0][0] else WORD) if ended else -1
        known = {c for n, _ in state for c in nodes[n]}
        targets = {}
        for c in [None, *known]:
            after = step(state, c)
            if after not in ids:
                ids[after] = len(ids)
                todo.append(after)
            targets[c] = ids[after]
        rows[k] = np.full(len(letters) + 2, targets.pop(None), np.int32)
        for c, to in targets.items():
            rows[k][codes[ord(c)]] = to
    table = np.stack([rows[k] for k in range(len(ids))])
    table[:, 0] = 0
    return codes, table, np.array([found[k] for k in range(len(ids))], np.int32)


def find_terms(text: str, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words that the automaton accepts, and what each one is.

    All words move through the automaton together, one letter a step; words
    that match nothing leave after a few letters.
    """
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    columns = np.zeros(len(chars) + 2, np.uint16)
    columns[1:-1] = lexicon.codes[chars]
    if any(c in text for c in MASKS):
        masks = np.flatnonzero(np.isin(chars, [ord(c) for c in MASKS]))
        columns[masks[(columns[masks] > 0) & (columns[masks + 2] > 0)] + 1] = 1
    columns = columns[1:]
    at = starts = np.flatnonzero((columns[:-1] > 0) & (np.append(0, columns[:-2]) == 0))
    state = np.ones(len(at), np.int32)
    hits, kinds = [], []
    while len(at):
        column = columns[at]
        over = column == 0
        if over.any():
            what = lexicon.found[state[over]]
            hits.append(starts[over][what >= 0])
            kinds.append(what[what >= 0])
        state = lexicon.table[state, column]
        alive = state > 0
        at, starts, state = at[alive] + 1, starts[alive], state[alive]
    if not hits:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    return np.concatenate(hits), np.concatenate(kinds)


def quoted(text: str, start: int) -> bool:
    """Whether a hit stands between quotation marks within its context window, on one line."""
    before = text[max(0, start - WINDOW) : start].rpartition("\n")[2]
    after = text[start : start + WINDOW].partition("\n")[0]
    return sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)


def score_text(text: str, lexicon: Lexicon) -> float:
    starts, kinds = find_terms(text, lexicon)
    if not len(starts):
        return 0.0
    clean = 1.0
    for start, kind in zip(starts.tolist(), kinds.tolist()):
        weight = lexicon.weights[kind // 3, kind % 3]
        near = np.abs(starts - start) <= WINDOW
        if near.sum() == 1 and quoted(text, start):
            weight *= QUOTED_WEIGHT
        clean *= 1.0 - weight
    return 1.0 - clean


def score(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text, 0 to 1."""

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, lexicon) if t else 0.0 for t in texts], dtype="float64")

    return toxicity(text)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Lexicon:
    """Lexicon learned from up to ``max_rows`` rows of ``labels`` (doc_id, toxic).

    Every word and every stem of four to eight letters is counted once per document;
    near copies, which share the first hash of their word pairs in one of several orders,
    count as one. A term is kept if almost no clean documents use it and so many toxic ones
    that chance explains at most ``MAX_CHANCE`` of the terms kept. No share of all toxic
    documents is asked for, so the words of a language with few documents are learned too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,40})"), F.lit(1)))
    sample = (
        labelled_texts(docs, labels, "toxic", max_rows)
        .where(F.lower("text").rlike(r"\p{L}{3}"))  # a test of the words themselves would make Spark extract them twice
        .select((F.col("y") == 1).alias("toxic"), words.alias("words"))
        .withColumn("pairs", F.zip_with("words", F.expr("slice(words, 3, size(words))"), lambda a, b: F.xxhash64(a, b)))
        .select("toxic", "words", *[F.array_min(F.transform("pairs", lambda x: x.bitwiseXOR(F.lit(mask)))).alias(f"copy{k}") for k, mask in enumerate(COPY_MASKS)])
    )
    for k in range(len(COPY_MASKS)):
        sample = sample.dropDuplicates([f"copy{k}", "toxic"])
    stems = F.flatten(F.transform(
        "words", lambda w: F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.lit(8), F.length(w) - 1))),
                                       lambda n: F.substring(w, F.lit(1), n))
    ))
    terms = F.array_union(F.transform("words", lambda w: F.concat(w, F.lit("$"))), stems)
    counts = (
        sample.select("toxic", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
        .checkpoint()
    )
    rows = sample.agg(F.count_if("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    if not rows["t"]:
        return Lexicon([], np.zeros((0, 3)))
    base = (rows["t"] + 1) / (rows["n"] + 2)
    telling = F.col("c") * 20 <= F.col("t")
    spread = (
        counts.groupBy(F.least(F.col("t") + F.col("c"), F.lit(30)).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(telling).alias("telling"))
        .collect()
    )
    by_chance = lambda k: sum(base ** r["k"] * r["n"] for r in spread if r["k"] >= k)
    found = lambda k: sum(r["telling"] for r in spread if r["k"] >= k)
    least = next((k for k in range(2, 30) if by_chance(k) < MAX_CHANCE * found(k)), 30)
    # Bounded by the words of the sample.
    kept = counts.where((F.col("t") >= least) & telling & (F.length("term") >= 4)).collect()
    # The most documents that use one word with a given start.
    one_word: dict[str, int] = {}
    for r in kept:
        if r["term"].endswith("$"):
            for n in range(4, len(r["term"])):
                one_word[r["term"][:n]] = max(r["t"], one_word.get(r["term"][:n], 0))
    words = {r["term"][:-1] for r in kept if r["term"].endswith("$")}
    # A stem covers every longer term that starts with it.
    terms_kept: list[tuple[str, bool]] = []
    weights: list[float] = []
    stems_kept: set[str] = set()
    for r in sorted(kept, key=lambda r: (r["term"].endswith("$"), len(r["term"]), r["term"])):
        letters = r["term"].rstrip("$")
        if any(letters[:n] in stems_kept for n in range(4, len(letters) + 1)):
            continue
        # One word is kept as a word, so that its misspellings are found too.
        is_stem = not r["term"].endswith("$")
        if is_stem and (letters in words or one_word.get(letters, 0) >= 0.9 * r["t"]):
            continue
        stems_kept |= {letters} if is_stem else set()
        terms_kept.append((letters, is_stem))
        weights.append(r["t"] / (r["t"] + r["c"] + 1.0))
    order = sorted(range(len(weights)), key=lambda k: (-weights[k], terms_kept[k]))
    lexicon = Lexicon([terms_kept[k] for k in order], np.repeat(np.array([weights[k] for k in order])[:, None], 3, 1))
    return weigh_misspellings(lexicon, counts)


def weigh_misspellings(lexicon: Lexicon, counts: DataFrame) -> Lexicon:
    """Weighs each term's misspellings by the sample's own near-words; mostly clean ones count for nothing."""

    @F.pandas_udf("int")
    def misspelt(words: pd.Series) -> pd.Series:
        # All words of a batch are read as one text.
        words = [w[:-1].lower() for w in words]
        ends = np.cumsum([len(w) + 1 for w in words])
        starts, kinds = find_terms(" ".join(words), lexicon)
        near = kinds % 3 == MISSPELT
        found = np.full(len(words), -1, np.int32)
        found[np.searchsorted(ends, starts[near], "right")] = kinds[near] // 3
        return pd.Series(found)

    near = (
        counts.where(F.col("term").endswith("$"))
        .select(misspelt("term").alias("k"), "t", "c")
        .where(F.col("k") >= 0)
        .groupBy("k")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .collect()
    )
    lexicon.weights[:, MISSPELT] *= 0.8  # never seen misspelt: nearly as telling as the word
    for r in near:
        share = (r["t"] + 0.5) / (r["t"] + r["c"] + 1)
        lexicon.weights[r["k"], MISSPELT] = min(lexicon.weights[r["k"], WORD], share) if share > 0.5 else 0.0
    return lexicon


def remove_toxic(docs: DataFrame, lexicon: Lexicon, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents whose score stays below ``reject_at``, all columns as they were."""
    return docs.where(score(F.col("text"), lexicon) < F.lit(reject_at))
