"""Quality classifier: a factorisation machine over words, structure and length.

Features are hashed words with their damped frequencies, and statistics of a text's
structure and size cut into bins. Every two features interact through low-rank
factors. The sum over all pairs comes from the identity
``2 * sum(<v_i, v_j> x_i x_j) = |sum(v_i x_i)|^2 - sum(|v_i|^2 x_i^2)``, so a text is
scored in time linear in its length.

Defined results: null and empty texts are scored by their structure alone; without
labelled rows every text scores 0.5; repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.samples import labelled_texts

#: Texts with this score or more are predicted to be good.
GOOD_AT = 0.3
WORD_FEATURES = 2**14
BINS = 8
FACTORS = 8
#: Kinds of byte: lower case, upper case, digit, white space, end of sentence, other ASCII signs, beyond ASCII.
_KINDS = np.array([
    3 if chr(b).isspace() and b < 128 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
    else 4 if chr(b) in ".!?," else 6 if b >= 128 else 5
    for b in range(256)
])


class WordBuckets(dict):
    """Hash bucket of each word, kept for words seen again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:  # bounded memory
            self.clear()
        self[word] = bucket = xxhash.xxh32_intdigest(word) % WORD_FEATURES
        return bucket


def features(text: str | None, buckets: WordBuckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word features, their values, statistics of structure and size) of a text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    counts = np.bincount(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)), minlength=WORD_FEATURES)
    index = np.flatnonzero(counts)
    value = np.log1p(counts[index])
    value /= max(1e-9, np.sqrt((value * value).sum()))
    kinds = np.zeros(7)
    raw = np.frombuffer(data, np.uint8)
    for k in range(0, len(raw), 1 << 20):
        kinds += np.bincount(_KINDS[raw[k : k + (1 << 20)]], minlength=7)
    lines = data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    stats = [
        *(kinds / size), np.log1p(len(data)), size / n, len(index) / n, len(set(words)) / n, len(set(lines)) / len(lines),
        np.log1p(len(lines)), n / len(lines), counts.max(initial=0) / n,
    ]
    return index, value, np.array(stats)


@dataclass
class FactorisationMachine:
    edges: np.ndarray  # (statistics, BINS - 1): borders of the bins
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def row(self, index: np.ndarray, value: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All features of a text: words, then one bin per statistic."""
        bins = WORD_FEATURES + np.arange(len(stats)) * BINS + (stats[:, None] > self.edges).sum(1)
        return np.append(index, bins), np.append(value, np.full(len(bins), 0.5))

    def margin(self, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
        v = self.factors[index] * value[:, None]
        total = v.sum(0)
        return self.bias + self.linear[index] @ value + 0.5 * float(total @ total - (v * v).sum()), total


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, rounds: int = 8) -> FactorisationMachine | None:
    """Model learned from up to ``max_rows`` rows of ``labels`` (doc_id, quality), both classes weighing the same."""

    @F.pandas_udf("i array<int>, v array<double>, s array<double>")
    def extract(texts: pd.Series) -> pd.DataFrame:
        buckets = WordBuckets()
        return pd.DataFrame([features(t, buckets) for t in texts], columns=["i", "v", "s"])

    rows = labelled_texts(docs, labels, "quality", max_rows).select(extract("text").alias("f"), "y").select("f.*", "y").toArrow().to_pandas()
    if not len(rows):
        return None
    stats = np.stack(rows["s"].to_numpy())
    random = np.random.default_rng(0)
    size = WORD_FEATURES + stats.shape[1] * BINS
    model = FactorisationMachine(
        np.quantile(stats, np.arange(1, BINS) / BINS, axis=0).T, 0.0, np.zeros(size), random.normal(0, 0.01, (size, FACTORS))
    )
    data = [model.row(i, v, s) for i, v, s in zip(rows["i"], rows["v"], rows["s"])]
    y = rows["y"].to_numpy() == 1
    weight = np.where(y, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    seen_linear, seen_factors, seen_bias = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(rounds):  # logistic loss with step sizes by feature
        for k in random.permutation(len(data)):
            index, value = data[k]
            margin, total = model.margin(index, value)
            slope = weight[k] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[k])
            by_word = slope * value + 1e-5 * model.linear[index]
            by_factor = slope * value[:, None] * (total - model.factors[index] * value[:, None]) + 1e-4 * model.factors[index]
            seen_linear[index] += by_word**2
            seen_factors[index] += by_factor**2
            seen_bias += slope**2
            model.linear[index] -= 0.1 * by_word / np.sqrt(seen_linear[index])
            model.factors[index] -= 0.02 * by_factor / np.sqrt(seen_factors[index])
            model.bias -= 0.1 * slope / np.sqrt(seen_bias)
    return model


def score(text: Column, model: FactorisationMachine | None) -> Column:
    """Quality of a text, 0 to 1."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        buckets = WordBuckets()
        margins = [model.margin(*model.row(*features(t, buckets)))[0] if model else 0.0 for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return quality(text)
