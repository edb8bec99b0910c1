"""Language identification by hierarchical discrimination.

A text is first assigned to a language family; then one-versus-one linear support
vector machines separate the related languages within it. Features are hashed byte
sequences of one to three bytes over the whole text, so any script works.

Defined results: null texts and texts without a letter are ``und`` with score 0;
languages outside the table of families are families of their own; without labelled
rows every text is ``und``; repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.samples import labelled_texts

UNDETERMINED = "und"
FEATURES = 2048
CHUNK = 1 << 20
#: Members of each language family, as ISO 639-1 codes.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "iranian": "fa ku ps tg",
    "indic": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language.lower()[:2] in members.split()), language)


def byte_features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed counts of one to three bytes."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(FEATURES)
    for k in range(0, len(data), CHUNK):  # bounded memory; chunks overlap by two bytes
        x = data[max(0, k - 2) : k + CHUNK].astype(np.uint32)
        new = min(k, 2)
        pairs = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + x[2:] * np.uint32(0x27D4EB2F)
        for grams in (x[new:] * np.uint32(0x165667B1), pairs[max(0, new - 1) :], triples):
            counts += np.bincount(grams >> np.uint32(21), minlength=FEATURES)
    root = np.sqrt(counts)
    return root / max(np.sqrt(counts.sum()), 1.0)


def linear_svm(x: np.ndarray, y: np.ndarray, rounds: int = 30, penalty: float = 1e-3) -> np.ndarray:
    """Weights with a bias at the end that separate y = 1 from y = -1: hinge loss by stochastic subgradients."""
    x = np.column_stack([x, np.full(len(x), 0.3, x.dtype)])
    cost = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    w, mean, random = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.random.default_rng(0)
    step = 0
    for turn in range(rounds):
        for batch in np.array_split(random.permutation(len(x)), max(1, len(x) // 32)):
            step += 1
            wrong = batch[y[batch] * (x[batch] @ w) < 1]
            w *= 1 - 1 / (step + 10)
            w += (cost[wrong] * y[wrong]) @ x[wrong] / (penalty * (step + 10) * len(batch))
            if turn >= rounds // 2:
                mean += w
    mean[-1] *= 0.3
    return mean / max(1, step - step * (rounds // 2) // rounds)


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    family_weights: np.ndarray  # one row per family
    pair_weights: dict[str, np.ndarray]  # per family, one row per pair of its languages

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """The language and how sure the two levels are of it."""
        x = np.append(features, 1.0)
        names = list(self.families)
        margins = self.family_weights @ x
        best = int(margins.argmax())
        runner_up = np.delete(margins, best).max() if len(names) > 1 else -1.0
        languages = self.families[names[best]]
        margin = (margins[best] - runner_up) / 2 if len(names) > 1 else 1.0
        if len(languages) == 1:
            return languages[0], float(1 / (1 + np.exp(-2 * margin)))
        duels = self.pair_weights[names[best]] @ x
        votes = np.zeros(len(languages))
        for (a, b), d in zip(combinations(range(len(languages)), 2), duels):
            votes[a if d > 0 else b] += 1 + np.tanh(abs(d)) / len(duels) / 2
        winner = int(votes.argmax())
        least = min(abs(d) for p, d in zip(combinations(range(len(languages)), 2), duels) if winner in p)
        return languages[winner], float(1 / (1 + np.exp(-2 * min(margin, least))))


def fit(docs: DataFrame, max_rows: int = 3000) -> LanguageModel | None:
    """Model learned from up to ``max_rows`` rows of (doc_id, text, lang) that have a language."""

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: byte_features(t).astype(np.float32))

    sample = labelled_texts(docs, docs, "lang", max_rows).where(F.col("text").rlike(r"\p{L}"))
    rows = sample.select(features("text").alias("x"), "y").toArrow()
    if not len(rows):
        return None
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    y = np.array(rows["y"].to_pylist())
    families: dict[str, list[str]] = {}
    for language in sorted(set(y)):
        families.setdefault(family_of(language), []).append(language)
    of = np.array([family_of(language) for language in y])
    sign = lambda mask: np.where(mask, 1.0, -1.0)
    pairs = {
        name: np.stack([
            linear_svm(x[(y == a) | (y == b)], sign(y[(y == a) | (y == b)] == a)) for a, b in combinations(members, 2)
        ])
        for name, members in families.items() if len(members) > 1
    }
    return LanguageModel(families, np.stack([linear_svm(x, sign(of == name)) for name in families]), pairs)


def language(text: Column, model: LanguageModel | None) -> Column:
    """struct<lang_pred, score> of a text."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [
            model.predict(byte_features(t)) if model and t and any(map(str.isalpha, t)) else (UNDETERMINED, 0.0) for t in texts
        ]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify(text)
