"""Bounded samples of labelled documents, for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold of a row: crc32 of the key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, y): up to ``max_rows`` labelled documents, the same ones at every run.

    Rows are taken in the order of a hash of their id, over the narrow labels table;
    only the chosen ids meet the texts. Rows without a text or a label teach nothing.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id").select("text", "y")
