"""From raw documents to a training mix: filter, de-duplicate, decontaminate, redact, mix.

Each stage is a function of (spark, docs, sf_dir): ``docs`` is all that the stage
before kept, ``sf_dir`` the folder of stored tables. ``run`` writes every stage as
Parquet under the shared work folder and reads it back, so a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import decontaminate, mixing, secrets, simhash, toxicity
from postlens.session import drop_work_dir, dropping_work_dirs, work_dir
from postlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not abusive; the lexicon is learned from the labelled documents."""
    lexicon = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.remove_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    What a stage stored for itself, and the output of the stage before, are removed
    once its own output is written.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        with dropping_work_dirs(spark):
            stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            drop_work_dir(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
