"""Jobs of this package over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    decontaminate,
    embeddings,
    html_text,
    language,
    line_cleaning,
    mixing,
    quality,
    ranked_search,
    repeats,
    secrets,
    simhash,
    toxicity,
)
from postlens.llm.samples import fold
from postlens.sources.tables import read_table


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the lexicon is learned without one fold, which checks it."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    lexicon = toxicity.fit(docs, labels.where(fold("doc_id", 4) != 2))
    scored = docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity.score(F.col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_AT).cast("int"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.groups(read_table(spark, root, "documents"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, re-parameterised ones included."""
    return decontaminate.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the strong patterns, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    strong = F.filter("spans", lambda x: x["kind"].isin(*secrets.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.BASE_KINDS],
        F.sha2(secrets.listed(strong), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mixing.take_counts(read_table(spark, root, "documents")).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("size") * F.col("times")).alias("taken")
    )


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return embeddings.near_duplicates(read_table(spark, root, "embeddings"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; the model is learned without one fold, which checks it."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_AT).cast("int"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the model is learned without one fold, which checks it."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs.where(fold("doc_id", 4) != 2))
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language.language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    model = html_text.fit(html_text.example_pages())
    return (
        read_table(spark, root, "pages")
        .select("page_id", "url", html_text.main_text(F.col("html"), model).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long passages that occur elsewhere too."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def judge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept once its failing lines are gone."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", line_cleaning.judged(F.col("text")).alias("judged")).select("doc_id", "judged.*")
