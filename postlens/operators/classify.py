"""Text classifiers trained on the archive itself: post language and sensitivity.

Both use distributed ``pyspark.ml`` pipelines on hashed features, so training
is a few passes over the labelled posts and nothing is collected to the
driver. Posts are identified by id (copies of a post share text and label);
every post whose id is divisible by 10 is held out from training and scored.

* language: character 1- to 3-grams (scripts and spelling habits), hashed,
  multinomial naive Bayes (one counting pass, any number of labels).
* sensitivity: word and character 3- and 4-gram features, class-weighted logistic
  regression; the model is fit without a validation slice of the training
  posts (ids ending in 5), on which the decision threshold maximising F1 is
  chosen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MOD = 10
# Hashed feature space per n-gram size; small enough for dense per-task gradients.
FEATURES = 1 << 15


def labelled_posts(posts: DataFrame, label: str) -> DataFrame:
    """One row per distinct post id with its text and label (null when unknown)."""
    return (
        posts.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("post_id"))
        .agg(F.max("text").alias("text"), F.max(label).alias("label"))
    )


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = (F.col("post_id") % HOLDOUT_MOD) == 0
    return df.where(~held), df.where(held & F.col("text").isNotNull())


def _char_features(prefix: str, sizes: tuple[int, ...]) -> tuple[list, list[str]]:
    chars = RegexTokenizer(inputCol="clean", outputCol=f"{prefix}_chars", pattern="", gaps=True,
                           minTokenLength=1, toLowercase=True)
    stages, cols = [chars], []
    for n in sizes:
        src = f"{prefix}_chars"
        if n > 1:
            ng = NGram(n=n, inputCol=src, outputCol=f"{prefix}_g{n}")
            stages.append(ng)
            src = ng.getOutputCol()
        tf = HashingTF(inputCol=src, outputCol=f"{prefix}_tf{n}", numFeatures=FEATURES)
        stages.append(tf)
        cols.append(tf.getOutputCol())
    return stages, cols


def _clean_text(df: DataFrame) -> DataFrame:
    # Links, mentions and hashtags are shared across languages; drop them.
    cleaned = F.regexp_replace(F.col("text"), r"https?://\S+|[@#]\w+|RT\s", " ")
    return df.withColumn("clean", F.coalesce(cleaned, F.lit("")))


def lang_classifier(posts: DataFrame) -> DataFrame:
    """Predicted language label of every held-out post with text."""
    data = labelled_posts(posts, "lang")
    train, held = _split(data)
    train = train.where(F.col("label").isNotNull() & (F.col("label") != "und") & F.col("text").isNotNull())
    stages, cols = _char_features("c", (1, 2, 3))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    model = Pipeline(
        stages=[
            *stages,
            VectorAssembler(inputCols=cols, outputCol="features"),
            indexer,
            NaiveBayes(featuresCol="features", labelCol="y", smoothing=0.1, modelType="multinomial"),
        ]
    ).fit(_clean_text(train))
    labels = model.stages[-2].labels
    scored = model.transform(_clean_text(held.drop("label").withColumn("label", F.lit(labels[0]))))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored).select("post_id", "predicted")


def sensitive_classifier(posts: DataFrame) -> DataFrame:
    """Sensitivity score and flag of every held-out post with text."""
    data = labelled_posts(posts, "possibly_sensitive")
    train, held = _split(data)
    train = train.where(F.col("label").isNotNull() & F.col("text").isNotNull()).withColumn(
        "y", F.col("label").cast("double")
    )
    positives = train.agg(F.avg("y")).first()[0] or 0.0
    weight = F.when(F.col("y") == 1.0, F.lit(0.5 / max(positives, 1e-6))).otherwise(
        F.lit(0.5 / max(1.0 - positives, 1e-6))
    )
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", toLowercase=True)
    wtf = HashingTF(inputCol="words", outputCol="wtf", numFeatures=FEATURES)
    cstages, ccols = _char_features("s", (3, 4))
    idf = IDF(inputCol="raw", outputCol="features", minDocFreq=2)

    def pipeline() -> Pipeline:
        return Pipeline(
            stages=[
                words, wtf, *cstages,
                VectorAssembler(inputCols=["wtf", *ccols], outputCol="raw"),
                idf,
                LogisticRegression(featuresCol="features", labelCol="y", weightCol="w",
                                   regParam=0.01, elasticNetParam=0.0, maxIter=30),
            ]
        )

    prepared = _clean_text(train.withColumn("w", weight))
    valid_mask = (F.col("post_id") % HOLDOUT_MOD) == 5
    probe = pipeline().fit(prepared.where(~valid_mask))
    scored_valid = probe.transform(prepared.where(valid_mask)).select(
        "y", vector_to_array("probability")[1].alias("score")
    )
    threshold = _best_threshold(scored_valid)
    scored = probe.transform(_clean_text(held.withColumn("y", F.lit(0.0)).withColumn("w", F.lit(1.0))))
    return scored.select(
        "post_id",
        (vector_to_array("probability")[1] >= F.lit(threshold)).alias("predicted"),
        vector_to_array("probability")[1].cast("double").alias("score"),
    )


def _best_threshold(scored: DataFrame) -> float:
    """The score cut with the best F1 on a validation slice (a 100-point grid, one pass)."""
    grid = [i / 100 for i in range(1, 100)]
    aggs = []
    for i, t in enumerate(grid):
        pred = F.col("score") >= F.lit(t)
        aggs.append(F.sum((pred & (F.col("y") == 1.0)).cast("long")).alias(f"tp{i}"))
        aggs.append(F.sum(pred.cast("long")).alias(f"pp{i}"))
    aggs.append(F.sum((F.col("y") == 1.0).cast("long")).alias("pos"))
    row = scored.agg(*aggs).first()
    best, best_t = -1.0, 0.5
    for i, t in enumerate(grid):
        tp, pp, pos = row[f"tp{i}"] or 0, row[f"pp{i}"] or 0, row["pos"] or 0
        f1 = 2 * tp / (pp + pos) if pp + pos else 0.0
        if f1 > best:
            best, best_t = f1, t
    return best_t
