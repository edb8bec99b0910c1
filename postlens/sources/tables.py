"""Reading stored tables and writing per-search result folders.

Tables live as Parquet under one root folder (``<root>/<name>.parquet``). Every
reader returns a lazy DataFrame, so Catalyst pushes filters and column pruning
into the scan. Per-search sinks use ``partitionBy('dataset_id')`` so one write
produces one folder per search in a single distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlens import schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_posts_json(
    spark: SparkSession, path: str, dataset_id: int | None = None, set_aside: str | None = None
) -> DataFrame:
    """Scan JSON-lines post files into typed posts.

    A malformed line fails the job. With a folder in ``set_aside`` such lines are
    written there instead, as (file, line) rows, and the posts are those of all other
    lines; blank lines are skipped either way. With ``dataset_id`` the posts get that
    id and a ``seq`` from their file order: files are read in name order and rows keep
    their order within a file.
    """
    if set_aside is None:
        raw = spark.read.schema(schema.POST_FIELDS).option("mode", "FAILFAST").json(path)
    else:
        text = spark.read.text(path).where(~F.col("value").rlike(r"^\s*$"))
        layout = StructType([*schema.POST_FIELDS.fields, StructField("_malformed", StringType())])
        post = F.from_json("value", layout, {"columnNameOfCorruptRecord": "_malformed"})
        parsed = text.select("_metadata", "value", post.alias("post"))
        broken = F.col("post").isNull() | F.col("post._malformed").isNotNull()
        parsed.where(broken).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")).write.parquet(set_aside)
        raw = parsed.where(~broken).select("_metadata", "post.*").drop("_malformed")
    if dataset_id is None:
        return raw.select(*schema.POST_FIELD_NAMES)
    # File order is (file name, split offset, row within the split); the row id
    # grows within a task, so the three give every line a stable position.
    ordered = raw.select(
        *schema.POST_FIELD_NAMES,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    from postlens.operators.ordering import dense_position

    numbered = dense_position(ordered, [], ["_file", "_block", "_row"], "seq")
    return numbered.select(
        F.lit(dataset_id).cast("long").alias("dataset_id"), "seq", *schema.POST_FIELD_NAMES
    )


def read_media_folder(spark: SparkSession, path: str, dataset_id: int) -> DataFrame:
    """Stored photo files of one search as (dataset_id, file, content) rows.

    Spark's file sources skip names starting with '_' or '.', so stored names
    should not start with those characters.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.lit(dataset_id).cast("long").alias("dataset_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file"),
        "content",
    )


def read_count_csv(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read per-search count tables written by ``write_per_dataset`` back into rows.

    The CSV layout writes an empty key and a missing one alike; count tables
    never hold a missing key, so an empty field reads back as ''.
    """
    schema_ddl = f"`{key}` string, `count` long"
    return (
        spark.read.schema(schema_ddl + ", dataset_id long")
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
        .select("dataset_id", F.coalesce(F.col(key), F.lit("")).alias(key), "count")
    )


def write_checksums(checksums: DataFrame, path: str) -> None:
    """Write per search a checksum list of '<md5> <file>' lines."""
    lines = checksums.select(
        "dataset_id", F.concat_ws(" ", F.col("md5"), F.col("file")).alias("value")
    ).distinct()
    write_per_dataset(lines, path, fmt="text", order_by=["value"])


def write_per_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order_by: list[str] | None = None,
    header: bool = True,
    presorted: bool = False,
) -> None:
    """Write one folder per ``dataset_id`` (``dataset_id=<id>/part-*``).

    CSV output keeps quotes, commas and newlines inside values: quoting uses
    ``"`` doubling, empty strings stay empty and white space is kept. Rows are
    range partitioned on (dataset_id, order) — or (dataset_id, row hash) without
    ``order_by`` — so each task writes into few search folders and a huge
    search is still split over many tasks; with ``order_by`` part files are
    numbered in range order. ``presorted`` keeps the caller's partitioning
    and order.
    """
    out = df
    if presorted:
        pass
    elif order_by:
        keys = ["dataset_id", *order_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        # Each task takes a slice of one or a few searches, so a search's folder
        # gets a few files (many for a huge search) instead of one per task.
        names = [c for c in df.columns if df.columns.count(c) == 1]
        spread = F.xxhash64(*[F.col(c) for c in names])
        out = out.repartitionByRange("dataset_id", spread).sortWithinPartitions("dataset_id")
    writer = out.write.mode("overwrite").partitionBy("dataset_id")
    if fmt == "csv":
        writer = (
            writer.option("header", header)
            .option("escape", '"')
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("lineSep", "\n")
        )
        writer.csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "text":
        writer.text(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
