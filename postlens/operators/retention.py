"""Removing what is still stored for searches that their owners deleted.

The archive store keeps each table as one folder per search: ``posts``, ``media_files``
and ``fingerprints`` by search id, ``post_lines`` by the folder that the search was
delivered to. Removing a search then means replacing its folders, and no other row is
read or written again.

A purge runs under a name. Its first step stores the report of what is there to remove,
in one file, which is there whole or not at all. The second replaces the folders with a
row that only says that the search was removed. Either can be repeated: run again under
its name after a stop anywhere, a purge gives the same tables and the same report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import path_exists

#: Stored tables, the column that names a search's folder in each, and their numbers in the report.
STORED = {
    "posts": ("dataset_id", "posts"),
    "post_lines": ("folder", "raw_lines"),
    "media_files": ("dataset_id", "photos"),
    "fingerprints": ("dataset_id", "fingerprints"),
}


def delivered_folder(path: Column) -> Column:
    """The folder a raw line was delivered to; null for files elsewhere."""
    return F.nullif(F.regexp_extract(path, r"(?s)^data/(.+)/tweets\.json$", 1), F.lit(""))


def deleted_searches(changes: DataFrame) -> DataFrame:
    """(dataset_id, folder) of every search that its owner deleted.

    The owner is the user of the first create event. The folder is that of the last
    path event, null if there is none.
    """
    last_path = F.max(F.when(F.col("kind") == "path", F.struct("seq", "value")))["value"]
    owners = changes.groupBy("id").agg(
        F.min(F.when(F.col("kind") == "create", F.struct("seq", "user")))["user"].alias("user"),
        F.nullif(last_path, F.lit("")).alias("folder"),
    )
    deletes = changes.where(F.col("kind") == "delete").select("id", "user")
    return owners.join(deletes, ["id", "user"], "left_semi").select(F.col("id").alias("dataset_id"), "folder")


def create_archive_store(tables: dict[str, DataFrame], store: str) -> None:
    """Store ``posts``, ``post_lines``, ``media_files`` and ``fingerprints`` in folders by search."""
    for name, (key, _) in STORED.items():
        rows = tables[name]
        spread = F.xxhash64(*rows.columns)  # a very large search is written by many tasks
        if key == "folder":
            rows = rows.withColumn("folder", delivered_folder(F.col("path")))
        rows = rows.withColumn("removed", F.lit(False)).repartitionByRange(F.col(key), spread)
        rows.sortWithinPartitions(key).write.partitionBy(key).parquet(f"{store}/{name}")


def read_archive_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored table's rows; those of removed searches are gone."""
    key = STORED[name][0]
    rows = spark.read.parquet(f"{store}/{name}").where("not removed").drop("removed")
    return rows.drop("folder") if key == "folder" else rows.withColumn(key, F.col(key).cast("long"))


def stored_rows(spark: SparkSession, store: str, deleted: DataFrame) -> DataFrame:
    """Rows of each table that are stored for ``deleted`` searches; only their folders are read."""
    report = deleted
    for name, (key, number) in STORED.items():
        rows = spark.read.parquet(f"{store}/{name}").where("not removed")
        counts = [F.count(F.lit(1)).alias(number)]
        if name == "media_files":
            counts.append(F.sum(F.length("content")).alias("photo_bytes"))
        asked = deleted.select(key).distinct()
        report = report.join(rows.join(asked, key).groupBy(key).agg(*counts), key, "left")
    numbers = ["posts", "raw_lines", "photos", "fingerprints", "photo_bytes"]
    return report.select("dataset_id", "folder", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers])


def purge_deleted_searches(spark: SparkSession, store: str, changes: DataFrame, name: str) -> DataFrame:
    """Remove deleted searches from the store; one row per deleted search says what went.

    ``name`` is the purge's own: a repeated purge of that name finishes the earlier one
    and reports the same, and a new name removes what has been stored since.
    """
    report = f"{store}/purges/{name}"
    if not path_exists(spark, f"{report}/_SUCCESS"):
        # One row per deleted search, so one file holds them all.
        stored_rows(spark, store, deleted_searches(changes)).coalesce(1).write.mode("overwrite").parquet(report)
    removed = spark.read.parquet(report)
    for table, (key, number) in STORED.items():
        layout = spark.read.parquet(f"{store}/{table}").schema
        marks = removed.where(F.col(number) > 0).select(F.col(key)).distinct()
        columns = [
            F.col(key) if f.name == key else F.lit(f.name == "removed" or None).cast(f.dataType).alias(f.name) for f in layout
        ]
        (
            marks.select(*columns)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{store}/{table}")
        )
    return removed.drop("folder")


# --- reference SQL (DuckDB) stating what the purge of a newly stored archive reports ------

PURGE_DELETED_SEARCHES_SQL = """
WITH owners AS (
  SELECT id, arg_min(struct_pack(u := "user"), seq) FILTER (kind = 'create') AS owner,
         arg_max(struct_pack(v := value), seq) FILTER (kind = 'path') AS path
  FROM catalog_changes GROUP BY id),
deleted AS (
  SELECT o.id AS dataset_id, 'data/' || nullif(o.path.v, '') || '/tweets.json' AS file FROM owners o
  WHERE EXISTS (FROM catalog_changes c WHERE c.id = o.id AND c.kind = 'delete' AND c."user" = o.owner.u))
SELECT dataset_id,
  (SELECT count(*) FROM posts p WHERE p.dataset_id = d.dataset_id) AS posts,
  (SELECT count(*) FROM post_lines l WHERE l.path = d.file) AS raw_lines,
  (SELECT count(*) FROM media_files m WHERE m.dataset_id = d.dataset_id) AS photos,
  (SELECT count(*) FROM fingerprints f WHERE f.dataset_id = d.dataset_id) AS fingerprints,
  (SELECT coalesce(sum(octet_length(content)), 0)::BIGINT FROM media_files m WHERE m.dataset_id = d.dataset_id) AS photo_bytes
FROM deleted d
"""
