"""Every line that differs between two copies of the archive.

Both copies are first reduced to digests of ranges of lines, computed where the lines are
read. Only lines of ranges whose digests differ are then compared one by one, and only as
hashes of their columns, so no post is moved. Digests can be stored with a copy, to
compare it later without reading what has not changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.oracle import LINES_CTE

LINE = ["dataset_id", "seq"]
#: Lines of a search that share a digest.
RANGE = 1024


def plain_zeros(value: Column, kind: T.DataType) -> Column:
    """The value with every negative zero in it made a plain one; missing parts stay missing."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return value + F.lit(0.0).cast(kind)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: plain_zeros(x, kind.elementType))
    if isinstance(kind, T.StructType):
        parts = [plain_zeros(value[f.name], f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*parts))
    return value


def column_hash(field: T.StructField) -> Column:
    """A hash of a column's whole value, which tells a missing part from an empty one."""
    value = F.col(field.name)
    if any(name in field.dataType.simpleString() for name in ("double", "float")):
        value = plain_zeros(value, field.dataType)
    if isinstance(field.dataType, (T.StructType, T.ArrayType)):
        value = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
    return F.xxhash64(value, value.isNull())


def line_hashes(posts: DataFrame) -> DataFrame:
    """(dataset_id, seq, part, hashes): a hash per column of every line, once for each line."""
    fields = sorted((f for f in posts.schema if f.name not in LINE), key=lambda f: f.name)
    part = F.floor(F.col("seq") / RANGE).alias("part")
    return posts.select(*LINE, part, F.array(*map(column_hash, fields)).alias("hashes"))


def range_digests(posts: DataFrame) -> DataFrame:
    """(dataset_id, part, digest) of every range of lines; repeated lines count once."""
    hashed = line_hashes(posts).select("dataset_id", "part", F.xxhash64("seq", "hashes").alias("h")).distinct()
    return hashed.groupBy("dataset_id", "part").agg(F.struct(F.count("h"), F.bit_xor("h")).alias("digest"))


def archive_differences(posts: DataFrame, copy: DataFrame) -> DataFrame:
    """(dataset_id, seq, change, fields): lines removed from, added to or changed in the copy."""
    mine, other = (range_digests(t.select(*posts.columns)) for t in (posts, copy))
    differing = (
        mine.join(other.withColumnRenamed("digest", "other"), ["dataset_id", "part"], "full")
        .where(~F.col("digest").eqNullSafe(F.col("other")))
        .select("dataset_id", "part")
    )
    a, b = (
        line_hashes(t.select(*posts.columns)).join(differing, ["dataset_id", "part"], "left_semi").drop("part").distinct() for t in (posts, copy)
    )
    names = F.array(*[F.lit(c) for c in sorted(c for c in posts.columns if c not in LINE)])
    changed = F.filter(F.zip_with(names, F.zip_with("hashes", "other", lambda x, y: x != y), lambda n, d: F.when(d, n)), lambda n: n.isNotNull())
    return (
        a.join(b.withColumnRenamed("hashes", "other"), LINE, "full")
        .where(~F.col("hashes").eqNullSafe(F.col("other")))
        .select(
            *LINE,
            F.when(F.col("other").isNull(), "removed").when(F.col("hashes").isNull(), "added").otherwise("changed").alias("change"),
            F.coalesce(F.array_join(changed, ","), F.lit("")).alias("fields"),
        )
    )


# --- reference SQL (DuckDB) stating what the query returns ----------------------


def archive_differences_sql(columns: list[str]) -> str:
    """``columns`` are those of the archive besides dataset_id and seq."""
    differs = ", ".join(f"""CASE WHEN a."{c}" IS DISTINCT FROM b."{c}" THEN '{c}' END""" for c in sorted(columns))
    return f"""
WITH a AS (WITH {LINES_CTE} SELECT * FROM lines),
b AS (SELECT * FROM posts_copy QUALIFY row_number() OVER (PARTITION BY dataset_id, seq) = 1),
d AS (
  SELECT coalesce(a.dataset_id, b.dataset_id) AS dataset_id, coalesce(a.seq, b.seq) AS seq,
    CASE WHEN b.seq IS NULL THEN 'removed' WHEN a.seq IS NULL THEN 'added' ELSE 'changed' END AS change,
    array_to_string([{differs}], ',') AS fields
  FROM a FULL JOIN b ON a.dataset_id = b.dataset_id AND a.seq = b.seq)
SELECT dataset_id, seq, change, CASE change WHEN 'changed' THEN fields ELSE '' END AS fields
FROM d WHERE change <> 'changed' OR fields <> ''
"""
