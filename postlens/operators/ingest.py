"""Raw JSON-lines deliveries: classification, parsing into posts, and merging into the archive.

A delivery is a set of files ``data/<date_path>/tweets.json``; the folder names
the search. Lines can be re-delivered later (same path and line number), carry
a byte-order mark, be blank, truncated, rate-limit notices or posts.

Each raw line gets exactly one outcome:

* ``redelivery``: a later copy of a (path, line_no) already delivered;
* ``blank``, ``malformed``, ``not_post`` (valid JSON but not an object with an
  integer ``id``), ``unknown_search`` (a post whose folder names no search);
* ``post``: a post of a known search, parsed with the explicit post schema.

Classification uses Spark's JSON functions only (no Python), so it runs at the
speed of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens import schema
from postlens.operators.entities import COUNT_HASHTAGS_SQL, count_hashtags
from postlens.operators.oracle import ulower

BOM = "\ufeff"
# Empty or only white space (space, tab, line breaks, form feed, vertical tab).
BLANK = r"^[ \t\n\r\f\x0B]*$"


def folder_of(path: Column) -> Column:
    """The folder a delivered file sits in: the path segment before the file name."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark."""
    return F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)


def classify_lines(post_lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Every raw line with its outcome, the cleaned text and the search it belongs to.

    A line is well formed if the whole of it is one JSON value. A post is an object
    with an integer id of 64 bits; larger ones cannot be stored and are not posts.
    Of a repeated key the last value counts, here as in parsing.
    """
    post_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    first = Window.partitionBy("path", "line_no").orderBy("arrived_at")
    known = searches.where(F.col("date_path") != "").groupBy("date_path").agg(
        F.min("id").alias("search_id")
    )
    body = clean_line(F.col("line"))
    # The parser stops at the end of a value. Within an array and within an object,
    # whatever follows the value breaks at least one of the two.
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    id_type = F.schema_of_variant(F.try_variant_get(in_object, "$.v.id", "variant"))
    content = (
        F.when(body.rlike(BLANK), F.lit("blank"))
        .when(in_array.isNull() | in_object.isNull(), F.lit("malformed"))
        .when(~body.rlike(r"^[ \t\n\r]*\{") | (F.coalesce(id_type, F.lit("")) != "BIGINT"), F.lit("not_post"))
    )
    staged = (
        # Classified before the shuffle, so counting outcomes moves no line.
        post_lines.select("path", "line_no", "arrived_at", body.alias("body"), content.alias("content"))
        .withColumn("delivery", F.row_number().over(first))
        .withColumn("folder", folder_of(F.col("path")))
        .join(known, F.col("folder") == F.col("date_path"), "left")
    )
    outcome = (
        F.when(F.col("delivery") > 1, F.lit("redelivery"))
        .when(F.col("content").isNotNull(), F.col("content"))
        .when(F.col("search_id").isNull(), F.lit("unknown_search"))
        .otherwise(F.lit("post"))
    )
    return staged.select("path", "line_no", "arrived_at", "body", "folder", "search_id",
                         outcome.alias("outcome"))


def quarantine_report(post_lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Per delivered file, the number of raw lines with each outcome."""
    return classify_lines(post_lines, searches).groupBy("path", "outcome").agg(
        F.count(F.lit(1)).alias("lines")
    )


def ingest_post_files(
    post_lines: DataFrame, searches: DataFrame, keep_source: bool = False
) -> DataFrame:
    """Posts delivered for known searches, in the stored posts layout.

    ``dataset_id`` is the search named by the file's folder and ``seq`` the
    line number; each (path, line_no) is taken at its earliest arrival. With
    ``keep_source`` the file path and arrival time are kept as well.
    """
    ok = classify_lines(post_lines, searches).where(F.col("outcome") == "post")
    source = [F.col("path"), F.col("arrived_at")] if keep_source else []
    parsed = ok.select(
        F.col("search_id").alias("dataset_id"),
        F.col("line_no").alias("seq"),
        *source,
        F.from_json("body", schema.POST_FIELDS).alias("p"),
    )
    kept = ["path", "arrived_at"] if keep_source else []
    return parsed.select(
        "dataset_id", "seq", *kept, *[F.col(f"p.{c}").alias(c) for c in schema.POST_FIELD_NAMES]
    )


def replaced_searches(delivered: DataFrame) -> DataFrame:
    """The searches a delivery replaces: those with at least one delivered post."""
    return delivered.select("dataset_id").distinct()


def merge_post_delivery(posts: DataFrame, delivered: DataFrame) -> DataFrame:
    """The archive after a delivery: each delivered search's rows replaced by the delivery."""
    kept = posts.join(replaced_searches(delivered), "dataset_id", "left_anti")
    return kept.unionByName(delivered.select(*posts.columns))


def write_hashtag_counts(posts: DataFrame, store: str) -> None:
    """Store the hashtag counts of every search in ``posts``, one partition per search.

    Only these searches' partitions are rewritten, each as a whole, so a rerun after
    a stop gives the same counts. A search without hashtags gets a row without one,
    which clears what was stored for it.
    """
    searches = posts.select("dataset_id").distinct()
    (
        searches.join(count_hashtags(posts), "dataset_id", "left")
        .repartitionByRange("dataset_id", "hashtag")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .parquet(store)
    )


def read_hashtag_counts(spark: SparkSession, store: str) -> DataFrame:
    """(dataset_id, hashtag, count) of every stored search."""
    layout = "hashtag string, count long, dataset_id long"
    return spark.read.schema(layout).parquet(store).where(F.col("hashtag").isNotNull()).select("dataset_id", "hashtag", "count")


# --- reference SQL (DuckDB) stating what each query returns ----------------------

_TAG = ulower("h.text")
_CLASSIFIED = """classified AS (
  SELECT l.path, l.line_no, l.arrived_at, l.body,
    CASE
      WHEN row_number() OVER (PARTITION BY l.path, l.line_no ORDER BY l.arrived_at) > 1
        THEN 'redelivery'
      WHEN regexp_full_match(l.body, '[ \t\n\r\f\x0B]*') THEN 'blank'
      WHEN NOT json_valid(l.body) THEN 'malformed'
      WHEN json_type(l.body) <> 'OBJECT'
           OR coalesce(json_type(l.body, '$.id'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'not_post'
      WHEN s.id IS NULL THEN 'unknown_search'
      ELSE 'post' END AS outcome,
    s.id AS search_id
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END
                    AS body,
               regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder
        FROM post_lines) l
  LEFT JOIN (SELECT date_path, min(id) AS id FROM searches WHERE date_path <> '' GROUP BY ALL) s
    ON s.date_path = l.folder)"""

QUARANTINE_REPORT_SQL = f"""
WITH {_CLASSIFIED}
SELECT path, outcome, count(*)::BIGINT AS lines FROM classified GROUP BY ALL
"""

REFRESH_COUNTS_AFTER_DELIVERY_SQL = f"""
WITH {_CLASSIFIED},
delivered AS (
  SELECT search_id AS dataset_id, line_no AS seq,
         CAST(json_extract(body, '$.entities.hashtags') AS STRUCT(text VARCHAR)[]) AS tags
  FROM classified WHERE outcome = 'post'),
replaced AS (SELECT DISTINCT dataset_id FROM delivered),
stored AS ({COUNT_HASHTAGS_SQL})
SELECT * FROM stored WHERE dataset_id NOT IN (SELECT dataset_id FROM replaced)
UNION ALL
SELECT dataset_id, {_TAG} AS hashtag, count(*)::BIGINT AS count
FROM delivered d, unnest(d.tags) AS t(h) WHERE h.text IS NOT NULL GROUP BY ALL
"""
