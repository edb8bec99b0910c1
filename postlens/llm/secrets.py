"""Secret scans with multipart credential linking.

Strong patterns are reported wherever they stand: labelled assignments, access key
ids and long hex strings. Weak candidates (user names, short or unlabelled secrets,
endpoints) are everyday text on their own. They are reported only where their parts
complement each other: an interval join within a scope of the text pairs secrets
with the identifiers and endpoints they belong to.

Only DataFrame functions are used. Positions are code points, ends exclusive. They
come from splitting a text at the matches: the pieces between matches and the
matches themselves add up to every start.

Defined results: null and empty texts hold no secret; repeated rows with equal id
and text are one document; overlapping spans are all reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.expressions import bound
from postlens.session import ensure_checkpoint_dir

#: Parts of one credential stand within so many characters.
SCOPE = 300
REDACTED = "[SECRET]"
#: Matches that are placed by one fold.
PIECE = 256


@dataclass(frozen=True)
class Pattern:
    kind: str
    role: str  # secret, identifier or endpoint
    weak: bool
    regex: str
    group: int = 0  # the group whose length counts
    least: int = 1  # shorter matches are dropped after matching


PATTERNS = (
    Pattern("assign", "secret", False,
            r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", "identifier", False, r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "secret", False, r"[0-9a-f]{24,}"),
    Pattern("user", "identifier", True,
            r"""(?i)\b(user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 2, 3),
    Pattern("pass", "secret", True, r"""(?i)\b(pwd|pass|passphrase|pin|private_?key|auth)["']?\x20*[:=]\x20*["']?([^\s"',;]+)""", 2, 4),
    Pattern("key", "secret", True, r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    Pattern("endpoint", "endpoint", True, r"""(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
)
BASE_KINDS = tuple(p.kind for p in PATTERNS if not p.weak)


def running_sums(values: Column) -> Column:
    """The sum of an array of integers up to each of its elements.

    A fold copies its array at every step, so long arrays are summed in pieces of
    ``PIECE``, each from where the one before it ended.
    """
    none = F.expr("cast(array() as array<int>)")
    total = lambda piece: F.aggregate(piece, F.lit(0), lambda a, x: a + x)

    def sums(array: Column, start: Column) -> Column:
        add = lambda acc, x: F.struct((acc["at"] + x).alias("at"), F.concat(acc["all"], F.array(acc["at"] + x)).alias("all"))
        return F.aggregate(array, F.struct(start.alias("at"), none.alias("all")), add, lambda acc: acc["all"])

    def pieces(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(PIECE))
        return F.transform(starts, lambda k: F.slice(v, k, PIECE))

    ends = lambda p: sums(F.transform(p, total), F.lit(0))
    return bound(values, lambda v: bound(pieces(v), lambda p: F.flatten(F.zip_with(p, ends(p), lambda x, end: sums(x, end - total(x))))))


def spans(text: Column, pattern: Pattern) -> Column:
    """array<struct<start, end>> of the matches, leftmost and not overlapping."""
    whole = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)) if pattern.group else whole
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern.regex, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(counted, F.length).alias("counts"),
    )

    def place(matches: Column) -> Column:
        ends = running_sums(F.transform(matches, lambda x: x["gap"] + x["size"]))
        return F.zip_with(matches, ends, lambda x, end: F.struct((end - x["size"]).alias("start"), end.alias("end"), x["counts"].alias("counts")))

    placed = bound(F.filter(parts, lambda x: x["size"].isNotNull()), place)
    kept = F.transform(F.filter(placed, lambda x: x["counts"] >= pattern.least), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    # Most texts hold no match, and one look tells.
    return F.when(text.rlike(pattern.regex), kept)


def parts_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n, kind, role, weak, start, end): every candidate; a row of nulls for a text without."""
    text = F.coalesce("text", F.lit(""))
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def candidates(n: int, p: Pattern) -> Column:
        return F.transform(F.coalesce(spans(text, p), none), lambda x: F.struct(
            F.lit(n).alias("n"), F.lit(p.kind).alias("kind"), F.lit(p.role).alias("role"), F.lit(p.weak).alias("weak"),
            x["start"].alias("start"), x["end"].alias("end"),
        ))

    found = [candidates(n, p) for n, p in enumerate(PATTERNS)]
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.explode_outer(F.concat(*found)).alias("part")).select(
        "doc_id", "text_hash", "part.*"
    )


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates with a complementary part within ``scope`` characters.

    An interval join: parts meet in cells of the text as wide as the scope, each
    reaching into the cells beside its own, and the exact distance decides. A secret
    needs an identifier or an endpoint; those need a secret. Being a semi-join, it
    yields each candidate once, however many partners it has.
    """
    key = ["doc_id", "text_hash"]
    weak = parts.where("weak").withColumn("cell", F.floor(F.col("start") / scope))
    reach = F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)
    other = parts.where(F.col("kind").isNotNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in (*key, "role", "start", "end")], F.explode(reach).alias("o_cell")
    )
    near = (F.col("o_start") <= F.col("end") + scope) & (F.col("o_end") >= F.col("start") - scope)
    complements = (F.col("role") == "secret") != (F.col("o_role") == "secret")
    same = (F.col("doc_id").eqNullSafe(F.col("o_doc_id"))) & (F.col("text_hash") == F.col("o_text_hash")) & (F.col("cell") == F.col("o_cell"))
    return weak.join(other, same & near & complements, "left_semi").select(*parts.columns)


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, text_hash, spans) of every document; spans are (start, n, kind, end), sorted."""
    ensure_checkpoint_dir(docs.sparkSession)
    parts = parts_of(docs).checkpoint()
    reported = parts.where(~F.coalesce("weak", F.lit(False))).unionByName(linked(parts, scope)).unionByName(
        # keeps texts whose candidates are all weak and alone
        parts.where("weak").select("doc_id", "text_hash", *[F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in parts.columns[2:]]).distinct()
    )
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "n", "kind", "end"))
    return reported.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The documents with every secret replaced by a mark; ``n_chars`` follows the text if present."""
    found = find_secrets(docs, scope).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")
    )
    # The text between spans; a span inside an earlier one leaves nothing between.
    text = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(x["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, x["start"] - acc["at"]), F.lit(REDACTED)))
            .alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    clean = docs.join(found, same, "left").withColumn("text", F.when(F.col("_spans").isNotNull(), text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)
