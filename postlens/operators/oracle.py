"""Helpers for writing SQL (DuckDB dialect) that states what a query returns.

The statements live beside each operator as ``*_SQL`` constants and run over
views named after the stored tables. Tests run them in DuckDB and compare with
the Spark result.
"""

from __future__ import annotations


def ulower(expr: str) -> str:
    """Unicode default lower-casing in DuckDB, matching Spark's ``lower``.

    DuckDB maps capital dotted I to a plain 'i' and never uses the final form of
    sigma; Spark (like the Unicode default mapping) gives 'i' plus a combining
    dot, and a final sigma at the end of a word.
    """
    fixed = f"regexp_replace({expr}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower(replace({fixed}, 'İ', 'i̇'))"


# One row per collected line: copies sharing (dataset_id, seq) collapse.
LINES_CTE = "lines AS (SELECT DISTINCT ON (dataset_id, seq) * FROM posts)"

# The authority of a URL (after an optional scheme and '//', up to '/', '?' or '#').
AUTHORITY_RE = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
PATH_RE = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def url_file_sql(expr: str) -> str:
    """Last path segment of a URL without query, fragment or ';params'."""
    path = f"regexp_extract({expr}, '{PATH_RE}', 1)"
    return f"split_part(string_split({path}, '/')[-1], ';', 1)"


def iso_sql(expr: str) -> str:
    return f"strftime({expr} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')"
