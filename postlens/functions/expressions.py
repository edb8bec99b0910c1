"""Scalar column expressions: URL parts, photo ids, post times and ISO dates.

All are built from native Spark functions so they stay inside whole-stage
codegen; none needs Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional URL scheme (letter, then letters, digits, '+', '.' or '-', then ':').
_SCHEME = r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?"
# Authority: what follows '//' up to the first '/', '?' or '#'.
AUTHORITY_PATTERN = "^" + _SCHEME + r"//([^/?#]*)"
# Path: after the optional scheme and '//authority', up to the first '?' or '#'.
PATH_PATTERN = "^" + _SCHEME + r"(?://[^/?#]*)?([^?#]*)"

# Post times as delivered: 'Wed Jun 24 06:30:30 +0000 2026'.
POST_TIME_PATTERN = r"^\S+ ([A-Za-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})$"
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """The array ``use(value)``, with ``value`` computed once however often it is used.

    A function over array elements computes anew whatever it refers to from outside.
    """
    return F.flatten(F.transform(F.array(value), use))


def url_authority(url: Column | str) -> Column:
    """Lower-cased authority (user info, host and port) of a URL, '' without '//'."""
    return F.lower(F.regexp_extract(_col(url), AUTHORITY_PATTERN, 1))


def url_file(url: Column | str) -> Column:
    """Last path segment of a URL without query, fragment or ';params' (may be '')."""
    path = F.regexp_extract(_col(url), PATH_PATTERN, 1)
    return F.substring_index(F.substring_index(path, "/", -1), ";", 1)


def strip_space(value: Column | str) -> Column:
    """The value without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(value), r"^\s+|\s+$", "")


def photo_id(file: Column | str) -> Column:
    """A stored file name up to its first '.' (may be '')."""
    return F.substring_index(_col(file), ".", 1)


def parse_post_time(created_at: Column | str) -> Column:
    """Parse a post's ``created_at`` text into a timestamp; null when it does not parse.

    The offset is honoured and the weekday is not checked. The result does not
    depend on the session time zone.
    """
    c = _col(created_at)

    def part(i: int) -> Column:
        return F.regexp_extract(c, POST_TIME_PATTERN, i)

    ok = c.rlike(POST_TIME_PATTERN)
    month_at = F.instr(F.lit(MONTHS), part(1))
    month = F.when((month_at > 0) & ((month_at - 1) % 3 == 0), ((month_at - 1) / 3 + 1).cast("int"))
    local = F.try_make_timestamp(
        part(9).cast("int"),
        month,
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        F.lit("UTC"),
    )
    sign = F.when(part(6) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (part(7).cast("int") * 3600 + part(8).cast("int") * 60)
    return F.when(ok, F.timestamp_seconds(F.unix_seconds(local) - offset))


def hour_start(ts: Column | str) -> Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def iso_utc(ts: Column | str, session_tz: str = "UTC") -> Column:
    """Render a timestamp as 'yyyy-MM-ddTHH:mm:ssZ' in UTC; null stays null.

    ``date_format`` renders in the session time zone, so the instant is first
    shifted by that zone's offset; pass ``spark.sql.session.timeZone``.
    """
    c = _col(ts)
    if session_tz.upper() not in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        c = F.to_utc_timestamp(c, session_tz)
    return F.date_format(c, ISO_FORMAT)


def session_tz(df) -> str:
    """The session time zone of the DataFrame's session."""
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
