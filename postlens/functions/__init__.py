"""Column expressions shared by the operators (all built-in Spark functions)."""

from postlens.functions.expressions import (
    iso_utc,
    parse_post_time,
    photo_id,
    url_authority,
    url_file,
)

__all__ = ["iso_utc", "parse_post_time", "photo_id", "url_authority", "url_file"]
