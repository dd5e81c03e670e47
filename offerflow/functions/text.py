"""Tokenising text inside Spark: lower-case, then runs of 2+ Unicode letters, digits or underscores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Array of tokens of a text column (empty for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))
