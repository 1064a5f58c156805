"""Levels of the categorical columns: category, region and sales channel (``canal``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim

UNKNOWN = "unknown"


def normalize_level(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving accents. Return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def level_or_unknown(text: Column | str) -> Column:
    return coalesce(normalize_level(text), lit(UNKNOWN))


def one_hot(text: Column, level: str) -> Column:
    """Return 1 if the text exactly matches ``level``, otherwise 0."""
    return text.eqNullSafe(level).cast("int")
