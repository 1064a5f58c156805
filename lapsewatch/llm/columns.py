"""String and array column expressions whose cost scales linearly with text length."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# Appending to an array copies it, and taking a substring scans the text from the start.
# Both are done in chunks of this many elements to avoid quadratic time on long arrays.
_CHUNK_SIZE = 256


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a composite ``key`` that distinguishes documents even with null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reads it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pushdown_barrier(*columns: Column | str) -> Column:
    """Select ``columns`` so that a later filter reads their values instead of recomputing them."""
    return inline(array(struct(*columns)))


def indices(start: Column | int, end: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    start = lit(start)
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def _chunk_array(values: Column) -> Column:
    chunk_indices = indices(0, ceil(size(values) / _CHUNK_SIZE).cast("int"))
    return transform(
        chunk_indices, lambda i: F.slice(values, i * _CHUNK_SIZE + 1, _CHUNK_SIZE)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial 0 followed by the running aggregate of the integer ``values``."""

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        running = aggregate(
            chunk,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )
        return F.slice(running, 2, _CHUNK_SIZE)

    def append_chunk(acc: Column, chunk: Column) -> Column:
        return array_append(acc, scan_chunk(chunk, element_at(element_at(acc, -1), -1)))

    return flatten(
        aggregate(let(values, _chunk_array), array(array(lit(0))), append_chunk)
    )


def span(start: Column, end: Column) -> Column:
    """Build a zero-based, end-exclusive span."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def merge(intervals: Column, max_ends: Column) -> Column:
        count = size(intervals)
        group_starts = F.filter(
            indices(0, count),
            lambda i: (i == 0) | (intervals[i]["start"] > max_ends[i]),
        )
        return let(
            group_starts,
            lambda start_indices: transform(
                start_indices,
                lambda i, n: span(
                    intervals[i]["start"],
                    max_ends[coalesce(get(start_indices, n + 1), count)],
                ),
            ),
        )

    return let(
        spans,
        lambda intervals: let(
            prefix_scan(intervals["end"], greatest), lambda ends: merge(intervals, ends)
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint character ``spans`` in ``text`` with ``replacement``."""

    def find_gaps(intervals: Column) -> Column:
        starts = array_prepend(intervals["end"], 0)
        return zip_with(starts, array_append(intervals["start"], length(text)), span)

    def extract_substrings(chunk: Column) -> Column:
        start = chunk[0]["start"]
        end = element_at(chunk, -1)["end"]
        return let(
            text.substr(start + 1, end - start),
            lambda part: transform(
                chunk,
                lambda gap: part.substr(
                    gap["start"] - start + 1, gap["end"] - gap["start"]
                ),
            ),
        )

    return array_join(
        flatten(
            transform(let(let(spans, find_gaps), _chunk_array), extract_substrings)
        ),
        replacement,
    )
