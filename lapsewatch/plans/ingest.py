"""Ingest CSV extracts into typed tables, quarantine rejected lines, and upsert into stored copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, xxhash64

from lapsewatch.concurrency import parallel_map
from lapsewatch.operators.layout import spread, union_all
from lapsewatch.sources.extracts import (
    ORDERS_FORMAT,
    USERS_FORMAT,
    ExtractFormat,
    parse_lines,
)
from lapsewatch.sources.store import AppendTable, KeyedTable
from lapsewatch.sources.workspace import materialize

# Deduplication key: a line is a duplicate if its file, position and text match a stored line.
_LINE_KEYS = ["file_name", "line_id", "text_hash"]
# When two lines share a record key, the one that sorts last by these columns takes precedence.
_PRECEDENCE_COLUMNS = ["exported_at", "line_id"]


def _split_accepted_rejected(
    lines: DataFrame, extract: ExtractFormat
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the accepted records and the rejected lines."""
    hashed = spread(lines, ["line_id"]).withColumn("text_hash", xxhash64("raw_line"))
    parsed = parse_lines(hashed, extract)
    is_rejected = col("reject_reason").isNotNull()
    materialized = materialize(
        parsed.withColumn("raw_line", when(is_rejected, col("raw_line")))
    )
    return (
        materialized.filter(~is_rejected).select(
            *_LINE_KEYS, "exported_at", *extract.names
        ),
        materialized.filter(is_rejected).select(
            *_LINE_KEYS, "line_no", "raw_line", "reject_reason"
        ),
    )


def _append_new_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append lines not yet stored. The duplicate check reads only the input's file name range."""
    table = AppendTable(lines.sparkSession, path).pinned()
    if table.exists():
        min_file_name, max_file_name = lines.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        existing = table.read().filter(
            col("file_name").between(min_file_name, max_file_name)
        )
        lines = lines.join(existing, _LINE_KEYS, "left_anti")
    table.append(lines)
    return table.read()


def ingest(lines: DataFrame, extract: ExtractFormat, folder: str) -> DataFrame:
    """Append accepted lines to ``folder/accepted`` and rejected ones to ``folder/quarantine``.

    Lines that are already stored are skipped, so reruns are idempotent. Returns all stored lines,
    with their typed fields or their ``reject_reason``.
    """
    outputs = zip(
        _split_accepted_rejected(lines, extract),
        (f"{folder}/accepted", f"{folder}/quarantine"),
    )
    stored = parallel_map(
        lines.sparkSession, lambda output: _append_new_lines(*output), outputs
    )
    return union_all(stored).select("line_id", *extract.names, "reject_reason")


def _upsert_latest_records(
    original: DataFrame, lines: DataFrame, extract: ExtractFormat, folder: str
) -> DataFrame:
    """Upsert each record's latest accepted line into ``folder/table``, a copy of ``original``.

    The table tracks each row's source line and only newer lines replace it, so files can be
    applied in any order and more than once. The merge rewrites the affected data files
    (copy-on-write), so reading the result is a plain scan.
    """
    table = KeyedTable(
        lines.sparkSession, f"{folder}/table", [extract.key], max_upserts=1
    ).pinned()
    schema_template = union_all(
        [original.limit(0), lines.select(_PRECEDENCE_COLUMNS).limit(0)]
    )
    accepted, rejected = _split_accepted_rejected(lines, extract)
    latest_records = (
        accepted.groupBy(extract.key)
        .agg(F.max(struct(*_PRECEDENCE_COLUMNS, *extract.names)).alias("latest"))
        .select("latest.*")
    )
    if table.exists():
        applied = table.read().filter("line_id IS NOT NULL")
        stored_precedence = applied.select(
            extract.key, struct(*_PRECEDENCE_COLUMNS).alias("held")
        )
        is_newer = col("held").isNull() | (struct(*_PRECEDENCE_COLUMNS) > col("held"))
        latest_records = (
            latest_records.join(stored_precedence, extract.key, "left")
            .filter(is_newer)
            .drop("held")
        )
    else:
        table.start_from(union_all([schema_template, original]))
    _append_new_lines(rejected, f"{folder}/quarantine")
    table.upsert(union_all([schema_template, latest_records]))
    return table.read()


def refresh_users(users: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge user extracts into a stored copy of ``users``, and return the merged table."""
    return _upsert_latest_records(users, lines, USERS_FORMAT, folder).select(
        USERS_FORMAT.names
    )


def refresh_orders(orders: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge order extracts into a stored copy of ``orders``, and return the merged table.

    A line replaces all stored rows with its ``order_id``; ``source`` records each row's origin.
    """
    source = when(col("line_id").isNull(), "stored").otherwise("extract")
    return _upsert_latest_records(orders, lines, ORDERS_FORMAT, folder).select(
        *ORDERS_FORMAT.names,
        coalesce("exported_at", "loaded_at").alias("loaded_at"),
        source.alias("source"),
    )
