"""Remove passages that occur in an earlier document, using one suffix array per shard.

A corpus-wide suffix array does not fit on one machine, and arbitrary sharding misses cross-shard
matches. The text is therefore partitioned by content, so that identical *windows* (substrings of
``min_bytes`` bytes) are always co-located:

1. Each window is keyed by its minimizer, the lowest hash of the shorter substrings it contains.
   Identical windows have the same key, and adjacent windows usually do too. Keys unique to one
   document are skipped.
2. One of the text segments containing a key is chosen as its owner. Adjacent windows with the same
   owner are merged into one excerpt and shuffled to the owner's shard.
3. Windows with a hot key are repartitioned by the hash of the full window, and identical excerpts
   are sent to a shard only for their earliest document. This prevents skew: a passage found in a
   third of all documents adds no more load to its shard than a rare one.

Window hashes are used only for routing. The suffix arrays determine which windows are duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, unhex, when

from lapsewatch.llm.arrays import (
    GOLDEN,
    Groups,
    sizes_to_offsets,
    to_list_array,
    mix64,
    segment_ids,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from lapsewatch.llm.blocks import Blocks, unpack_responses
from lapsewatch.llm.columns import select_id_and_text
from lapsewatch.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from lapsewatch.operators.layout import with_group_aggregates
from lapsewatch.sources.workspace import materialize_to_parquet

MIN_BYTES = 50
SHARD_BYTES = 2**20

_WORD_BYTES = 8
_CACHED_WINDOWS = 2**14
_SEGMENT_BYTES = 2**15
_HOT_KEY_THRESHOLD = 64
_ROUTED_RUN = 256
_UNSHARED, _CROWDED = 0, 1
_MAX_ID = np.iinfo(np.int64).max

# ``home`` is the excerpt's source block and ``start`` is its byte offset within that block.
_EXCERPTS_SCHEMA = "doc_id BIGINT, home INT, start BIGINT, owner BIGINT, text BINARY"
_SPANS_SCHEMA = "block INT, start BIGINT, end BIGINT"
_RESULT_SCHEMA = """
    doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"""


def _window_minimizers(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the lowest hash of any ``anchor``-byte substring in the ``window`` at each offset."""
    keys = np.zeros(len(data), np.uint64)
    for chunk_start in range(0, len(data) - window + 1, _CACHED_WINDOWS):
        chunk = data[chunk_start : chunk_start + _CACHED_WINDOWS + window - 1]
        words = (
            np.ndarray(len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=(1,))
            * GOLDEN
        )
        words ^= words >> 32
        hashes = np.ones(len(chunk) - anchor + 1, np.uint64)
        for offset in (
            *range(0, anchor - _WORD_BYTES, _WORD_BYTES),
            anchor - _WORD_BYTES,
        ):
            hashes += words[offset : offset + len(hashes)]
            hashes *= GOLDEN
        covered = 1
        while step := min(covered, window - anchor + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        keys[chunk_start : chunk_start + len(hashes)] = hashes | 1
    return keys


class _WindowRuns:
    """A block's text windows, grouped into consecutive runs with the same key."""

    def __init__(self, block: pa.Table, window: int, anchor: int):
        self.data, sizes = unpack_binary(block["text"], np.uint8)
        self.text_edges = sizes_to_offsets(sizes)
        keys = _window_minimizers(self.data, window, anchor)
        tail_sizes = np.minimum(sizes, window - 1)
        keys[concat_ranges(self.text_edges[1:] - tail_sizes, tail_sizes)] = 0
        offsets = run_offsets(keys)
        is_valid = keys[offsets[:-1]] != 0
        self.starts = offsets[:-1][is_valid]
        self.ends = offsets[1:][is_valid]
        self.keys = mix64(keys[self.starts])
        self.groups = Groups(self.keys)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_edges, positions, "right") - 1


@dataclass(frozen=True)
class _WindowRouter:
    """Assigns an owner to each shared window based on its ``anchor``-byte minimizer."""

    window: int
    anchor: int

    def excerpts(self, blocks: Blocks) -> DataFrame:
        owners_df = blocks.consult(self._census, self._choose_owners, np.uint16)
        return materialize_to_parquet(
            blocks.apply_with(owners_df, self._cut, _EXCERPTS_SCHEMA), "excerpts"
        )

    def _census(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and packed stats: first segment (8 bits), count (7), multi-text flag (1)."""
        runs = _WindowRuns(block, self.window, self.anchor)
        first_pos = runs.groups.reduce(np.minimum, runs.starts)
        last_pos = runs.groups.reduce(np.maximum, runs.starts)
        is_shared = first_pos != last_pos
        is_shared[is_shared] = runs.rows_at(first_pos[is_shared]) != runs.rows_at(
            last_pos[is_shared]
        )
        counts = np.minimum(runs.groups.sizes, _HOT_KEY_THRESHOLD + 1)
        return (
            runs.groups.keys,
            (first_pos // _SEGMENT_BYTES & 0xFF) << 8 | counts << 1 | is_shared,
        )

    def _choose_owners(
        self, keys: np.ndarray, stats: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        groups = Groups(keys)
        segment_hashes = (
            mix64(block_ids.astype(np.uint64) << 8 | stats >> 8) >> 32
        ).astype(np.uint32)
        owners = np.maximum(groups.reduce(np.minimum, segment_hashes), _CROWDED + 1)
        if self.anchor < self.window:
            owners[groups.reduce(np.add, stats >> 1 & 0x7F) > _HOT_KEY_THRESHOLD] = (
                _CROWDED
            )
        owners[(groups.sizes == 1) & (groups.reduce(np.maximum, stats & 1) == 0)] = (
            _UNSHARED
        )
        return groups.spread(owners)

    def _cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        runs = _WindowRuns(block, self.window, self.anchor)
        owners = runs.groups.spread(unpack_responses(responses, np.uint32))
        is_boundary = np.ones(len(owners), bool)
        is_boundary[1:] = (owners[1:] != owners[:-1]) | (
            runs.starts[1:] != runs.ends[:-1]
        )
        if self.anchor == self.window:
            # Content-defined chunking makes near-duplicate texts produce identical excerpts.
            is_boundary |= runs.keys % _ROUTED_RUN == 0
        offsets = np.append(np.flatnonzero(is_boundary), len(is_boundary))
        is_shared = owners[offsets[:-1]] != _UNSHARED
        first_run = offsets[:-1][is_shared]
        last_run = offsets[1:][is_shared] - 1

        starts = runs.starts[first_run]
        sizes = runs.ends[last_run] - starts + self.window - 1
        row_idx = runs.rows_at(starts)
        if "home" in block.column_names:
            source_block = block["home"]
            shift = block["start"].to_numpy() - runs.text_edges[:-1]
        else:
            source_block = block["block"]
            shift = np.zeros(len(block), np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"].fill_null(_MAX_ID).take(row_idx),
                "home": source_block.take(row_idx),
                "start": starts + shift[row_idx],
                "owner": owners[first_run].astype(np.int64),
                "text": pack_binary(
                    runs.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                ),
            }
        )


def _find_repeated_spans(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of a shard's windows that also occur in a document with a smaller ID."""
    data, sizes = unpack_binary(shard["text"], np.uint8)
    offsets = sizes_to_offsets(sizes)
    excerpt_idx = segment_ids(sizes)
    suffixes = build_suffix_array(data)
    window_ids = np.cumsum(compute_permuted_lcp(data, suffixes)[suffixes] < window)
    in_bounds = suffixes + window <= offsets[1:][excerpt_idx[suffixes]]
    suffixes = suffixes[in_bounds]
    group_offsets = run_offsets(window_ids[in_bounds])

    doc_ids = shard["doc_id"].to_numpy()[excerpt_idx[suffixes]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicate_pos = np.sort(suffixes[doc_ids > min_doc_ids])
    span_offsets = run_offsets(duplicate_pos - np.arange(len(duplicate_pos)))
    starts = duplicate_pos[span_offsets[:-1]]
    ends = duplicate_pos[span_offsets[1:] - 1] + window
    row_idx = excerpt_idx[starts]
    source_block = shard["home"].take(row_idx)
    shift = (shard["start"].to_numpy() - offsets[:-1])[row_idx]
    return pa.table(
        {"block": source_block, "start": starts + shift, "end": ends + shift}
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, sizes = unpack_binary(block["text"], np.uint8)
    offsets = sizes_to_offsets(sizes)
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(spans["end"].to_numpy())
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_boundary[:-1]]
    row_idx = row_idx[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]

    split_points = np.concatenate(
        ([0], np.column_stack([starts, ends]).ravel(), [len(data)])
    )
    kept_bytes = data[
        np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
    ]
    removed_sizes = np.bincount(row_idx, ends - starts, len(block)).astype(np.int64)
    relative_spans = [starts - offsets[row_idx], ends - offsets[row_idx]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": sizes,
            "spans": to_list_array(
                pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
                np.bincount(row_idx, minlength=len(block)),
            ),
            "kept": pack_binary(kept_bytes, sizes_to_offsets(sizes - removed_sizes)),
        }
    )


def _deduplicate_excerpt_texts(excerpts_df: DataFrame) -> DataFrame:
    """Add ``end``, and set ``text`` to null where an earlier document has an identical excerpt."""
    hashed_df = excerpts_df.withColumn("digest", unhex(sha2("text", 256)))
    with_first_doc_df = with_group_aggregates(
        hashed_df, ["digest"], ["home", "start"], first=F.min("doc_id")
    )
    updates = {
        "end": col("start") + length("text"),
        "text": when(col("doc_id") == col("first"), col("text")),
    }
    return materialize_to_parquet(
        with_first_doc_df.withColumns(updates).drop("digest", "first"), "first-excerpts"
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a ``min_bytes``-byte
    substring that also occurs in an input document with a smaller ``doc_id``. ``spans`` are the
    maximal removed ranges, zero-based and end-exclusive. A span may split a multi-byte character;
    use ``make_valid_utf8`` to restore valid text.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicates
    within a text, or across rows with the same ID, are retained. Null IDs sort last. Long texts are
    distributed across many shards.
    """
    if min_bytes <= _WORD_BYTES:
        raise ValueError(f"min_bytes must be more than {_WORD_BYTES}.")
    blocks = Blocks.of(select_id_and_text(docs), 4 * shard_bytes)
    coarse_df = _WindowRouter(min_bytes, max(_WORD_BYTES, min_bytes * 3 // 5)).excerpts(
        blocks
    )
    is_hot_key = col("owner") == _CROWDED
    fine_df = _WindowRouter(min_bytes, min_bytes).excerpts(
        Blocks.of(coarse_df.filter(is_hot_key), shard_bytes // 2)
    )
    excerpts_df = _deduplicate_excerpt_texts(
        coarse_df.filter(~is_hot_key).unionByName(fine_df)
    )

    is_duplicate = col("text").isNull()
    shards = Blocks.of(
        excerpts_df.filter(~is_duplicate).drop("end"), shard_bytes, by=["owner"]
    )
    spans_df = shards.apply(
        partial(_find_repeated_spans, window=min_bytes), _SPANS_SCHEMA
    )
    duplicates_df = excerpts_df.filter(is_duplicate).select(
        col("home").alias("block"), "start", "end"
    )
    return blocks.apply_with(
        spans_df.unionByName(duplicates_df), _remove_spans, _RESULT_SCHEMA
    )
