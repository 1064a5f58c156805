"""Build each document's word shingle set, sorted in a global order and split into fragments.

Rare shingles sort first: by document frequency, rounded up to a power of two, then by hash. Both
are packed into one bigint, the shingle's *rank*, whose high bits identify its fragment. A shingle
unique to one document cannot contribute to an overlap, so it is counted but not stored.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from lapsewatch.llm.arrays import (
    GOLDEN,
    Groups,
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from lapsewatch.llm.blocks import BLOCK_BYTES, Blocks, unpack_responses
from lapsewatch.llm.columns import select_id_and_text

_BAND_SHIFT = 57
# Two fragments per frequency band.
FRAGMENT_SHIFT = _BAND_SHIFT - 1

_SETS_SCHEMA = """
    node BIGINT, doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, n_shared BIGINT,
    digest STRUCT<high: BIGINT, low: BIGINT>, prefix ARRAY<BIGINT>,
    segments ARRAY<ARRAY<BIGINT>>"""


def _hash_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its sorted (row index, hash index) pairs."""
    words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
    # Zero padding separates the texts and completes the single shingle of a short text.
    offsets = sizes_to_offsets(words.counts + width - 1)
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        hashes *= GOLDEN
        hashes += word_hashes[i : i + len(hashes)]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = Groups(mix64(hashes[concat_ranges(offsets[:-1], counts)]))
    pairs = np.sort(
        segment_ids(counts) << 32 | shingles.spread(np.arange(len(shingles.keys)))
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    return shingles.keys, pairs >> 32, pairs & 0xFFFFFFFF


def _document_frequencies(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys, _, key_idx = _hash_shingles(block, width)
    return keys, np.bincount(key_idx, minlength=len(keys))


def _frequency_bands(
    keys: np.ndarray, holders: np.ndarray, _block_ids: np.ndarray
) -> np.ndarray:
    """Return ceil(log2(document frequency)) per key. Overcounting only slows down the join."""
    shingles = Groups(keys)
    doc_freqs = shingles.reduce(np.add, holders)
    return shingles.spread(np.ceil(np.log2(doc_freqs)).astype(np.uint8))


def _build_ordered_sets(
    block: pa.Table, answers: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    keys, row_idx, key_idx = _hash_shingles(block, width)
    count_per_row = partial(np.bincount, minlength=len(block))
    hashes = keys[key_idx]
    bands = unpack_responses(answers, np.uint8)[key_idx]
    sizes = count_per_row(row_idx)
    n_shared = count_per_row(row_idx[bands > 0])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)

    # Prune sets with too few shared shingles to reach the similarity threshold.
    n_stored = np.where(n_shared >= min_overlap, n_shared, 0)
    is_stored = (bands > 0) & (n_stored > 0)[row_idx]
    row_idx = row_idx[is_stored]
    sort_keys = np.sort(
        row_idx << 40 | bands[is_stored].astype(np.int64) << 32 | key_idx[is_stored]
    )
    tie_break = (keys[sort_keys & 0xFFFFFFFF] >> (64 - _BAND_SHIFT)).view(np.int64)
    ranks = (sort_keys >> 32 & 0xFF) << _BAND_SHIFT | tie_break

    prefix_sizes = np.where(n_stored > 0, n_stored - min_overlap + 1, 0)
    segment_offsets = run_offsets(row_idx << 16 | ranks >> FRAGMENT_SHIFT)
    digest = [
        np.diff(sizes_to_offsets(part.view(np.int64))[sizes_to_offsets(sizes)])
        for part in (hashes, mix64(hashes))
    ]
    return pa.table(
        {
            "node": block["block"][0].as_py() << 32 | np.arange(len(block)),
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "n_shared": n_stored,
            "digest": pa.StructArray.from_arrays(digest, ["high", "low"]),
            "prefix": to_list_array(
                ranks[concat_ranges(sizes_to_offsets(n_stored)[:-1], prefix_sizes)],
                prefix_sizes,
            ),
            "segments": to_list_array(
                to_list_array(ranks, np.diff(segment_offsets)),
                count_per_row(row_idx[segment_offsets[:-1]]),
            ),
        }
    )


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one shingle set per input row, identified by a unique ``node`` ID.

    ``segments`` holds the ranks of the ``n_shared`` shared shingles, one list per fragment. Any two
    sets whose similarity reaches ``threshold`` share a rank in their ``prefix``. Both columns are
    empty for a set that cannot match any other. Identical sets have the same 128-bit ``digest``.
    """
    texts_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    blocks = Blocks.of(texts_df, BLOCK_BYTES, by=["doc_id", "text_hash"])
    bands_df = blocks.consult(
        partial(_document_frequencies, width=width), _frequency_bands, np.uint32
    )
    return blocks.apply_with(
        bands_df,
        partial(_build_ordered_sets, width=width, threshold=threshold),
        _SETS_SCHEMA,
    )
