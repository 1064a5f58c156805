"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents are split only when necessary, into full windows and one remainder. Pieces of equal length
are interchangeable, so the plan is built from the length histogram, which has at most ``capacity``
rows for any corpus. Pieces are then assigned to sequences by their rank within each length. See
Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
)
from lapsewatch.llm.blocks import rebatch_by_bytes
from lapsewatch.llm.columns import select_id_and_text
from lapsewatch.llm.tokens import ID_TYPE, worker_encoder
from lapsewatch.operators.layout import get_shuffle_partitions, spread
from lapsewatch.operators.ordered import accumulate, with_block_ids, row_number
from lapsewatch.sources.workspace import materialize_to_parquet

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_PLACEMENTS_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first", "count", "first_sequence", "offset")
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.
    ``ids`` holds little-endian uint32 token IDs, the layout that data loaders memory-map.
    Every document ends with ``eos_id``, so a null or empty text yields only that ID. Duplicate rows
    are split independently, and a null ``doc_id`` is passed through.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids, sizes = worker_encoder(tokenizer_definition, eos_id).encode(
                batch["text"]
            )
            piece_counts = -(-sizes // capacity)
            row_indices = segment_ids(piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(sizes[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": sizes[row_indices],
                    "ids": pack_binary(ids, sizes_to_offsets(lengths)),
                }
            )

    return spread(select_id_and_text(docs), ["doc_id"]).mapInArrow(
        split_partition, _PIECES_SCHEMA
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Select pieces from (length, count) pairs to maximize their total length within ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Backtracking
    selects as few as possible of the lengths that come last.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        if reachable >> capacity:
            break
        n_usable, step = min(count, capacity // length), 1
        if n_usable:
            history.append((length, reachable))
        while n_usable:
            n_taken = min(step, n_usable)
            reachable |= (reachable << n_taken * length) & capacity_mask
            n_usable, step = n_usable - n_taken, 2 * step

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns of piece lengths, each with the number of sequences that use it.

    Each pattern starts with the longest remaining piece and prefers long pieces, reserving short
    ones for gaps that only they can fill. A pattern repeats while enough pieces remain.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        slack = capacity - longest
        candidates = (
            (size, n - (size == longest))
            for size, n in remaining.items()
            if size <= slack
        )
        pattern = solve_subset_sum(candidates, slack) + Counter([longest])
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Assign runs of ``count`` equal-length pieces, from rank ``first``, to consecutive sequences."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length in sorted(pattern.elements(), reverse=True):
            rows.append(
                (length, assigned_counts[length] + 1, repeats, sequence_id, offset)
            )
            assigned_counts[length] += repeats
            offset += length
        sequence_id += repeats
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENTS_SCHEMA.names, row)) for row in rows], _PLACEMENTS_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Ties between pieces of
    equal length are broken by column values, so the result does not depend on row order.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    materialized = materialize_to_parquet(
        unassigned.select("length", struct("*").alias("piece")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    n_partitions = get_shuffle_partitions(materialized)
    block_id = pmod(F.hash("piece.doc_id", "piece.start"), lit(n_partitions))
    sort_keys = ["piece.doc_id", "piece.start", xxhash64("piece")]
    ranked = accumulate(
        with_block_ids(materialized, block_id, n_partitions),
        ["length"],
        sort_keys,
        rank=row_number(),
    )
    # Every pattern exhausts a length or leaves fewer pieces of it than the pattern needs, so the
    # size of the broadcast plan is bounded by the capacity alone.
    placements = broadcast(
        materialized.sparkSession.createDataFrame(_plan_placements(histogram, capacity))
    )
    relative_rank = col("rank") - col("first")
    assigned = ranked.join(placements, "length").filter(
        (relative_rank >= 0) & (relative_rank < col("count"))
    )
    return assigned.select(
        "piece.*",
        (col("first_sequence") + relative_rank).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Each row has the padded ``ids`` and ``n_tokens``, plus ``doc_ids`` and ``offsets`` for masking.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
    )
