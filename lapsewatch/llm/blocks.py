"""Batched corpus-wide key lookups over blocks of texts.

Several operators need a corpus-wide value, such as a count, for every word or shingle of every
text. A join with one row per occurrence would shuffle many times the input size and skew on
frequent keys. Instead, texts are partitioned into blocks of a few megabytes. Each block sends its
*distinct* keys once, packed into one request row per bucket of the key space. Responses preserve
request order, so they can omit the keys, and are cogrouped with the requesting block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    run_offsets,
    unpack_binary,
)

BLOCK_BYTES = 4 * 2**20
REQUEST_SCHEMA = "bucket INT, block INT, keys BINARY, notes BINARY"
RESPONSE_SCHEMA = "bucket INT, block INT, answers BINARY"

_BLOCKS_PER_TASK = 4
_ROWS_PER_BATCH = 256
# Per-row overhead added to the text size, so that empty texts cannot create an oversized block.
_ROW_BYTES = 64


def group_round_robin(df: DataFrame, id_col: str, num_partitions: int) -> GroupedData:
    """Group by a column of small integer ids, assigning groups to partitions round-robin."""
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in block.column_names])


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with a ``text`` column, partitioned by a ``block`` id.

    Block assignment and row order within a block are deterministic, so a retried task sees exactly
    the same input as the failed attempt.
    """

    rows: DataFrame
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int, by: Sequence[str] = ()) -> Blocks:
        """Assign blocks by hashing ``by``, or by default the whole row to spread duplicate texts."""
        total_bytes = (
            df.agg(F.sum(octet_length("text") + lit(_ROW_BYTES))).first()[0] or 0
        )
        min_blocks = math.ceil(total_bytes / block_bytes)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, math.ceil(min_blocks / _BLOCKS_PER_TASK))
        num_blocks = num_tasks * max(1, math.ceil(min_blocks / num_tasks))
        block_id = pmod(xxhash64(*(by or df.columns)), lit(num_blocks)).cast("int")
        return cls(df.withColumn("block", block_id), num_tasks)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        blocks = group_round_robin(self.rows, "block", self.tasks)
        return blocks.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``block`` and apply ``func`` to each pair of groups."""
        blocks, other_groups = (
            group_round_robin(df, "block", self.tasks) for df in (self.rows, other_df)
        )
        return blocks.cogroup(other_groups).applyInArrow(
            lambda block, other_rows: func(_sort_block(block), other_rows), schema
        )

    def consult(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        resolve_keys: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        payload_dtype: type,
    ) -> DataFrame:
        """Look up every block's keys and return the results as ``RESPONSE_SCHEMA`` rows.

        ``extract_keys(block)`` returns the block's distinct 64-bit keys in ascending order and a
        payload for each. ``resolve_keys(keys, payloads, block_ids)`` returns a value for each key
        sent to one bucket. Keys are truncated to 32 bits within a bucket, so callers must tolerate
        collisions.
        """
        num_buckets = self.tasks

        def create_block_requests(block: pa.Table) -> pa.Table:
            keys, payloads = extract_keys(block)
            return build_requests(
                block, keys, payloads.astype(payload_dtype), num_buckets, np.uint32
            )

        def resolve_bucket(requests: pa.Table) -> pa.Table:
            keys, sizes = unpack_binary(requests["keys"], np.uint32)
            payloads, _ = unpack_binary(requests["notes"], payload_dtype)
            block_ids = np.repeat(requests["block"].to_numpy(), sizes)
            return build_responses(
                requests, resolve_keys(keys, payloads, block_ids), sizes
            )

        requests_df = self.apply(create_block_requests, REQUEST_SCHEMA)
        return group_round_robin(requests_df, "bucket", num_buckets).applyInArrow(
            resolve_bucket, RESPONSE_SCHEMA
        )


def bucket_of(key: Column, num_buckets: int) -> Column:
    """Return the bucket id that ``build_requests`` assigns to a key."""
    return shiftrightunsigned(shiftrightunsigned(key, 32) * num_buckets, 32).cast("int")


def build_requests(
    block: pa.Table,
    keys: np.ndarray,
    payloads: np.ndarray | None,
    num_buckets: int,
    key_dtype: type,
) -> pa.Table:
    """Range-partition ascending 64-bit keys into one ``REQUEST_SCHEMA`` row per non-empty bucket."""
    bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int32)
    offsets = run_offsets(bucket_ids)
    num_rows = len(offsets) - 1
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": pa.repeat(block["block"][0], num_rows),
            "keys": pack_binary(keys.astype(key_dtype), offsets),
            "notes": (
                pa.nulls(num_rows, pa.binary())
                if payloads is None
                else pack_binary(payloads, offsets)
            ),
        }
    )


def build_responses(
    requests: pa.Table, values: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    return requests.select(["bucket", "block"]).append_column(
        "answers", pack_binary(values, sizes_to_offsets(sizes))
    )


def unpack_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Return a block's response values in key order."""
    return unpack_binary(responses.sort_by("bucket")["answers"], dtype)[0]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices holding roughly ``target_bytes`` of ``column`` data."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            np.asarray(pc.binary_length(batch[column])), dtype=np.int64
        )
        offsets = run_offsets(cumulative_bytes // target_bytes)
        for start, size in zip(offsets, np.diff(offsets)):
            yield batch.slice(start, size)


def map_rows(
    df: DataFrame, func: Callable[[dict], dict], schema: pa.Schema
) -> DataFrame:
    """Merge each row with the fields returned by ``func(row)`` and project to ``schema``."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | func(row) for row in rows], schema
                )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
