"""Running totals, ranks and neighbouring values for groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are first range-partitioned into
ordered *blocks*. Each block's totals are aggregated and accumulated into an offset for the later
blocks. The offset is prepended to its block as one extra row, and the window then runs per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lapsewatch.sources.workspace import materialize, materialize_to_parquet

BLOCK_COL = "_block"
_BLOCK_OFFSET = "_opening"
_BLOCK_COUNT_KEY = "block_count"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A sum, minimum or maximum of ``value`` over a window frame within a row's group."""

    value: Column
    aggregate: Aggregate
    span: tuple[int, int]


def through(value: Column, aggregate: Aggregate = F.sum) -> WindowMeasure:
    """Aggregate over the rows up to and including the current row."""
    return WindowMeasure(value, aggregate, _CUMULATIVE_FRAME)


def before(value: Column, aggregate: Aggregate = F.sum) -> WindowMeasure:
    """Aggregate over the preceding rows; the result is null for the first row."""
    return WindowMeasure(value, aggregate, _PRECEDING_FRAME)


def overall(value: Column, aggregate: Aggregate = F.sum) -> WindowMeasure:
    """Aggregate over the whole group."""
    return WindowMeasure(value, aggregate, _UNBOUNDED_FRAME)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return through(lit(1))


def with_block_ids(df: DataFrame, block_id: Column, num_blocks: int) -> DataFrame:
    """Add block ids and record ``num_blocks`` in the metadata, so each block gets one task.

    Blocks should be numbered from 0 and roughly equal in size.
    """
    return df.withColumn(BLOCK_COL, block_id).withMetadata(
        BLOCK_COL, {_BLOCK_COUNT_KEY: num_blocks}
    )


def with_range_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows by ``order`` into evenly sized blocks, regardless of value distribution.

    Rows that tie on all of ``order`` share a block, so aggregate ties first or add a tiebreaker.
    The boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    materialized_df = materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COL, spark_partition_id())
    )
    return with_block_ids(
        materialized_df, col(BLOCK_COL), materialized_df.rdd.getNumPartitions()
    )


def with_rank(df: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, the 0-based global row number by ``order``, shuffling the rows only once."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {BLOCK_COL: spark_partition_id(), "rank": monotonically_increasing_id()}
    materialized_df = materialize_to_parquet(sorted_df.withColumns(id_cols), "ranked")
    # One row per shuffle partition.
    block_stats_df = materialized_df.groupBy(BLOCK_COL).agg(
        count("*").alias("size"), F.min("rank").alias("lowest")
    )
    preceding_count = F.sum("size").over(
        Window.orderBy(BLOCK_COL).rowsBetween(*_CUMULATIVE_FRAME)
    ) - col("size")
    offsets_df = block_stats_df.select(
        BLOCK_COL, (preceding_count - col("lowest")).alias("_shift")
    )
    rank = (col("rank") + col("_shift")).alias("rank")
    return materialized_df.join(broadcast(offsets_df), BLOCK_COL).select(
        *df.columns, rank
    )


def _compute_block_offsets(
    blocks_df: DataFrame, by: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one offset row per group and block. Only these rows need a group-wide window."""
    totals_df = blocks_df.groupBy(*by, BLOCK_COL).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    group_window = Window.partitionBy(*by).orderBy(BLOCK_COL)
    offset_cols = {}
    for name, measure in measures.items():
        frame = (
            _UNBOUNDED_FRAME if measure.span == _UNBOUNDED_FRAME else _PRECEDING_FRAME
        )
        offset_cols[name] = measure.aggregate(name).over(
            group_window.rowsBetween(*frame)
        )
    return totals_df.withColumns(offset_cols | {_BLOCK_OFFSET: lit(True)})


def accumulate(
    blocks_df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one window aggregate column per measure, partitioned by ``by`` and sorted by ``order``.

    ``blocks_df`` must have a ``BLOCK_COL`` column that is non-decreasing along ``order``: either
    the one that ``with_range_blocks`` adds, or a natural one such as the offset of a file split.
    """
    num_blocks = blocks_df.schema[BLOCK_COL].metadata.get(_BLOCK_COUNT_KEY)
    if num_blocks == 1:
        group_window = Window.partitionBy(*by, BLOCK_COL).orderBy(*order)
        measure_cols = {
            name: measure.aggregate(measure.value).over(
                group_window.rowsBetween(*measure.span)
            )
            for name, measure in measures.items()
        }
        return blocks_df.withColumns(measure_cols).drop(BLOCK_COL)

    # The offset row already holds the result of a whole-group measure; data rows add nothing to it.
    value_cols = {
        name: m.value for name, m in measures.items() if m.span != _UNBOUNDED_FRAME
    }
    combined_df = blocks_df.withColumns(
        value_cols | {_BLOCK_OFFSET: lit(False)}
    ).unionByName(
        _compute_block_offsets(blocks_df, by, measures), allowMissingColumns=True
    )
    if num_blocks:
        combined_df = combined_df.repartitionById(num_blocks, BLOCK_COL)
    block_window = Window.partitionBy(*by, BLOCK_COL).orderBy(
        desc(_BLOCK_OFFSET), *order
    )
    result_cols = []
    for name, measure in measures.items():
        frame = (
            _PRECEDING_FRAME if measure.span == _PRECEDING_FRAME else _CUMULATIVE_FRAME
        )
        result_cols.append(
            measure.aggregate(name).over(block_window.rowsBetween(*frame)).alias(name)
        )
    input_cols = blocks_df.drop(BLOCK_COL).columns
    return (
        combined_df.select(*input_cols, *result_cols, _BLOCK_OFFSET)
        .filter(~col(_BLOCK_OFFSET))
        .drop(_BLOCK_OFFSET)
    )
