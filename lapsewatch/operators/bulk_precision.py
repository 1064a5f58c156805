"""Exact average precision for many trials that each score the same customers.

``build_score_curve`` shuffles, stores and sorts one row per trial and distinct score. To reduce
that cost, each task here pre-aggregates its score counts and emits one packed row per trial and
*band* (score range). Each band is then ranked independently, offset by the cumulative counts of
the higher-scoring bands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    rint,
    shiftleft,
    try_divide,
    when,
)

from lapsewatch.operators.metrics import RANKING_DECIMALS
from lapsewatch.sources.workspace import materialize_to_parquet

_SCORE_SCALE = 10**RANKING_DECIMALS
_SCORES_AT_ONCE = 2_000_000
_PACKED_SCHEMA = (
    "trial INT, band INT, customers BIGINT, positives BIGINT, codes BINARY, ties BINARY"
)


def _encode_score_desc(score: Column) -> Column:
    """Encode a rounded probability as an integer sort key: highest score first, nulls last.

    Decimal rounding is slow, so it is only used where floating-point error could change the result.
    """
    scaled = score * _SCORE_SCALE
    is_unambiguous = F.abs(scaled - rint(scaled)) < 0.499
    quantized = rint(
        when(is_unambiguous, scaled).otherwise(
            F.round(score, RANKING_DECIMALS) * _SCORE_SCALE
        )
    )
    return _SCORE_SCALE - coalesce(quantized.cast("bigint"), lit(-1))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch["key"].to_numpy())
        buffered_rows += len(batch)
        if buffered_rows >= _SCORES_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.concatenate(buffer)


def _pack_keys(keys: np.ndarray, encoded_splits: np.ndarray) -> pa.RecordBatch:
    """Count the occurrences of each key and pack them into one row per trial and band.

    A key's upper 32 bits hold the trial. Its lower 32 bits (the code) hold the encoded score,
    followed by the label in the lowest bit.
    """
    keys, counts = np.unique(keys, return_counts=True)
    trials = (keys >> 32).astype(np.int32)
    codes = keys.astype(np.uint32)
    bands = np.searchsorted(encoded_splits, codes >> 1).astype(np.int32)
    offsets = np.flatnonzero(np.diff(trials, prepend=-1) | np.diff(bands, prepend=-1))
    return pa.record_batch(
        {
            "trial": trials[offsets],
            "band": bands[offsets],
            "customers": np.add.reduceat(counts, offsets),
            "positives": np.add.reduceat(counts * (codes & 1), offsets),
            "codes": [chunk.tobytes() for chunk in np.split(codes, offsets[1:])],
            "ties": [
                chunk.tobytes()
                for chunk in np.split(counts.astype(np.uint32), offsets[1:])
            ],
        }
    )


def _sum_band_precision(band: pa.Table) -> pa.Table:
    codes, counts = (
        np.frombuffer(b"".join(band[name].to_pylist()), np.uint32).astype(np.int64)
        for name in ("codes", "ties")
    )
    codes, counts = np.divmod(np.sort(codes << 32 | counts), 2**32)
    offsets = np.flatnonzero(np.diff(codes >> 1, prepend=-1))
    positives = np.add.reduceat(counts * (codes & 1), offsets)
    cum_count = band["customers_above"][0].as_py() + np.cumsum(
        np.add.reduceat(counts, offsets)
    )
    cum_tp = band["positives_above"][0].as_py() + np.cumsum(positives)
    total = np.sum(positives * (cum_tp / cum_count))
    return pa.table(
        {"trial": band["trial"][:1], "positives": [positives.sum()], "total": [total]}
    )


def compute_average_precision(
    scored_df: DataFrame, score_col: str, label_col: str, splits: Sequence[float] = ()
) -> DataFrame:
    """Compute ``pr_auc`` for each integer ``trial``. It is null for trials with no positives.

    Scores are probabilities and are ranked after rounding to ``RANKING_DECIMALS``. The score
    boundaries in ``splits`` partition the work into bands and do not affect the result.
    """
    encoded_splits = np.unique(
        _SCORE_SCALE - np.rint(np.array(splits, float) * _SCORE_SCALE)
    ).astype(np.uint32)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_keys(keys, encoded_splits) for keys in _coalesce_batches(batches))

    code = 2 * _encode_score_desc(col(score_col)) + col(label_col)
    keys_df = scored_df.select(
        (shiftleft(col("trial").cast("bigint"), 32) + code).alias("key")
    )
    packed_df = materialize_to_parquet(
        keys_df.mapInArrow(pack_partition, _PACKED_SCHEMA), "score-counts"
    )

    band_keys = ["trial", "band"]
    count_cols = ("customers", "positives")
    totals_df = packed_df.groupBy(*band_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    band_window = Window.partitionBy("trial").orderBy("band")
    counts_above = (
        (F.sum(name).over(band_window) - col(name)).alias(f"{name}_above")
        for name in count_cols
    )
    grouped_bands = packed_df.join(
        broadcast(totals_df.select(*band_keys, *counts_above)), band_keys
    ).groupBy(*band_keys)
    sums_df = grouped_bands.applyInArrow(
        _sum_band_precision, "trial INT, positives BIGINT, total DOUBLE"
    )
    pr_auc = try_divide(F.sum("total"), F.sum("positives"))
    return sums_df.groupBy("trial").agg(pr_auc.alias("pr_auc"))
