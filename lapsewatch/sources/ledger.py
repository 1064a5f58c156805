"""Deduplicated event storage that handles redelivered and late-arriving events.

Duplicates of an event share its timestamp, so each load is deduplicated only against stored events
in the affected periods. The cost does not grow with history, and there is no limit on lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from heapq import nlargest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, unix_micros, zeroifnull

from lapsewatch.functions.dates import MICROS_PER_HOUR, periods_since_epoch
from lapsewatch.sources.store import AppendTable

# Merge non-contiguous periods into at most this many ranges to keep the scan predicate small.
_MAX_SPANS = 16


@dataclass(frozen=True)
class PeriodRanges:
    """Inclusive ranges of period numbers."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, periods: list[int]) -> PeriodRanges:
        """Build ranges that cover all ``periods``, excluding the largest gaps between them."""
        sorted_periods = sorted(periods)
        gaps = (
            (low, high)
            for low, high in zip(sorted_periods, sorted_periods[1:])
            if high - low > 1
        )
        largest_gaps = sorted(
            nlargest(_MAX_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [
            *sorted_periods[:1],
            *(bound for gap in largest_gaps for bound in gap),
            *sorted_periods[-1:],
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    def widened(self, before: int = 0, after: int = 0) -> PeriodRanges:
        return PeriodRanges(
            tuple((start - before, end + after) for start, end in self.spans)
        )

    def hold(self, period: Column) -> Column:
        in_range = lit(False)
        for start, end in self.spans:
            in_range |= period.between(start, end)
        return in_range


class EventLedger:
    """An ``AppendTable`` deduplicated on ``id_col``, with the event time in ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_col: str,
        time_col: str,
        period_micros: int = MICROS_PER_HOUR,
    ):
        self.identifier, self.time = id_col, time_col
        self._table = AppendTable(spark, path)
        self._period_micros = period_micros
        # Parquet has no usable statistics for Spark timestamps, so filter on this integer column.
        self._period = f"{time_col}_period"

    def period_of(self, time_col: str) -> Column:
        return zeroifnull(
            periods_since_epoch(unix_micros(time_col), self._period_micros)
        )

    def add(
        self,
        events: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> PeriodRanges:
        """Append the new rows of ``transform(events)``; return ranges covering all ``events``."""
        table = self._table.pinned()
        period = self.period_of(self.time)
        affected_periods = PeriodRanges.covering(
            events.agg(collect_set(period)).first()[0]
        )
        distinct_df = new_df = transform(events).distinct()
        if table.exists():
            existing_df = table.read().filter(affected_periods.hold(col(self._period)))
            new_df = distinct_df.join(existing_df, self.identifier, "left_anti").select(
                distinct_df.columns
            )
        table.append(
            new_df.withColumn(self._period, period).sortWithinPartitions(self._period)
        )
        return affected_periods

    def loads(self) -> int:
        return self._table.loads()

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return events first ingested by loads ``start`` (inclusive) to ``stop`` (exclusive)."""
        return self._table.read(start, stop).drop(self._period)

    def during(self, periods: PeriodRanges) -> DataFrame:
        return (
            self._table.read()
            .filter(periods.hold(col(self._period)))
            .drop(self._period)
        )
