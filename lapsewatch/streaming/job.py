"""Shared utilities for building and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.sources.ledger import EventLedger, PeriodRanges
from lapsewatch.sources.store import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a reader for its output table.

    Progress is checkpointed in ``folder``. Recreating the same job with the same folder resumes
    from that checkpoint.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        return writer.trigger(**trigger_options).start()

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=trigger_interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def with_optional_watermark(
    stream: DataFrame, time_col: str, watermark_delay: str | None
) -> DataFrame:
    """Apply a watermark if ``watermark_delay`` is set, trading completeness for bounded state.

    Without a delay, all late rows are processed and state is kept indefinitely. With one, such as
    "7 days", older state is evicted and rows behind the watermark are left to the batch jobs.
    """
    return (
        stream.withWatermark(time_col, watermark_delay) if watermark_delay else stream
    )


def build_recompute_job(
    events: DataFrame,
    ledger: EventLedger,
    compute_metrics: Callable[[PeriodRanges], DataFrame],
    key_cols: Sequence[str],
    folder: str,
) -> StreamJob:
    """Build a job that stores deduplicated events and upserts metrics for the affected periods.

    The job has no streaming state and accepts arbitrarily late events. Replaying a batch after a
    restart is idempotent: it adds no events to the ledger and recomputes the same metrics.
    """
    table = KeyedTable(events.sparkSession, f"{folder}/table", key_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(compute_metrics(ledger.add(batch_df)), batch_id)

    return StreamJob(events.writeStream.foreachBatch(process_batch), folder, table.read)


def build_upsert_job(
    aggregates: DataFrame, key_cols: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into ``folder/table``.

    Rows hold full values rather than deltas, so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable(aggregates.sparkSession, f"{folder}/table", key_cols)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(writer, folder, table.read)
