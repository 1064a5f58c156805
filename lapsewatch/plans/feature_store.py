"""Persisted feature tables: backfills, incremental refreshes, and the artifacts needed for scoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from lapsewatch.functions.customer import fill_missing, recency_days
from lapsewatch.operators.backfill import build_snapshot_features
from lapsewatch.operators.changes import with_change_type
from lapsewatch.operators.design import design_vectors
from lapsewatch.operators.features import (
    LABEL,
    label_customers,
    merge_total,
    compute_snapshot_totals,
)
from lapsewatch.operators.history import number_order_history
from lapsewatch.operators.scaling import fit_scales
from lapsewatch.operators.snapshot import HORIZON_DAYS, Snapshot
from lapsewatch.operators.vocabulary import learn_vocabulary
from lapsewatch.sources.files import Journal
from lapsewatch.sources.sinks import overwrite_partitions, overwrite_table
from lapsewatch.sources.store import KeyedTable


def store_vocabulary(
    users: DataFrame, orders: DataFrame, snapshot: Snapshot, folder: str
) -> DataFrame:
    """Learn the feature vocabulary and write it to ``folder/vocabulary``."""
    return overwrite_table(
        learn_vocabulary(users, orders, snapshot), folder, "vocabulary"
    )


def store_design_matrix(
    users: DataFrame,
    orders: DataFrame,
    snapshot: Snapshot,
    vocabulary: DataFrame,
    folder: str,
) -> DataFrame:
    """Write one labelled vector per customer to ``folder/vectors``."""
    return overwrite_table(
        design_vectors(users, orders, snapshot, vocabulary), folder, "vectors"
    )


def store_scales(
    features: DataFrame, columns: Sequence[str], folder: str
) -> dict[str, float]:
    """Fit a scale factor per column and write the factors to ``folder/scales``."""
    return dict(
        overwrite_table(fit_scales(features, columns), folder, "scales").collect()
    )


def store_history(orders: DataFrame, snapshot: Snapshot, folder: str) -> DataFrame:
    """Write the numbered order history to ``folder/history``, sorted by customer, then date."""
    history = number_order_history(orders, snapshot).sortWithinPartitions(
        "user_id", "order_no"
    )
    return overwrite_table(history, folder, "history")


def backfill_snapshots(
    users: DataFrame,
    orders: DataFrame,
    snapshot_days: Iterable[date],
    folder: str,
    horizon_days: int = HORIZON_DAYS,
    resume: bool = False,
) -> DataFrame:
    """Write one partition per snapshot day to ``folder/snapshots`` and return the table.

    Other partitions are left unchanged. With ``resume``, snapshots completed by an earlier run are
    skipped instead of rebuilt.
    """
    spark = orders.sparkSession
    path = f"{folder}/snapshots"
    journal = Journal(spark, f"{folder}/_finished")
    journal_version, record = journal.head()
    completed = {date.fromisoformat(day) for day in (record or {"days": []})["days"]}
    pending = set(snapshot_days) - (completed if resume else set())
    if not pending:
        stored = spark.read.parquet(path)
        return stored.select("snapshot_date", *stored.drop("snapshot_date").columns)
    features = build_snapshot_features(users, orders, pending, horizon_days)
    stored = overwrite_partitions(features, path, "snapshot_date")
    journal.append(
        {"days": sorted(day.isoformat() for day in completed | pending)},
        journal_version,
    )
    return stored


class SnapshotTable:
    """Customer totals for one snapshot, updated incrementally with late-arriving orders.

    The table tracks a watermark (the latest processed ``loaded_at``) and the processed order count.
    A refresh merges the orders after the watermark and upserts only the affected customers, so it
    is idempotent. If new orders appear at or before the watermark, e.g. when one load arrives as
    several files, all totals are recomputed and the changed rows are upserted.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot: Snapshot):
        self.snapshot = snapshot
        self._totals = KeyedTable(spark, f"{folder}/totals-{snapshot.day}", ["user_id"])

    def refresh(self, orders: DataFrame, loaded_before: datetime | None = None) -> None:
        """Merge the unprocessed rows of the full ``orders`` table into the totals."""
        totals = self._totals.pinned()
        loaded_at = col("loaded_at")
        watermark, processed_count = totals.progress() or (None, 0)
        is_covered = (
            lit(False)
            if watermark is None
            else loaded_at <= timestamp_micros(lit(watermark))
        )
        if loaded_before is not None:
            orders = orders.filter(is_covered | (loaded_at < loaded_before))
        new_watermark, covered_count, new_count = orders.agg(
            greatest(unix_micros(F.max(loaded_at)), lit(watermark)),
            count_if(is_covered),
            count_if(~is_covered),
        ).first()
        progress = (new_watermark, max(processed_count, covered_count) + new_count)

        if not totals.exists():
            totals.replace(compute_snapshot_totals(orders, self.snapshot), progress)
        elif covered_count > processed_count:
            totals.upsert(
                compute_snapshot_totals(orders, self.snapshot).subtract(totals.read()),
                progress,
            )
        elif new_count:
            batch_totals = compute_snapshot_totals(
                orders.filter(~is_covered), self.snapshot
            )
            affected = totals.read().join(batch_totals, "user_id", "left_semi")
            merge_exprs = [
                merge_total(field.name).cast(field.dataType).alias(field.name)
                for field in batch_totals.drop("user_id").schema
            ]
            totals.upsert(
                affected.union(batch_totals).groupBy("user_id").agg(*merge_exprs),
                progress,
            )

    def customers(self) -> DataFrame:
        """Return the labelled customers as currently stored; later refreshes do not affect the result."""
        return label_customers(self._totals.read()).select(
            "user_id",
            "freq_180",
            fill_missing(col("spend")).alias("spend_total"),
            recency_days(col("last_date"), lit(self.snapshot.day)).alias(
                "recency_days"
            ),
            LABEL,
        )

    def changes_since(self, previous: DataFrame) -> DataFrame:
        """Return the customers with their change type relative to a previous ``customers`` result."""
        current = self.customers()
        label_flipped = coalesce(col(LABEL) != col(f"earlier.{LABEL}"), lit(False))
        return (
            with_change_type(
                current, previous, "user_id", current.drop("user_id").columns
            )
            .withColumn("spend_total", col("spend_total").cast("double"))
            .withColumn("label_flipped", label_flipped)
            .drop("earlier")
        )
