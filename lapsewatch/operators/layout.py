"""Size-aware helpers for broadcast joins, repartitioning and salting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod

from lapsewatch.sources.workspace import materialize

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_broadcast_rows`` rows.

    Triggers a count, and expects a materialized table with narrow rows. Above the limit, the join
    shuffles and adaptive query execution splits the other side's skewed keys.
    """
    return broadcast(df) if df.count() <= max_broadcast_rows else df


def materialize_lookup(
    lookup: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize per-group aggregates for joining back to their rows, broadcasting if small."""
    return broadcast_if_small(materialize(lookup), max_broadcast_rows)


def spread(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` to use every core ahead of expensive per-row work.

    Streaming DataFrames and those that already have enough partitions are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, *key)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to split large groups across tasks.

    Rows are salted by ``spread_by``, and a group's aggregates are replicated to each of its salts.
    ``key`` must not be null.
    """
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*spread_by), lit(get_shuffle_partitions(rows)))
    )
    aggregated = salted.groupBy(*key).agg(
        collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    replicated = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*key, "_salt"]).select(*rows.columns, *aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
