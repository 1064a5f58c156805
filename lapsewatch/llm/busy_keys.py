"""Salted joins that spread skewed keys across tasks, regardless of the session configuration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from lapsewatch.operators.layout import get_shuffle_partitions
from lapsewatch.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class SkewedKeys:
    """Values of ``key`` with more rows than an average shuffle partition, and their salt counts.

    There are fewer skewed keys than partitions, which bounds the broadcast size of ``shares``.
    """

    key: str
    shares: DataFrame

    @classmethod
    def of(cls, materialized_df: DataFrame, key: str) -> SkewedKeys:
        rows_per_partition = max(
            1,
            math.ceil(
                materialized_df.count() / get_shuffle_partitions(materialized_df)
            ),
        )
        num_salts = ceil(count("*") / rows_per_partition).cast("int").alias("_shares")
        skewed_keys = materialized_df.groupBy(key).agg(num_salts).filter("_shares > 1")
        return cls(key, materialize_to_parquet(skewed_keys, "busy-keys"))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        spread_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner or left join of ``left`` and ``right`` on ``key`` and ``also_on``.

        Rows of ``left`` with a skewed key are salted by a hash of the ``spread_by`` column. In
        ``right``, only rows with a skewed key are replicated, once per salt value.
        """
        num_salts = coalesce("_shares", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = df.join(broadcast(self.shares), self.key, "left")
            return with_salt_counts.withColumn("_salt", salt).drop("_shares")

        salted_left = add_salt(left, pmod(F.hash(spread_by), num_salts))
        replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
        return salted_left.join(
            replicated_right, [self.key, *also_on, "_salt"], how
        ).drop("_salt")
