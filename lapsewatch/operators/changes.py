"""Row-level change detection between refreshes of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def with_change_type(
    current_df: DataFrame,
    previous_df: DataFrame,
    join_key: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add ``earlier`` (previous values as a struct) and ``change`` (inserted/updated/unchanged)."""
    values = struct(*compare_cols)
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(values.eqNullSafe(col("earlier")), "unchanged")
        .otherwise("updated")
    )
    joined_df = current_df.join(
        previous_df.select(join_key, values.alias("earlier")), join_key, "left"
    )
    return joined_df.withColumn("change", change_type)
