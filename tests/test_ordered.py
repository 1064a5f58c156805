import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from lapsewatch.operators.history import number_order_history
from lapsewatch.operators.layout import with_group_aggregates
from lapsewatch.operators.ordered import (
    BLOCK_COL,
    accumulate,
    before,
    with_range_blocks,
    overall,
    through,
    with_rank,
)
from lapsewatch.operators.quantiles import Quantile, rank_values, value_counts
from lapsewatch.queries.calendar import TRAINING_SNAPSHOT
from tests.helpers import assert_same_rows

MEASURES = {"so_far": through, "earlier": before, "total": overall}


@pytest.fixture
def skewed(spark):
    """Build a DataFrame where one hot key holds half the rows, with some null keys and amounts."""
    return spark.range(4_000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 41, 1)) AS key",
        "id AS place",
        "nullif(pmod(hash(id), 7), 3) AS amount",
    )


def _aggregate_with_window(df, partition_cols, agg_fn):
    window = Window.partitionBy(*partition_cols).orderBy("place")
    frame_ends = {"so_far": 0, "earlier": -1, "total": Window.unboundedFollowing}
    return df.withColumns(
        {
            name: agg_fn("amount").over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )


def _max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_accumulate_with_range_blocks_matches_window_aggregation(
    skewed, as_if_large, by, aggregate
):
    measures = {
        name: frame_fn(col("amount"), aggregate) for name, frame_fn in MEASURES.items()
    }
    result_df = accumulate(
        with_range_blocks(skewed, *by, "place"), by, ["place"], **measures
    )
    assert_same_rows(result_df, _aggregate_with_window(skewed, by, aggregate))
    assert _max_partition_size(result_df) < 4_000 / 4


def test_accumulate_with_custom_blocks_matches_window_aggregation(skewed):
    measures = {
        name: frame_fn(col("amount"), F.min) for name, frame_fn in MEASURES.items()
    }
    blocks_df = skewed.withColumn(BLOCK_COL, expr("place DIV 30 - 50"))
    result_df = accumulate(blocks_df, ["key"], ["place"], **measures)
    assert_same_rows(result_df, _aggregate_with_window(skewed, ["key"], F.min))


def test_duplicate_orders_are_numbered_without_partition_skew(spark, as_if_large):
    duplicates_df = spark.range(4_000, numPartitions=32).selectExpr(
        "1L AS user_id",
        "DATE'2024-05-05' AS order_date",
        "'x' AS order_id",
        "1.00 AS amount",
    )
    history_df = number_order_history(duplicates_df, TRAINING_SNAPSHOT)
    assert sorted(row.order_no for row in history_df.collect()) == list(range(1, 4_001))
    assert _max_partition_size(history_df) < 4_000 / 4


@pytest.mark.parametrize("size", [1, 2, 11, 1_000])
def test_quantiles_match_numpy(spark, as_if_large, size):
    values = np.random.default_rng(size).normal(size=size).round(1)
    df = spark.createDataFrame(
        [("g", float(value)) for value in values], "g STRING, x DOUBLE"
    )
    probabilities = [0, 0.25, 1 / 3, 0.9, 1]
    ranked_df = rank_values(value_counts(df, ["g"], "x"), ["g"])
    actual = ranked_df.agg(*(Quantile(p).value for p in probabilities)).first()
    assert list(actual) == pytest.approx(np.quantile(values, probabilities))


def test_global_ranks_follow_sort_order_across_partitions(spark, as_if_large):
    ranked_df = with_rank(spark.range(500).selectExpr("id * 7 % 500 AS place"), "place")
    assert sorted(ranked_df.collect()) == [(rank, rank) for rank in range(500)]


def test_group_aggregates_keep_hot_key_distributed_across_partitions(
    spark, as_if_large
):
    df = spark.range(4_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    result_df = with_group_aggregates(df, ["key"], ["id"], first=F.min("id"))
    assert result_df.filter("first = key").count() == 4_000
    assert (
        max(
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )
