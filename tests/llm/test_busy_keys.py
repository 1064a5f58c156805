import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lapsewatch.llm.busy_keys import SkewedKeys
from tests.helpers import assert_same_rows, configured

NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(400).selectExpr("nullif(id DIV 2, 5) AS key", "id AS value")
    joined = SkewedKeys.of(rows, "key").join(rows, lookup_df, "id", how)
    assert_same_rows(joined, rows.join(lookup_df, "key", how))


def test_skewed_key_is_split_across_partitions_without_aqe(spark, rows):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "60",
    }
    with configured(spark, settings):
        joined = SkewedKeys.of(rows, "key").join(
            rows, spark.range(NUM_ROWS).toDF("key"), "id"
        )
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 10
