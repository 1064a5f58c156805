import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lapsewatch.models.bundle import Bundle
from lapsewatch.models.calibration import CalibratedModel, Fold
from lapsewatch.models.logistic import LinearModel
from lapsewatch.operators.bulk_precision import compute_average_precision
from lapsewatch.operators.explanations import permutation_importance
from lapsewatch.operators.metrics import (
    RANKING_DECIMALS,
    compute_ranking_metrics,
    build_score_curve,
)

SCORES = [
    None,
    0.0,
    5e-10,
    1e-9,
    0.1234567885,
    0.123456789,
    0.1234567894,
    0.25,
    0.5,
    0.75,
    1.0,
]


@pytest.mark.parametrize("cuts", [[], [0.0, 0.123456789, 0.5, 0.5, 0.6, 1.0]])
def test_bucketed_average_precision_matches_full_curve(spark, cuts):
    scored_df = spark.range(900, numPartitions=3).select(
        expr("int(id % 4 - 1) AS trial"),
        lit(SCORES)[expr(f"pmod(hash(id), {len(SCORES)})")].alias("score"),
        expr("int(hash(id, 1) > 0 AND id % 4 < 3) AS label"),
    )
    rounded_df = scored_df.withColumn("score", F.round("score", RANKING_DECIMALS))
    metrics_df = compute_ranking_metrics(
        build_score_curve(rounded_df, ["trial"], "score", "label"), ["trial"]
    )
    expected = dict(metrics_df.select("trial", "pr_auc").collect())
    actual = dict(
        compute_average_precision(scored_df, "score", "label", cuts).collect()
    )
    assert actual.pop(2) is None and expected.pop(2) is None
    assert actual == pytest.approx(expected, rel=1e-12)


def test_permutation_importance_does_not_checkpoint_exploded_rows(spark, monkeypatch):
    customers_df = spark.range(200).selectExpr(
        "id AS user_id",
        "array(id / 200, 1D) AS features",
        "int(id >= 100) AS churn_30d",
    )
    checkpointed_dfs = []
    original_checkpoint = type(customers_df).checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(customers_df), "checkpoint", record_checkpoint)
    monkeypatch.setattr("lapsewatch.operators.explanations._CUSTOMERS_PER_BAND", 50)
    fold = Fold(LinearModel(0.0, [1.0, 1.0], [1.0, 1.0]), [1.0, 2.0], [0.0, 1.0])
    bundle = Bundle(CalibratedModel([fold]), ["telling", "constant"], 0.9, "LogReg")
    importances = {
        row.feature: row
        for row in permutation_importance(customers_df, bundle).collect()
    }
    assert (
        importances["telling"].pr_auc == 1 and importances["telling"].importance > 0.3
    )
    assert importances["constant"].importance == 0
    assert all(df.count() <= 200 for df in checkpointed_dfs)
