from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from lapsewatch.operators.backfill import build_snapshot_features
from lapsewatch.operators.features import churn_features
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.operators.vocabulary import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    fit_vocabulary,
)
from lapsewatch.sources.tables import Tables
from tests.helpers import assert_same_rows, index_by_key, records, table

SNAPSHOT = Snapshot(date(2024, 12, 1))

USERS = [
    (1, "2024-01-01", "Centro", "Tienda"),
    (2, "2024-06-01", "Norte", "Web"),
    (3, "2024-12-01", "Sur", "WhatsApp"),
    (4, "2024-03-01", "Centro", "Web"),
    (5, "2024-05-01", "Sur", "Tienda"),
    (6, "2024-12-15", "Centro", "Tienda"),
]
ORDERS = [
    (1, "2024-02-01", 45, "Vino", 0),
    (1, "2024-11-21", 15, "Cerveza", 1),
    (1, "2024-12-31", 20, "Vino", 0),
    (2, "2024-10-02", 30, "Destilado", 0),
    (2, "2025-01-01", 10, "Vino", 0),
    (3, "2024-12-01", 12, "Accesorio", 1),
    (4, "2024-12-10", 25, "Vino", 0),
    (6, "2024-11-01", 0, "Vino", 0),
    (7, "2024-11-01", 9, None, None),
]


@pytest.fixture(scope="module")
def features_at(spark):
    users = [
        {
            "user_id": user_id,
            "signup_date": date.fromisoformat(day),
            "region": region,
            "canal": channel,
        }
        for user_id, day, region, channel in USERS
    ]
    orders = [
        {
            "user_id": user_id,
            "order_id": f"{user_id}-{day}",
            "order_date": date.fromisoformat(day),
            "amount": Decimal(amount),
            "category": category,
            "coupon_flag": coupon,
        }
        for user_id, day, amount, category, coupon in ORDERS
    ]
    input_dfs = table(spark, "shop_users", users), table(spark, "shop_orders", orders)
    return lambda snapshot: index_by_key(
        churn_features(*input_dfs, snapshot), "user_id"
    )


def test_features_match_hand_computed_values(features_at):
    expected = {
        1: [
            2,
            60,
            30,
            0.5,
            10,
            335,
            5.373134327877033,
            0,
            0.25,
            0,
            0.75,
            0,
            0,
            0,
            0,
            0,
        ],
        2: [1, 30, 30, 0, 60, 183, 4.918032786079011, 0, 0, 1, 0, 1, 0, 1, 0, 1],
        3: [1, 12, 12, 1, 0, 0, 1.2e10, 1, 0, 0, 0, 0, 1, 0, 1, 0],
        6: [1, 0, 0, 0, 30, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1],
        7: [1, 9, 9, 0, 30, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1],
    }
    actual = {
        user_id: list(row.values())[1:]
        for user_id, row in features_at(SNAPSHOT).items()
    }
    assert actual == {
        user_id: pytest.approx(values, rel=1e-12)
        for user_id, values in expected.items()
    }


@pytest.mark.parametrize(
    ("changes", "churners"),
    [
        ({"horizon_days": 29}, {1, 2, 6, 7}),
        ({"horizon_days": 31}, {6, 7}),
        ({"rebuy_on_day": False}, {2, 3, 6, 7}),
        ({"lookback_days": 31}, {6, 7}),
        ({"lookback_days": 30}, set()),
    ],
)
def test_snapshot_options_control_window_boundaries(features_at, changes, churners):
    features_by_user = features_at(replace(SNAPSHOT, **changes))
    assert {
        user_id for user_id, row in features_by_user.items() if row["churn_30d"]
    } == churners


@pytest.mark.parametrize("changes", [{"horizon_days": -1}, {"lookback_days": 0}])
def test_invalid_snapshot_options_are_rejected(changes):
    with pytest.raises(ValueError):
        replace(SNAPSHOT, **changes)


def test_backfill_matches_individual_snapshots_for_custom_dates_and_horizon(awkward):
    days = [date(2024, 12, 2), date(2020, 1, 1), date(2024, 3, 2), date(2024, 12, 1)]
    expected = [
        {"snapshot_date": day, **row}
        for day in days
        for row in records(
            churn_features(awkward.users, awkward.orders, Snapshot(day, 90))
        )
    ]
    assert_same_rows(
        build_snapshot_features(awkward.users, awkward.orders, days, 90), expected
    )


def test_fit_vocabulary_keeps_rare_levels_and_identifies_canonical_spellings(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    rare_order_df = (
        tables.orders.dropna()
        .sort("order_date")
        .limit(1)
        .withColumn("category", lit("Té"))
    )
    vocabulary = fit_vocabulary(
        tables.users, tables.orders.union(rare_order_df), Snapshot(date(2025, 6, 1))
    )
    assert {*DEFAULT_VOCABULARY.names, "share_Espumante", "share_Té"} <= set(
        vocabulary.names
    )
    assert {"region_Norte", "canal_Web", "canal_App"} <= set(vocabulary.usual_flags)


def test_fit_vocabulary_scans_users_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    user_rows = [
        {"user_id": user_id, "region": region, "canal": channel}
        for user_id, _, region, channel in USERS
    ]
    order_rows = [
        {"user_id": user_id, "order_date": SNAPSHOT.day, "category": "Vino"}
        for user_id in (1, 2)
    ]
    users_df = table(spark, "shop_users", user_rows)
    orders_df = table(spark, "shop_orders", order_rows)
    vocabulary = fit_vocabulary(
        users_df.mapInArrow(count_rows, users_df.schema), orders_df, SNAPSHOT
    )
    assert vocabulary.names[-3:] == ("share_Vino", "region_Norte", "canal_Web")
    assert rows_read.value == len(USERS)
