from datetime import date

import pytest

from lapsewatch.operators.outcomes import label_outcomes
from tests.helpers import index_by_key, table, utc

AS_OF = date(2025, 6, 30)


def _create_prediction_log_df(spark, predictions):
    rows = [
        {
            "prediction_id": prediction_id,
            "user_id": user_id,
            "logged_at": utc(day.year, day.month, day.day),
        }
        for prediction_id, (user_id, day) in predictions
    ]
    return table(spark, "prediction_log", rows)


def _create_orders_df(spark, orders):
    return table(
        spark,
        "shop_orders",
        [{"user_id": user_id, "order_date": day} for user_id, day in orders],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("horizon_days", [1, 30])
def test_outcomes_match_brute_force_with_nulls_duplicates_and_skew(spark, horizon_days):
    days = [date(2025, 1, day) for day in (1, 2, 3, 31)] + [
        date(2025, 2, 1),
        date(2025, 4, 1),
    ]
    predictions = [(user_id, day) for user_id in (1, 2, 3, 4, None) for day in days] + [
        (1, days[0])
    ] * 300
    orders = [(1, days[1])] * 300 + [
        (1, days[2]),
        (2, days[0]),
        (2, days[4]),
        (3, None),
    ]
    orders += [
        (None, days[1]),
        (5, days[1]),
        (6, date(1969, 12, 31)),
        (6, date(1970, 1, 1)),
    ]
    predictions += [
        (6, date(1969, 12, 30)),
        (6, date(1969, 12, 31)),
        (6, date(1970, 1, 1)),
    ]
    log_df = _create_prediction_log_df(spark, 2 * list(enumerate(predictions)))

    outcomes_df = label_outcomes(
        log_df, _create_orders_df(spark, orders), AS_OF, horizon_days
    )
    outcomes_by_id = index_by_key(outcomes_df, "prediction_id")
    assert outcomes_by_id.keys() == {
        prediction_id
        for prediction_id, (user_id, _) in enumerate(predictions)
        if user_id
    }
    for prediction_id, row in outcomes_by_id.items():
        user_id, day = predictions[prediction_id]
        order_dates = [
            order_date
            for buyer_id, order_date in orders
            if buyer_id == user_id and order_date
        ]
        first_rebuy_date = min(
            (d for d in order_dates if 0 < (d - day).days <= horizon_days), default=None
        )
        assert (row["first_rebuy_date"], row["churned"]) == (
            first_rebuy_date,
            int(first_rebuy_date is None),
        )


def test_label_outcomes_handles_empty_inputs(spark):
    event = (1, date(2025, 1, 1))
    assert label_outcomes(
        _create_prediction_log_df(spark, []), _create_orders_df(spark, [event]), AS_OF
    ).isEmpty()
    [row] = label_outcomes(
        _create_prediction_log_df(spark, [(7, event)]),
        _create_orders_df(spark, []),
        AS_OF,
    ).collect()
    assert (row.first_rebuy_date, row.churned) == (None, 1)
