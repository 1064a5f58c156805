from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql.functions import col, expr

from lapsewatch.operators.patterns import (
    TRAITS,
    build_purchase_traits,
    find_emerging_patterns,
    build_historical_purchase_traits,
    match_customers_to_patterns,
)
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.queries import monitoring
from tests.helpers import index_by_key, records, read_rows


def _create_customers_df(spark, start_id: int, end_id: int):
    """Create customers with three uniformly distributed values per trait."""
    trait_exprs = [
        f"string(pmod(xxhash64(id, '{trait}'), 3)) AS {trait}" for trait in TRAITS
    ]
    return spark.range(start_id, end_id).selectExpr(
        "id AS user_id", *trait_exprs, "1D AS spend_total"
    )


def _fixed_traits(pattern: dict) -> dict:
    return {trait: pattern[trait] for trait in TRAITS if pattern[trait] is not None}


def test_unchanged_distribution_has_no_emerging_patterns(spark):
    assert find_emerging_patterns(
        _create_customers_df(spark, 0, 3_000), _create_customers_df(spark, 3_000, 9_000)
    ).isEmpty()


def test_new_trait_combination_is_reported_as_most_general_pattern(spark):
    is_new = expr("basket = '2' AND canal = '1'")
    train_df = _create_customers_df(spark, 0, 4_000).filter(~is_new)
    current_df = _create_customers_df(spark, 4_000, 8_000)
    patterns_df = find_emerging_patterns(train_df, current_df)
    (pattern,) = records(patterns_df)
    assert _fixed_traits(pattern) == {"canal": "1", "basket": "2"}
    matched_customers = index_by_key(
        match_customers_to_patterns(current_df, patterns_df), "user_id"
    )
    assert (
        matched_customers.keys()
        == index_by_key(current_df.filter(is_new), "user_id").keys()
    )
    assert (pattern["training_customers"], pattern["current_customers"]) == (
        0,
        len(matched_customers),
    )


def test_pattern_seen_in_one_historical_period_is_not_emerging(spark):
    is_seasonal = expr("basket = '2' AND canal = '1'")
    history_df = _create_customers_df(spark, 0, 8_000).withColumn(
        "period", col("user_id") % 8
    )
    seasonal_history_df = history_df.filter(~is_seasonal | (col("period") == 7))
    assert find_emerging_patterns(
        seasonal_history_df, _create_customers_df(spark, 8_000, 12_000)
    ).isEmpty()


def test_historical_traits_cover_all_periods(awkward):
    day = date(2024, 12, 1)
    expected = {
        (order["user_id"], (day - order["order_date"]).days // 90)
        for order in read_rows(awkward.folder, "shop_orders")
        if order["user_id"] is not None
        and order["order_date"]
        and order["order_date"] <= day
    }
    history_df = build_historical_purchase_traits(
        awkward.users, awkward.orders, day, 90
    )
    assert sorted(history_df.select("user_id", "period").collect()) == sorted(expected)


def test_traits_use_only_orders_in_lookback_window(awkward):
    day = date(2024, 12, 1)
    order_counts = Counter()
    spend_by_user = defaultdict(float)
    for order in read_rows(awkward.folder, "shop_orders"):
        order_date = order["order_date"]
        if (
            order["user_id"] is not None
            and order_date
            and day - timedelta(90) < order_date <= day
        ):
            order_counts[order["user_id"]] += order["order_id"] is not None
            spend_by_user[order["user_id"]] += float(order["amount"] or 0)
    snapshot = Snapshot(day, lookback_days=90)
    traits = index_by_key(
        build_purchase_traits(awkward.users, awkward.orders, snapshot), "user_id"
    )
    assert traits.keys() == order_counts.keys()
    for user_id, row in traits.items():
        lower_bound = 1 << order_counts[user_id].bit_length() >> 1
        assert row["frequency"] == (
            f"{lower_bound}-{2 * lower_bound}" if lower_bound else "<1"
        )
        assert round(row["spend_total"], 2) == round(spend_by_user[user_id], 2)
        assert None not in row.values()


def test_detects_new_category_and_channel_patterns(spark, sample_dir):
    patterns = records(monitoring.new_purchase_patterns(spark, sample_dir))
    pattern_traits = list(map(_fixed_traits, patterns))
    assert {"main_category": "espumante"} in pattern_traits and {
        "canal": "app"
    } in pattern_traits
    matched_customers = records(monitoring.new_pattern_customers(spark, sample_dir))
    assert sum(c["patterns"] for c in matched_customers) == sum(
        p["current_customers"] for p in patterns
    )
