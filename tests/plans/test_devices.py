from tallyhouse.plans.devices import queries, upscaling
from tests.helpers import to_multiset, connect_duckdb, collect_tuples


def test_customer_spend_sample_reports_total_spend_per_customer(spark, any_dir):
    spend = connect_duckdb(any_dir).sql("""
        SELECT customer_id, coalesce(sum(total_price), 0) FROM device_sales
        WHERE customer_id IS NOT NULL GROUP BY ALL
    """)
    all_totals = set(spend.fetchall())
    sample = collect_tuples(queries.customer_spend_sample(spark, any_dir))
    assert len(set(sample)) == len(sample) == min(10, len(all_totals))
    assert set(sample) <= all_totals


def test_upscaled_price_spread_matches_sample_with_same_seed(spark, small_dir):
    sample_kwargs = {"count": 30_000, "seed": 7}
    groups = {}
    for order in queries.copula_sample(spark, small_dir, **sample_kwargs).collect():
        has_single_addon = order.addons is not None and "," not in order.addons
        if str(order.purchase_date) == "2024-09-03" and has_single_addon:
            keys = [("gender", order.gender, None), ("age", None, order.age)]
            for key in [*keys, ("age_gender", order.gender, order.age)]:
                groups.setdefault(key, []).append(order)

    def compute_spread(orders, column):
        prices = [order[column] for order in orders if order[column] is not None]
        return max(prices) - min(prices) if prices else None

    assert len(groups) > 50
    assert to_multiset(
        queries.upscaled_price_spread(spark, small_dir, **sample_kwargs)
    ) == to_multiset(
        [
            (
                *key,
                len(orders),
                compute_spread(orders, "unit_price"),
                compute_spread(orders, "total_price"),
            )
            for key, orders in groups.items()
        ]
    )


def test_upscaling_supports_tables_with_timestamps_and_arrays(spark, shop):
    model = upscaling.fit_table_model(shop.read("shop_users"))
    synthetic_df = upscaling.generate_synthetic_rows(spark, model, count=500)
    assert {"user_id", "email"}.isdisjoint(synthetic_df.columns)
    assert dict(synthetic_df.dtypes)["registration_date"] == "timestamp_ntz"
    assert len(synthetic_df.collect()) == 500
