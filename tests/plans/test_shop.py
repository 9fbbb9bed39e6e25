import pytest

from tallyhouse.plans.shop import queries
from tallyhouse.plans.shop.orders import update_order_totals
from tallyhouse.plans.shop.validated_load import LOADED_TABLES, load_validated
from tallyhouse.schemas import ORDER_DETAILS, SHOP_ORDERS
from tallyhouse.sources.parquet import ParquetStore
from tests.helpers import to_multiset, table


def build_daily_sales_tables(order_totals, line_prices):
    """Build one user's orders from (order ID, total) and one product's lines from (order ID, price)."""
    order_rows = [
        (order_id, 1, "2024-05-06 10:00", total, "Cancelled", None)
        for order_id, total in order_totals
    ]
    detail_rows = [
        (detail_id, order_id, 7, 1, price, price)
        for detail_id, (order_id, price) in enumerate(line_prices)
    ]
    return table(SHOP_ORDERS, order_rows), table(ORDER_DETAILS, detail_rows)


@pytest.fixture
def awkward(spark, awkward_dir):
    return ParquetStore(spark, awkward_dir)


def test_every_row_is_either_loaded_or_quarantined_unchanged(
    spark, awkward, store, tmp_path
):
    quarantine = ParquetStore(spark, str(tmp_path / "quarantine"))
    load_validated(awkward, store, quarantine)
    load_validated(awkward, store, quarantine)
    for name in LOADED_TABLES:
        accepted = to_multiset(store.read(name))
        rejected = to_multiset(quarantine.read(name).drop("reason"))
        assert accepted and rejected
        assert accepted + rejected == to_multiset(awkward.read(name))
