import pytest

from tallyhouse.files import Path
from tallyhouse.plans.catalog.categories import CATEGORY_TABLE, load_categories
from tallyhouse.plans.catalog.offers import extract_license_plates
from tallyhouse.plans.catalog.products import (
    PRODUCT_TABLE,
    load_products,
    merge_products,
)
from tests.helpers import to_multiset, collect_tuples, stopping_at, table


def make_offers_df(*rows):
    schema = "feed_id bigint, offer_text string, price_text string, stock_quantity int"
    return table(schema, [(feed_id, *row) for feed_id, row in enumerate(rows)])


def read_products(store):
    return sorted(
        collect_tuples(
            store.read(PRODUCT_TABLE).select("product_id", "product_name", "price")
        )
    )


@pytest.mark.parametrize("job", [load_products, merge_products])
@pytest.mark.parametrize("after", [False, True])
def test_interrupted_load_completes_on_rerun(store, job, after):
    feed_df = make_offers_df(*((f"Item {n}", "1", 1) for n in range(1, 40)))
    load_products(make_offers_df(), store)
    with stopping_at(Path, "move_to", after):
        job(feed_df, store)
    job(feed_df, store)
    assert read_products(store) == [(n, f"Item {n}", 1) for n in range(1, 40)]


def test_reloading_categories_does_not_rewrite_files(shop, store):
    assert load_categories(shop.read("catalog_feed"), store)
    files = store.read(CATEGORY_TABLE).inputFiles()
    assert not load_categories(shop.read("catalog_feed"), store)
    assert store.read(CATEGORY_TABLE).inputFiles() == files


def test_license_plates_match_substrings_unless_whole_note_is_set():
    # The license plates are synthetic; the last one uses Latin homoglyphs of Cyrillic letters.
    notes = ["К007ОТ07", "xК007ОТ1234 М111ММ11", "К007ОТ07\n", "Б007ОТ07", "K007OT07"]
    feed_df = table("feed_id int, delivery_note string", enumerate(notes))
    expected = [(0, "К007ОТ", "07"), (1, "К007ОТ", "123"), (2, "К007ОТ", "07")]
    assert to_multiset(extract_license_plates(feed_df)) == to_multiset(expected)
    assert (
        collect_tuples(extract_license_plates(feed_df, whole_note=True)) == expected[:1]
    )
