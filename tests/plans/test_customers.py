from decimal import Decimal

import pytest

from tallyhouse.cli.main import main
from tallyhouse.plans.customers import mart, matrices, reports
from tallyhouse.plans.customers.sources import CsvCustomerSource
from tallyhouse.session import SQL_DEFAULTS
from tallyhouse.sources.csv import CsvStore
from tests.helpers import (
    to_multiset,
    collect_tuples,
    to_decimals,
    override_spark_conf,
    table,
)

# The customers and their comments are synthetic test data.
CSV_EXPORT = {
    "people": [
        "id;name;email;location_id;registration_date",
        "1;Ira;ira@example.com;1;2023-01-15",
        "2;Lev;lev@example.com;9;2023-02-20",
        "3;Noor;noor@example.com;1;",
    ],
    "locations": ["location_id;location_name", "1;Harbour"],
    "segments": ["id;segment_name;discount", "1;Regular;3", "2;Staff;50"],
    "customer_segments": ["customer_id;segment_id", "2;2", "1;1", "2;1"],
    "contact_types": ["contact_id;contact_type", "1;Mail", "2;Phone"],
    "customer_contacts": [
        "customer_id;contact_type_id",
        "1;2",
        "3;1",
        "1;1",
        "1;2",
        "1;9",
    ],
    "products": [
        "id;product_name;category;price",
        "1;Rake;Garden;10.50",
        "2;Rake;Tools;Gift",
    ],
    "purchases": [
        "id;user_id;product_id;purchase_date;quantity",
        "900000001;1;1;2024-02-09;2",
        "900000002;1;2;2024-02-10;1",
        "900000003;2;1;2024-02-11;1",
        "900000004;8;1;2024-02-11;1",
    ],
    "product_feedback": [
        "id;purchase_id;rating;review",
        "2;900000001.0;1;Later",
        '1;900000001.0;9;"Good; sturdy"',
        "3;900000002.0;4;",
    ],
    "service_feedback": ["id;customer_id;rating;comment", "1;3;7;Kind", "2;3;1;Later"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    for name, lines in CSV_EXPORT.items():
        (folder / f"{name}.csv").write_text("\n".join(lines))
    return str(folder)


@pytest.fixture(scope="module")
def export(spark, folder):
    return CsvCustomerSource(CsvStore(spark, folder, ";"), {"customers": "people"})


@pytest.fixture(scope="module")
def rows(export):
    return mart.build_mart_rows(export).checkpoint()


def test_feedback_and_channel_joins_do_not_duplicate_or_drop_purchases(rows):
    columns = (
        "name",
        "purchase_id",
        "location_name",
        "contact_types",
        "review",
        "service_rating",
    )
    assert to_multiset(rows.select(*columns)) == to_multiset(
        [
            ("Ira", 900000001, "Harbour", "Phone, Mail, Phone", "Good; sturdy", None),
            ("Ira", 900000002, "Harbour", "Phone, Mail, Phone", None, None),
            ("Lev", 900000003, None, None, None, None),
            ("Noor", None, "Harbour", "Mail", None, 7),
        ]
    )


def test_cli_output_matches_build_mart_rows(folder, rows, store):
    options = ["--separator", ";", "--names", "customers=people"]
    with override_spark_conf(SQL_DEFAULTS):
        main(["customer-mart-from-export", f"csv:{folder}", store.root, *options])
    assert to_multiset(store.read(mart.MART_TABLE)) == to_multiset(rows)


def test_wide_table_has_one_row_per_channel_and_purchase(export):
    counts_df = mart.build_wide_rows(export).groupBy("user_id").count()
    assert dict(collect_tuples(counts_df)) == {1: 6, 2: 1, 3: 1}


def test_totals_apply_discount_without_feedback_and_are_zero_without_purchases(
    export, rows
):
    totals_df = reports.compute_customer_totals(
        mart.get_users_with_segments(export), rows
    )
    expected = [(1, 2, Decimal("20.37"), 2), (2, 1, Decimal("5.25"), 0), (3, 0, 0, 0)]
    assert to_multiset(totals_df) == to_multiset(expected)


def test_ratings_for_same_product_name_are_combined_unless_grouped_by_id(rows):
    by_name_df, by_id_df = (
        reports.aggregate_ratings(rows, key) for key in ("product_name", "product_id")
    )
    assert collect_tuples(reports.compute_rating_stats(by_name_df)) == [
        ("Rake", Decimal("6.5"), 2)
    ]
    assert to_multiset(
        reports.compute_rating_stats(by_id_df, key="product_id")
    ) == to_multiset([(1, 9, 1), (2, 4, 1)])
    top_rated_df = reports.get_top_rated(
        reports.compute_rating_stats(by_id_df, key="product_id"), 1, key="product_id"
    )
    assert collect_tuples(top_rated_df) == [(1, 1, 9, 1)]


def test_shares_round_half_to_even_and_are_zero_when_total_is_zero():
    purchases_df = table(
        "user_id int, product_group string, price decimal(10,2), quantity int",
        [(1, "a", "0.01", 1), (1, "b", "7.99", 1), (2, "a", "5", 1), (2, "b", "5", -1)],
    )
    shares_df = reports.compute_group_shares(purchases_df).orderBy(
        "user_id", "product_group"
    )
    assert [row.share_pct for row in shares_df.collect()] == to_decimals(
        0.12, 99.88, 0, 0
    )


def test_spend_matrix_rejects_colliding_column_names(rows):
    with pytest.raises(ValueError, match="column names"):
        reports.build_spend_matrix(rows, ["Garden", "garden"])


def test_mart_is_unchanged_when_channels_exceed_inline_limit(export, rows, monkeypatch):
    monkeypatch.setattr(mart, "MOST_INLINE_CHANNELS", 1)
    assert to_multiset(mart.build_mart_rows(export)) == to_multiset(rows)


def test_write_matrices_maps_groups_to_unique_columns_and_enforces_group_limit(store):
    purchases = [
        (1, "Games", 3, 1),
        (1, "games", 1, 1),
        (2, "user_id`.", 5, 1),
        (2, "", 0, 1),
    ]
    schema = "user_id int, product_group string, price decimal(10,2), quantity int"
    shares_df = reports.compute_group_shares(table(schema, purchases))

    matrices.write_matrices(shares_df, store)

    legend = sorted(collect_tuples(store.read(matrices.LEGEND_TABLE)))
    assert [group for _, _, group in legend] == ["", "Games", "games", "user_id`."]
    matrix_df = store.read(matrices.SHARE_TABLE)
    assert matrix_df.columns == ["user_id", *(name for _, name, _ in legend)]
    assert to_multiset(matrix_df) == to_multiset([(1, 0, 75, 25, 0), (2, 0, 0, 0, 100)])
    with pytest.raises(ValueError, match="over 3 product groups"):
        matrices.write_matrices(shares_df, store, most_groups=3)
