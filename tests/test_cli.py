"""Run each CLI command end to end and compare its output with the equivalent query."""

import csv
from datetime import date

import pytest
from tallyhouse.cli.main import main
from tallyhouse.queries import discover_queries
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.session import SQL_DEFAULTS
from tallyhouse.sources.csv import CsvStore
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.streaming.alerts import open_alert_totals_table
from tests.helpers import to_multiset, collect_tuples, override_spark_conf


@pytest.fixture(scope="module")
def files(spark, small_dir, tmp_path_factory):
    """Export the small dataset as semicolon-delimited CSV and return its directory."""
    csv_store = CsvStore(spark, str(tmp_path_factory.mktemp("files")), ";")
    for name in TABLE_SCHEMAS:
        csv_store.replace(name, ParquetStore(spark, small_dir).read(name))
    return csv_store.root


@pytest.fixture(autouse=True)
def settings_restored():
    with override_spark_conf(SQL_DEFAULTS):
        yield


@pytest.fixture
def assert_holds(spark, small_dir):
    def assert_matches_query(actual_df, query_name):
        expected_df = discover_queries()[query_name](spark, small_dir)
        assert to_multiset(actual_df.select(*expected_df.columns)) == to_multiset(
            expected_df
        )

    return assert_matches_query


def run(command_line):
    main(command_line.split())


def test_audit_and_validated_load(shop, store, tmp_path, assert_holds):
    run(f"audit {shop.root} {store.root}")
    for name in (
        "check_row_constraints",
        "check_foreign_keys",
        "check_unique",
        "line_total_audit",
    ):
        assert_holds(store.read(name), name)
    run(f"validated-load {shop.root} {tmp_path}/accepted {store.root}")
    assert "reason" in store.read("order_details").columns


def test_loads_and_merges_catalog_from_csv(files, store, assert_holds):
    for command in ("load-catalog", "merge-catalog", "load-catalog"):
        run(f"{command} {files}/catalog_feed.csv {store.root} --separator ;")
    assert_holds(store.read("shop_products"), "catalog_initial_load")
    assert_holds(store.read("product_categories"), "category_tree_load")


def test_customer_reports_from_csv_directory(files, store, assert_holds):
    run(f"customer-mart csv:{files} {store.root} --separator ;")
    run(f"customer-reports {store.root}")
    for name in """
        customer_summary first_purchases_per_customer category_popularity category_spend_pivot
        category_share category_share_pivot product_rating_stats top_rated_products
        most_reviewed_products
    """.split():
        assert_holds(store.read(name), name)


def test_device_reports_from_csv(files, store, assert_holds):
    run(f"device-reports {files}/device_sales.csv {store.root} --separator ;")
    for name in (
        "device_customer_report",
        "device_revenue_report",
        "addon_revenue_by_period",
    ):
        assert_holds(store.read(name), name)


def test_price_spread_from_csv_with_custom_headers(store, tmp_path, capsys):
    lines = [
        "Age,Gender,Total Price,Unit Price,Purchase Date,Add-ons",
        "30,Male,9.5,1,2024-1-2,Case",
        "30,Male,4,3,2024-01-02,Cable",
        '30,Male,99,99,2024-01-02,"Case,Cable"',
        "30,Male,99,99,2024-01-03,Case",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    run(f"price-spread {tmp_path}/orders.csv --target {store.root} --day 2024-01-02")
    assert collect_tuples(store.read("price_spread")) == [
        ("age", None, 30, 2, 2, 5.5),
        ("age_gender", "Male", 30, 2, 2, 5.5),
        ("gender", "Male", None, 2, 2, 5.5),
    ]
    run(f"compare-reuse {tmp_path}/orders.csv --runs 1")
    strategies = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert strategies == ["plain", "cached", "persisted", "checkpointed"]


def test_profiles_csv_fits_model_and_generates_synthetic_data(
    files, store, tmp_path, capsys
):
    run(f"describe {files}/city_weather.csv --separator ;")
    assert "category" in capsys.readouterr().out
    run(f"learn-model {files}/city_weather.csv {tmp_path}/model --separator ;")
    run(f"draw-rows {tmp_path}/model {store.root} weather --count 20000 --seed 3")
    synthetic_df = store.read("weather")
    assert synthetic_df.count() == 20_000
    assert dict(synthetic_df.dtypes)["reading_date"] == "date"
    assert synthetic_df.dropna().corr("temp_high", "temp_low") > 0.8
    input_paths = f"{files}/city_weather.csv {store.location('weather')}"
    run(f"check-synthetic {input_paths} --separator ; --target {store.root}")
    distances = [
        row.distance for row in store.read("synthetic_fidelity_report").collect()
    ]
    assert len(distances) == 4 and max(distances) < 0.05


def test_imports_csv_with_custom_date_pattern(store, tmp_path):
    (tmp_path / "days.csv").write_text(
        "city,reading_date,temp_high,temp_low\nA,03.09.2024,2,1\n"
    )
    run(
        f"import-csv {tmp_path}/days.csv city_weather {store.root} days --date-patterns dd.MM.yyyy"
    )
    assert collect_tuples(store.read("days")) == [("A", date(2024, 9, 3), 2, 1, None)]


def test_weather_report_from_readings_and_cities_csv(tmp_path):
    readings = 'town,day,max,min,wind\n"Б, old",1 May,3.0,1.0,N\nА,2 May,-1,-2,\nВ,2 May,5,5,S\n'
    (tmp_path / "readings.csv").write_text(readings, encoding="utf-8")
    (tmp_path / "cities.csv").write_text(
        'region,city\nWest,"Б, old"\nWest,А\nEast,А\nEast,В\n', encoding="utf-8"
    )
    input_paths = f"{tmp_path}/readings.csv {tmp_path}/cities.csv"
    run(f"export-readings {input_paths} {tmp_path}/report")
    run(f"weather-report {input_paths} {tmp_path}/report")
    [report_path] = (tmp_path / "report").glob("*.csv")
    assert list(csv.reader(report_path.open(encoding="utf-8"))) == [
        [
            "city",
            "avg_city_temp",
            "district",
            "city_temp_deviation",
            "avg_district_temp",
        ],
        ["В", "5.0", "East", "0.0", "5.0"],
        ["А", "-1.5", "West", "-1.7", "0.2"],
        ["Б, old", "2.0", "West", "1.8", "0.2"],
    ]


def test_word_count_is_sorted_by_count_descending(store, tmp_path):
    (tmp_path / "films.csv").write_text(
        'Film no.,Title %\n1,"the end, The end,"\n2,The The\n'
    )
    main(["word-count", f"{tmp_path}/films.csv", "Title %", "--target", store.root])
    assert collect_tuples(store.read("word_count")) == [
        ("The", 3),
        ("end,", 2),
        ("the", 1),
    ]


def test_ledger_reports_and_streaming_balances(shop, store, tmp_path, assert_holds):
    run(f"ledger-reports {shop.root}#account_operations {store.root}")
    for name in ("ledger_replay", "ledger_statement", "ledger_monthly_balances"):
        assert_holds(store.read(name), name)
    run(
        f"stream-balances {shop.location('account_operations')} {store.root} {tmp_path}/live"
    )
    rejected_count = store.read("ledger_replay").filter("NOT accepted").count()
    assert collect_tuples(store.read("balances").groupBy().sum("refused_count")) == [
        (rejected_count,)
    ]


@pytest.mark.parametrize(
    ("command", "topic", "table", "query"),
    [
        ("stream-ingest", "activity", "activity", "stream_topic_ingest"),
        ("stream-counts", "activity", "action_counts", "stream_activity_counts"),
        ("stream-top-users", "activity", "leaderboard", "stream_top_users"),
    ],
)
def test_stream_command_writes_table(
    shop, store, tmp_path, assert_holds, command, topic, table, query
):
    run(
        f"{command} {shop.location('topic_messages')}#{topic} {store.root} {tmp_path}/checkpoint"
    )
    assert_holds(store.read(table), query)


def test_queries_can_be_listed_and_shown(shop, capsys):
    run("list-queries")
    assert "district_mean: Each district" in capsys.readouterr().out
    run(f"query district_mean {shop.root}")
    assert "avg_district_temp" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query nonsense {shop.root}")
    assert "nonsense" in capsys.readouterr().err


def test_unsupported_store_type_is_usage_error(files, capsys):
    with pytest.raises(SystemExit):
        run(f"update-order-totals csv:{files}")
    assert "SHOP cannot be a CsvStore" in capsys.readouterr().err
