"""CLI commands for batch jobs. Each command's docstring is used as its help text."""

import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from tallyhouse.cli.locations import CsvFile
from tallyhouse.operators import copula, inference, profile
from tallyhouse.operators.fidelity import fidelity_report
from tallyhouse.plans.catalog import categories, products
from tallyhouse.plans.customers import mart as customers
from tallyhouse.plans.customers import reports as customer_reporting
from tallyhouse.plans.customers.sources import CsvCustomerSource, ShopCustomerSource
from tallyhouse.plans.devices import reports as device_reporting
from tallyhouse.plans.devices import spreads, upscaling
from tallyhouse.plans.devices.orders import parse_order_file
from tallyhouse.plans.events import transactions
from tallyhouse.plans.ledger import replay
from tallyhouse.plans.quality import audits
from tallyhouse.plans.shop import orders, replication
from tallyhouse.plans.shop import sales_mart as sales
from tallyhouse.plans.shop.database_refresh import refresh_database
from tallyhouse.plans.shop.validated_load import load_validated
from tallyhouse.plans.texts.words import count_title_words
from tallyhouse.plans.weather import files as weather
from tallyhouse.queries import discover_queries
from tallyhouse.schemas import ACCOUNT_OPERATIONS, CATALOG_FEED, TABLE_SCHEMAS
from tallyhouse.sources.csv import CsvStore, apply_schema
from tallyhouse.sources.jdbc import JdbcStore
from tallyhouse.sources.parquet import ParquetStore
from tallyhouse.sources.store import Store, UpdatableStore

_log = logging.getLogger(__name__)

_PREVIEW_ROWS = 20

QueryName = StrEnum("QueryName", list(discover_queries()))


def replicate(
    source: Store, target: Store, *, tables: Sequence[str] = replication.SHOP_TABLES
) -> None:
    """Overwrite tables in the TARGET store with those in SOURCE and show control totals."""
    replication.replicate(source, target, tables)
    replication.control_figures(target, tables).show(len(tables), truncate=False)


def sales_mart(
    source: Store,
    target: Store,
    *,
    table: str = sales.MART_TABLE,
    orders_table: str = "shop_orders",
    lines_table: str = "order_details",
    load_time: datetime | None = None,
    by_order: bool = False,
) -> None:
    """Rebuild the daily sales mart in the TARGET store from the orders in SOURCE.

    With --by-order, each order counts once per product and the date is a yyyyMMdd integer key.
    """
    sales.build_sales_mart(
        source, target, table, load_time, by_order, orders_table, lines_table
    )


def catch_up_sales_mart(
    source: Store,
    target: ParquetStore,
    *,
    table: str = "sales_totals",
    period: sales.Period = sales.Period.MONTH,
) -> None:
    """Merge new order lines from SOURCE into the incremental sales mart in TARGET.

    Each line is counted exactly once, even if it arrives late or before its order.
    """
    sales.IncrementalSalesMart(target, table, period).catch_up(source)


def nightly_refresh(
    source: Store, replica: Store, *, load_time: datetime | None = None
) -> None:
    """Replicate the shop tables from SOURCE to REPLICA, then rebuild the sales mart there.

    Writes daily control totals alongside the mart and shows the most recent ones.
    """
    sales.nightly_refresh(source, replica, load_time)
    replica.read(sales.CONTROL_TABLE).orderBy("order_date_sk", ascending=False).show(
        _PREVIEW_ROWS
    )


def database_refresh(
    source: Store,
    target: JdbcStore,
    *,
    quarantine: Store | None = None,
    load_time: datetime | None = None,
) -> None:
    """Refresh the TARGET database, which enforces foreign keys, and rebuild its sales mart.

    SOURCE rows that violate TARGET's constraints go to quarantined_* tables, in TARGET by default.
    """
    refresh_database(source, target, quarantine, load_time)


def import_csv(file: CsvFile, schema: str, target: Store, table: str) -> None:
    """Load FILE into TABLE in the TARGET store using SCHEMA (a DDL string or a known table name).

    With --date-patterns, each date column gets a companion column for values that failed to parse.
    """
    target.replace(table, file.read(schema=TABLE_SCHEMAS.get(schema, schema)))


def validated_load(source: Store, target: Store, quarantine: Store) -> None:
    """Load valid users, orders and order lines into TARGET and invalid rows into QUARANTINE."""
    load_validated(source, target, quarantine)


def update_order_totals(
    shop: UpdatableStore,
    *,
    orders_table: str = "shop_orders",
    lines_table: str = "order_details",
) -> None:
    """Set each order total in the SHOP store to the sum of its order lines."""
    orders.update_order_totals(shop, shop.read(lines_table), orders_table)


def load_catalog(offers: DataFrame, shop: UpdatableStore) -> None:
    """Load SHOP's category and product tables from the OFFERS table, skipping non-empty tables."""
    feed_df = apply_schema(offers, CATALOG_FEED)
    if not categories.load_categories(
        feed_df, shop, with_paths=isinstance(shop, ParquetStore)
    ):
        _log.info("The category table has rows and was left as it is.")
    if not products.load_products(feed_df, shop):
        _log.info("The product table has rows and was left as it is.")


def merge_catalog(offers: DataFrame, shop: UpdatableStore) -> None:
    """Insert new products from the OFFERS table into the SHOP store, matching on product name."""
    products.merge_products(apply_schema(offers, CATALOG_FEED), shop)


def add_clients(
    users: DataFrame,
    register: UpdatableStore,
    *,
    table: str = transactions.CLIENT_TABLE,
) -> None:
    """Insert users from the USERS table that are missing from the client table in REGISTER."""
    transactions.add_clients(users, register, table)


def customer_mart(source: Store, target: Store) -> None:
    """Rebuild the customer mart in the TARGET store from the shop tables in SOURCE."""
    customers.build_customer_mart(ShopCustomerSource(source), target)


def customer_mart_from_export(
    export: CsvStore, target: Store, *, names: Sequence[tuple[str, str]] = ()
) -> None:
    """Rebuild the customer mart in TARGET from the ten CSV files in the EXPORT store.

    The files are customers, locations, segments, customer_segments, contact_types,
    customer_contacts, products, purchases, product_feedback and service_feedback. To override
    file names, pass for example: --names customers=clients products=goods
    """
    customers.build_customer_mart(CsvCustomerSource(export, dict(names)), target)


def customer_reports(
    store: Store, *, groups: Sequence[str] = customer_reporting.MAIN_GROUPS
) -> None:
    """Build the spend, rating and category reports from the customer mart in STORE.

    The spend and share matrices have one column per product group in the data. The two pivots
    have one column per --groups value and one for all other groups.
    """
    customer_reporting.write_reports(store, groups=groups)


def device_reports(order_file: DataFrame, target: Store) -> None:
    """Write the customer, payment and revenue reports for ORDER_FILE to the TARGET store."""
    orders_df = parse_order_file(order_file, device_reporting.INPUT_COLUMNS)
    device_reporting.write_reports(orders_df, target)


def price_spread(
    order_file: DataFrame,
    *,
    day: date = spreads.SALES_DAY,
    addons: int = 1,
    target: Store | None = None,
) -> None:
    """Show or write price spreads for one day of ORDER_FILE, grouped by gender, age and both."""
    filtered_df = spreads.filter_orders_for_day(
        parse_order_file(order_file, spreads.INPUT_COLUMNS), day, addons
    )
    spreads_df = spreads.compute_price_spreads(filtered_df).orderBy(
        "grouped_by", "age", "gender"
    )
    _write_or_show(spreads_df, target, "price_spread")


def compare_reuse(
    order_file: DataFrame, *, day: date = spreads.SALES_DAY, runs: int = 3
) -> None:
    """Benchmark price spreads on ORDER_FILE uncached, cached, persisted and checkpointed."""
    orders_df = parse_order_file(order_file, spreads.INPUT_COLUMNS)
    print(*spreads.compare_reuse_modes(orders_df, runs, day), sep="\n")


def learn_model(
    table: DataFrame, model: str, *, roles: Sequence[tuple[str, str]] = ()
) -> None:
    """Fit the distributions and correlations of any TABLE and save them to the MODEL directory.

    ID columns are reported and excluded. To override the role that `describe` infers for a column,
    set it to id, category, number or date: --roles owner=id postcode=category
    """
    upscaling.fit_table_model(table, dict(roles)).save(table.sparkSession, model)


def draw_rows(
    model: str,
    target: Store,
    table: str,
    *,
    count: int = upscaling.SYNTHETIC_ROWS,
    seed: int = upscaling.DEFAULT_SEED,
) -> None:
    """Generate synthetic rows from a saved MODEL and write them to TABLE in the TARGET store."""
    fitted_model = copula.Copula.load(target.spark, model)
    target.replace(
        table,
        upscaling.generate_synthetic_rows(target.spark, fitted_model, count, seed),
    )


def check_synthetic(
    source: DataFrame, synthetic: DataFrame, *, target: Store | None = None
) -> None:
    """Show or write a per-column fidelity report comparing the SYNTHETIC and SOURCE tables."""
    report_df = fidelity_report(inference.drop_id_columns(source), synthetic).orderBy(
        "column_name"
    )
    _write_or_show(
        report_df, target, "synthetic_fidelity_report", shown=len(source.columns)
    )


def weather_report(readings: DataFrame, cities: DataFrame, folder: str) -> None:
    """Write each city's deviation from its district's mean temperature as CSV to FOLDER."""
    weather.write_report(
        weather.parse_readings(readings), weather.parse_city_list(cities), folder
    )


def export_readings(readings: DataFrame, cities: DataFrame, folder: str) -> None:
    """Write every daily temperature with its district as sorted CSV to FOLDER."""
    city_list = weather.parse_city_list(cities)
    weather.export_readings(weather.parse_readings(readings), city_list, folder)


def word_count(table: DataFrame, column: str, *, target: Store | None = None) -> None:
    """Show or write word counts for COLUMN of TABLE, most frequent first."""
    _write_or_show(count_title_words(table, column), target, "word_count")


def ledger_reports(
    operations: DataFrame, target: Store, *, allow_zero: bool = False
) -> None:
    """Replay the OPERATIONS table and write decisions, statements and monthly balances to TARGET.

    With --allow-zero, a withdrawal may reduce the balance to zero.
    """
    replay.write_reports(
        apply_schema(operations, ACCOUNT_OPERATIONS), target, allow_zero
    )


def audit(source: Store, target: Store) -> None:
    """Write SOURCE's rule violations, orphans, duplicate keys and mismatched totals to TARGET."""
    audits.write_audits(source, target)


def describe(table: DataFrame, *, exact: bool = False) -> None:
    """Show the inferred role of each column in TABLE, or its type and exact counts with --exact."""
    profile_df = (
        profile.compute_exact_profile(table) if exact else inference.detect_roles(table)
    )
    profile_df.orderBy("column_no").show(len(table.columns), truncate=False)


def query(
    name: QueryName, tables: ParquetStore, *, target: Store | None = None
) -> None:
    """Run the built-in query NAME against the TABLES store and show or write the result."""
    _write_or_show(discover_queries()[name](tables.spark, tables.root), target, name)


def list_queries() -> None:
    """List the built-in queries with their descriptions."""
    for name, query_func in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_func).splitlines()[0]}")


def _write_or_show(
    df: DataFrame, target: Store | None, table: str, shown: int = _PREVIEW_ROWS
) -> None:
    if target is None:
        df.show(shown)
    else:
        target.replace(table, df)


COMMANDS = (
    replicate,
    sales_mart,
    catch_up_sales_mart,
    nightly_refresh,
    database_refresh,
    import_csv,
    validated_load,
    update_order_totals,
    load_catalog,
    merge_catalog,
    add_clients,
    customer_mart,
    customer_mart_from_export,
    customer_reports,
    device_reports,
    price_spread,
    compare_reuse,
    learn_model,
    draw_rows,
    check_synthetic,
    weather_report,
    export_readings,
    word_count,
    ledger_reports,
    audit,
    describe,
    query,
    list_queries,
)
