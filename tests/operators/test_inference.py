from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.inference import (
    detect_roles,
    infer_kinds,
    cast_to_inferred_types,
    drop_id_columns,
)
from tallyhouse.operators.reshape import conform_to_schema, apply_defaults
from tallyhouse.plans.devices.orders import CATEGORY_COLUMNS, ID_COLUMNS, NUMBER_COLUMNS
from tallyhouse.sources.parquet import ParquetStore
from tests.helpers import collect_tuples, table


def make_string_df(**columns):
    return table(
        ", ".join(f"{name} string" for name in columns), zip(*columns.values())
    )


def test_single_nonconforming_value_changes_inferred_kind():
    string_df = make_string_df(
        whole=["1", "-20", None],
        mixed=["1", "2.50", ".5"],
        spoilt=["1", "2", "3 "],
        days=["2024-02-29", None, "1999-12-31"],
        impossible=["2024-02-29", "2023-02-29", None],
        unpadded=["2024-02-29", "2024-2-1", None],
        timed=["2024-02-29 10:00", None, None],
        blank=[None, None, None],
    )
    kinds_df = (
        infer_kinds(string_df)
        .orderBy("column_no")
        .select("inferred_kind", "value_count")
    )
    assert collect_tuples(kinds_df) == [
        *[("integer", 2), ("fraction", 3), ("text", 3), ("date", 2)],
        *[("text", 2), ("text", 2), ("text", 1), ("text", 0)],
    ]


def test_cast_to_inferred_types_is_lossless():
    string_df = make_string_df(
        a=["-1"], b=["9" * 25], c=["0.125"], d=["2024-01-31"], e=["9" * 40]
    )
    assert collect_tuples(cast_to_inferred_types(string_df)) == [
        (-1, Decimal("9" * 25), Decimal("0.125"), date(2024, 1, 31), "9" * 40)
    ]


@pytest.mark.parametrize("size", ["small", "medium"])
@pytest.mark.parametrize("as_text", [False, True])
def test_detects_column_roles_in_device_sales(spark, request, size, as_text):
    orders_df = ParquetStore(spark, request.getfixturevalue(f"{size}_dir")).read(
        "device_sales"
    )
    if as_text:
        orders_df = orders_df.select(
            *(F.col(name).cast("string") for name in orders_df.columns)
        )
    assert dict(
        collect_tuples(detect_roles(orders_df).select("column_name", "role"))
    ) == {
        **dict.fromkeys(ID_COLUMNS, "id"),
        **dict.fromkeys(NUMBER_COLUMNS, "number"),
        **dict.fromkeys([*CATEGORY_COLUMNS, "addons"], "category"),
        "purchase_date": "date",
    }


def test_repeated_or_sparse_integers_are_numbers_unless_named_as_ids(spark):
    expected_by_expr = {
        "id AS serial": ("id", False),
        "id % 1000 AS owner": ("number", True),
        "id * 9973 AS paid": ("number", True),
        "id % 500 * 9973 AS owner_id": ("id", False),
        "id % 5 AS line_no": ("number", True),
        "id % 200 AS height": ("number", False),
    }
    roles_df = detect_roles(spark.range(5000).selectExpr(*expected_by_expr)).orderBy(
        "column_no"
    )
    assert collect_tuples(roles_df.select("role", "doubtful")) == list(
        expected_by_expr.values()
    )


@pytest.mark.parametrize("size", ["small", "medium", "large"])
def test_amounts_are_not_detected_as_ids_at_any_dataset_size(spark, request, size):
    shop = ParquetStore(spark, request.getfixturevalue(f"{size}_dir"))
    orders_df = shop.read("device_sales").selectExpr(
        "row_no", "customer_id", "int(unit_price)"
    )
    stock_dfs = [
        shop.read(name).select("stock_quantity")
        for name in ("shop_products", "catalog_feed")
    ]
    roles = [
        row.role
        for df in (orders_df, *stock_dfs)
        for row in detect_roles(df).sort("column_no").collect()
    ]
    assert roles == ["id", "id", "number", "number", "number"]


def test_detects_id_column_in_small_sample(shop):
    sample_df = shop.read("device_sales").orderBy("row_no").limit(120)
    assert detect_roles(sample_df.select("customer_id")).first().role == "id"


def test_drop_id_columns_applies_role_overrides_and_logs_dropped_columns(spark, caplog):
    df = spark.range(100).selectExpr(
        "id AS serial", "id % 7 AS owner", "id % 3 AS zone"
    )
    result_df = drop_id_columns(
        df, {"serial": "number", "owner": "id", "zone": "category"}
    )
    assert result_df.dtypes == [("serial", "bigint"), ("zone", "string")]
    assert ["owner" in message for message in caplog.messages] == [True]
    with pytest.raises(ValueError, match="override"):
        drop_id_columns(df, {"owner": "key"})


def test_drop_id_columns_casts_remaining_columns_by_role():
    string_df = make_string_df(
        code=[f"k{n}" for n in range(100)],
        size=[str(n % 5) for n in range(99)] + ["unknown"],
        price=[f"{n}.5" for n in range(100)],
        seen=["2024-01-02 10:00:00"] * 100,
        colour=["red", "blue"] * 50,
    )
    assert collect_tuples(drop_id_columns(string_df))[-2:] == [
        (3, 98.5, date(2024, 1, 2), "red"),
        (None, 99.5, date(2024, 1, 2), "blue"),
    ]


def test_conform_to_schema_sets_invalid_values_to_null():
    raw_df = table(
        "ignored int, id string, day string, price double, tags string",
        [
            (0, "7.0", "2024-9-3", 1.5, "[1]"),
            (0, "7.5", "2024-02-30", float("nan"), "?"),
        ],
    )
    typed_df = conform_to_schema(
        raw_df, "day date, id int, price decimal(4,2), tags array<int>"
    )
    assert collect_tuples(typed_df) == [
        (date(2024, 9, 3), 7, Decimal("1.5"), [1]),
        (None,) * 4,
    ]


def test_defaults_fill_nulls_and_missing_columns_only():
    filled_df = apply_defaults(
        make_string_df(status=["", None]), {"status": "Pending", "stock": 0}
    )
    assert collect_tuples(filled_df) == [("", 0), ("Pending", 0)]
