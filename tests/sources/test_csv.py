from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tallyhouse.sources.csv import (
    CsvStore,
    read_csv,
    apply_schema,
    with_record_numbers,
    write_csv,
)
from tests.helpers import to_multiset, collect_tuples, override_spark_conf, table


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, separator):
    alphabet = ["a", ",", ";", '"', "\\", "\t", "\n", "\r", " ", "#", "\0", "﻿", "😀"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [
        (text, index, text)
        for index, text in enumerate([*texts, "long " * 100_000, None])
    ]
    schema = "first string, no int, last string"

    write_csv(table(schema, rows).repartition(3), str(tmp_path), separator)
    assert to_multiset(
        read_csv(spark, str(tmp_path), separator, schema)
    ) == to_multiset(rows)


def test_write_preserves_typed_values_and_overwrites_previous_output(spark, tmp_path):
    schema = "at timestamp_ntz, day date, price decimal(10,2), ids array<bigint>, text string"
    df = table(
        schema, [("2024-03-10 02:30:00.000001", "1965-01-02", "-0.10", [1, None], "")]
    )
    write_csv(spark.range(5), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert collect_tuples(read_csv(spark, str(tmp_path), schema=schema)) == [
        (*collect_tuples(df)[0][:4], None)
    ]


def test_apply_schema_matches_normalized_headers_or_falls_back_to_position():
    schema = "customer_id int, addon_total int"
    raw_df = table(
        "`Add-on Total` string, Other string, `Customer ID` string", [("1", "2", "3")]
    )
    assert collect_tuples(apply_schema(raw_df, schema)) == [(3, 1)]
    assert collect_tuples(
        apply_schema(table("id string, extras string", [("3", "1")]), schema)
    ) == [(3, 1)]
    with pytest.raises(ValueError, match="do not fit"):
        apply_schema(table("addon_total string, id string", []), schema)


def test_records_are_numbered_in_file_order_when_files_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(["n", *map(str, range(1, 11))]))
    (tmp_path / "b.csv").write_text("\n".join(["n", *map(str, range(11, 3001))]))
    with override_spark_conf({"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_df = read_csv(spark, str(tmp_path), multi_line=False)
        assert raw_df.rdd.getNumPartitions() > 2
        assert to_multiset(with_record_numbers(raw_df, "no")) == to_multiset(
            [(str(n), n) for n in range(1, 3001)]
        )


def test_register_views_creates_typed_view_for_each_csv(spark, tmp_path):
    (tmp_path / "price list.csv").write_text(
        'day;Price %;note\n2024-01-02;1.5;"a\nb"\n'
    )
    (tmp_path / "notes.txt").write_text("not a table")
    csv_store = CsvStore(spark, str(tmp_path), ";")
    csv_store.replace("numbers", spark.range(9, numPartitions=3))

    assert list(csv_store.register_views()) == ["numbers", "price list"]
    assert collect_tuples(spark.sql("SELECT sum(id) FROM numbers")) == [(36,)]
    assert collect_tuples(spark.table("`price list`")) == [
        (date(2024, 1, 2), Decimal("1.5"), "a\nb")
    ]


def test_write_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "readings.csv").write_text("city")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "readings.csv").exists()


def test_read_applies_date_patterns_and_reports_unparseable_values(spark, tmp_path):
    invalid_dates = [
        "3.9.2024",
        "31.04.2024",
        " 03.09.2024",
        "03.09.24",
        "03x09x2024",
        "03.09.0000",
    ]
    lines = [
        f"{day},{n}"
        for n, day in enumerate(["03.09.2024", "9/3/2024", "", *invalid_dates])
    ]
    (tmp_path / "days.csv").write_text("\n".join(["day,n", *lines]))
    read_options = {
        "schema": "n int, day date",
        "date_patterns": ["dd.MM.yyyy", "M/d/yyyy"],
    }
    parsed_df = (
        read_csv(spark, str(tmp_path), **read_options)
        .orderBy("n")
        .select("day", "unread_day")
    )
    valid_rows = [(date(2024, 9, 3), None)] * 2
    assert collect_tuples(parsed_df) == [
        *valid_rows,
        (None, None),
        *((None, text) for text in invalid_dates),
    ]
    with pytest.raises(ValueError, match="dd.MM.yy"):
        read_csv(spark, str(tmp_path), schema="day date", date_patterns=["dd.MM.yy"])


def test_column_matching_date_pattern_is_inferred_as_date(spark, tmp_path):
    (tmp_path / "films.csv").write_text(
        "title,released\n01.02.2003,31.12.1999\nUp,29.02.2000\n"
    )
    films_df = CsvStore(spark, str(tmp_path), date_patterns=["dd.MM.yyyy"]).read(
        "films"
    )
    assert to_multiset(films_df) == to_multiset(
        [("01.02.2003", date(1999, 12, 31)), ("Up", date(2000, 2, 29))]
    )
