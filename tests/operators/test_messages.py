from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators.messages import decode_json, encode_json
from tests.helpers import collect_tuples, get_physical_plan, table

SCHEMA = "id bigint, amount decimal(10,2), at timestamp_ntz, place string"
NULL_ROW = (None,) * 4


def decode_payloads(*payloads):
    return collect_tuples(
        decode_json(table("payload string", zip(payloads)), "payload", SCHEMA)
    )


def test_decode_tolerates_field_order_whitespace_escapes_and_extra_fields():
    payload = """ {"more": {"id": 9}, "place": "\\u042f", "amount": 5,
        "at": "2024-03-10T02:30:00.000001", "\\u0069d": 9007199254740993} """
    assert decode_payloads(payload) == [
        (2**53 + 1, 5, datetime(2024, 3, 10, 2, 30, 0, 1), "Я")
    ]


def test_type_mismatch_nulls_only_the_affected_field():
    assert decode_payloads(
        '{"id": "1", "amount": "2", "at": 3, "place": "x"}',
        '{"place": {"a": [1]}, "at": "2024-02-30T00:00:00", "amount": [], "id": 1}',
        '{"id": 1.5, "place": 7, "amount": 0.1}',
    ) == [
        (None, None, None, "x"),
        (1, None, None, None),
        (None, Decimal("0.1"), None, None),
    ]


def test_string_field_accepts_only_quoted_values():
    literals = ["7", "-1.5", "true", "[1]", "{}"]
    assert [
        row[3]
        for row in decode_payloads(*(f'{{"place": "{text}"}}' for text in literals))
    ] == literals
    assert decode_payloads(*(f'{{"place": {text}}}' for text in literals)) == [
        NULL_ROW
    ] * len(literals)


def test_decode_preserves_decimal_precision():
    digits = "1234567890123456789012.34"
    messages_df = table(
        "payload string", [(f'{{"sum": {digits}}}',), (f'{{"sum": "{digits}"}}',)]
    )
    decoded_df = decode_json(messages_df, "payload", "sum decimal(24,2)")
    assert collect_tuples(decoded_df) == [(Decimal(digits),), (None,)]


def test_decode_returns_nulls_unless_payload_is_single_valid_object():
    # Synthetic payloads, intentionally invalid.
    invalid_payloads = [
        None,
        "",
        "null",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '[{"id": 1}]',
    ]
    invalid_payloads += [
        "{'id': 1}",
        '{"id": 1},{"id": 2}',
        '{"id": 1}]',
        '{"id": 1, "amount": NaN}',
    ]
    assert decode_payloads(*invalid_payloads) == [NULL_ROW] * len(invalid_payloads)


def test_encode_omits_nulls_and_truncates_timestamps_to_milliseconds():
    df = table(SCHEMA, [(1, "5", "2024-03-10 02:30:00.999999", 'Я "\\'), NULL_ROW])
    assert collect_tuples(df.select(encode_json(*df.columns))) == [
        ('{"id":1,"amount":5.00,"at":"2024-03-10T02:30:00.999","place":"Я \\"\\\\"}',),
        ("{}",),
    ]


def test_binary_round_trip_preserves_rows():
    df = table(
        SCHEMA,
        [(-(2**63), "-99999999.99", "1969-12-31 23:59:59.001", "\n😀"), NULL_ROW],
    )
    messages_df = df.select(encode_json(*df.columns).cast("binary").alias("value"))
    assert collect_tuples(decode_json(messages_df, "value", SCHEMA)) == collect_tuples(
        df
    )


def test_payload_is_parsed_once_for_multiple_field_references(spark):
    messages_df = spark.range(3).select(F.col("id").cast("string").alias("payload"))
    filtered_df = decode_json(messages_df, "payload", SCHEMA).filter(
        "amount > 5 OR hour(at) = 1"
    )
    assert get_physical_plan(filtered_df.drop("place")).count("from_json(") == 1
    assert (
        get_physical_plan(filtered_df.filter("place = 'x'")).count(
            "from_json(ArrayType"
        )
        == 1
    )
