import pytest

from tallyhouse.operators.fidelity import fidelity_report
from tests.helpers import NO_COALESCE_CONFIG, collect_tuples, override_spark_conf, table

SCHEMA = "word string, amount int, day date"


def test_reports_fidelity_metrics_for_string_numeric_and_all_null_columns():
    real_rows = [
        ("a", 1, "2024-01-01", 0),
        ("a", 2, None, 0),
        ("", 3, None, 0),
        (None, 9, None, 0),
    ]
    synthetic_rows = [("a", 2, None), ("b", 4, None), ("b", None, None)]
    with override_spark_conf(NO_COALESCE_CONFIG):
        report = fidelity_report(
            table(f"{SCHEMA}, unshared int", real_rows), table(SCHEMA, synthetic_rows)
        )
        actual = {name: metrics for name, *metrics in collect_tuples(report)}
    assert actual == {
        "word": pytest.approx([1 / 4, 0, 2 / 3, 1]),
        "amount": pytest.approx([0, 1 / 3, 1 / 4, 2]),
        "day": [3 / 4, 1, None, None],
    }


def test_rejects_tables_without_common_columns(spark):
    with pytest.raises(ValueError, match="in common"):
        fidelity_report(spark.range(1), table(SCHEMA, []))
