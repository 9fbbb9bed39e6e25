import csv
from decimal import Decimal

from tallyhouse.plans.weather import files, temperatures
from tests.helpers import MANY_PARTITIONS, bag, settings, table

READINGS = "city string, temp_high decimal(4,1), temp_low decimal(4,1)"
CITY_LIST = "city string, district string, position int"


def test_cities_weigh_the_same_and_halves_round_to_even():
    readings = [("Cold", "-8.0", "-9.8")] + [("Mild", "0.7", "0.0")] * 9
    readings += [("Mild", "30.0", None), ("Unlisted", "1.0", "1.0")]
    cities = [
        ("Cold", "North", 3),
        ("Mild", "South", 5),
        ("Mild", "North", 4),
        ("Mild", None, 1),
    ]

    means = temperatures.city_means(table(READINGS, readings), table(CITY_LIST, cities))

    assert bag(temperatures.deviations(means)) == bag(
        [
            ("Cold", Decimal("-8.9"), "North", Decimal("-4.7"), Decimal("-4.2")),
            ("Mild", Decimal("0.4"), "North", Decimal("4.6"), Decimal("-4.2")),
        ]
    )


def test_the_export_is_sorted_across_files_and_divides_a_city_of_equal_readings(
    tmp_path,
):
    readings = [("Busy", "1.0", "1.0")] * 900 + [
        (f"Town, {n % 9}", n, 0) for n in range(99)
    ]
    cities = [("Busy", "Б  1", 0)] + [
        (f"Town, {n}", f"Б  {n % 3}", n) for n in range(9)
    ]
    with settings(MANY_PARTITIONS):
        spread_out = table(READINGS, readings).repartition(8)
        files.export_readings(spread_out, table(CITY_LIST, cities), str(tmp_path))

    parts = [
        [
            (row["district"], row["city"])
            for row in csv.DictReader(path.open(encoding="utf-8"))
        ]
        for path in sorted(tmp_path.glob("*.csv"))
    ]
    written = [place for part in parts for place in part]
    assert len(written) == len(readings) and written == sorted(written)
    assert sum(("Б  1", "Busy") in part for part in parts) >= 4
