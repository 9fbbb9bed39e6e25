from itertools import accumulate
from operator import add

from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_scan
from tests.helpers import table


def test_array_scan_matches_accumulate_for_any_length():
    df = table(
        "values array<int>", [(list(range(size)),) for size in (0, 1, 11, 12, 13, 500)]
    )
    for values, actual in df.select(
        "values", array_scan(F.col("values"), F.lit(7), add)
    ).collect():
        assert actual == list(accumulate(values, initial=7))
