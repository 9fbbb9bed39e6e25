from datetime import date

from pyspark.sql import functions as F

from tallyhouse.sources.upserts import KeyedTable, RunningTotals
from tests.helpers import to_multiset, collect_tuples, table

TOTALS_SCHEMA = "owner int, day date, amount bigint"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def add(totals, rows):
    totals.add(table(f"{TOTALS_SCHEMA}, no bigint", rows), "no")


def test_overlapping_batches_are_deduplicated_and_update_only_affected_periods(store):
    totals = RunningTotals(store, "totals", TOTALS_SCHEMA, ["owner"], period="day")
    rows = [
        (1, JANUARY, 1, 1),
        (None, None, 2, 63),
        (1, FEBRUARY, 4, 3),
        (None, None, 8, -1),
    ]

    def list_january_files():
        return [path for path in totals.read().inputFiles() if str(JANUARY) in path]

    add(totals, rows[:2])
    files_before = list_january_files()
    for batch in (rows[1:], rows, []):
        add(totals, batch)

    assert to_multiset(totals.read()) == to_multiset(
        [rows[0][:3], rows[2][:3], (None, None, 10)]
    )
    assert list_january_files() == files_before != []


def test_null_period_totals_still_deduplicate_after_compaction(store):
    totals = RunningTotals(
        store, "totals", TOTALS_SCHEMA, ["owner"], period="day", compact_every=2
    )
    for entry_id in (2, 1, 2):
        add(totals, [(1, None, 5, entry_id)])
    assert collect_tuples(totals.read()) == [(1, None, 10)]
    assert store.read("totals").filter("amount IS NOT NULL").count() == 1


def test_keyed_table_upsert_is_idempotent_and_compacts_old_versions(store):
    counter = KeyedTable(
        store, "counter", "name string, n bigint", ["name"], compact_every=3
    )
    counter.upsert(0, lambda _: table(counter.schema, [("moving", 0), ("still", None)]))
    for batch_id in (1, 2, 2, 3, 3):
        counter.upsert(
            batch_id,
            lambda previous_df: previous_df.dropna().withColumn("n", F.col("n") + 1),
        )

    assert sorted(collect_tuples(counter.read())) == [("moving", 3), ("still", None)]
    assert store.read("counter").count() == 3
