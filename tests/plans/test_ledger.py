from unittest import mock

from tallyhouse.operators.guarded_balance import SkewSplitConfig
from tallyhouse.plans.ledger.replay import (
    compute_updated_balances,
    monthly_balances,
    replay,
    statement,
)
from tallyhouse.schemas import ACCOUNT_OPERATIONS
from tallyhouse.scratch import checkpoint
from tallyhouse.streaming.balances import open_balances_table
from tests.helpers import (
    NO_COALESCE_CONFIG,
    to_multiset,
    collect_tuples,
    get_physical_plan,
    override_spark_conf,
    table,
)


def account(*operations):
    rows = [
        (operation_id, 1, "2024-03-10 02:30:00.9", *operation)
        for operation_id, operation in enumerate(operations)
    ]
    return table(ACCOUNT_OPERATIONS, rows[::-1])


def collect_decisions(replayed_df):
    return collect_tuples(
        replayed_df.orderBy("operation_id").select("accepted", "balance_after")
    )


def test_withdrawing_full_balance_requires_allow_zero():
    operations_df = account(("open", 10), ("withdraw", 10), ("withdraw", 9))
    assert collect_decisions(replay(operations_df)) == [
        (True, 10),
        (False, 10),
        (True, 1),
    ]
    assert collect_decisions(replay(operations_df, allow_zero=True)) == [
        (True, 10),
        (True, 0),
        (False, 0),
    ]


def test_invalid_operations_are_rejected_without_changing_balance():
    invalid_operations = [
        ("open", None),
        ("open", 5),
        ("deposit", 0),
        ("withdraw", -5),
        ("Deposit", 5),
        (None, 5),
    ]
    assert collect_decisions(replay(account(*invalid_operations))) == [
        (False, 0)
    ] * len(invalid_operations)


def test_statement_lists_deposits_before_withdrawals():
    operations = [
        ("open", -5),
        ("deposit", 20),
        ("withdraw", 99),
        ("withdraw", 4),
        ("deposit", 1),
    ]
    statement_df = statement(replay(account(*operations))).drop(
        "account_id", "operation_id"
    )
    assert sorted(collect_tuples(statement_df)) == [
        (1, "deposit", "2024-03-10 02:30:00", 20, 15),
        (2, "deposit", "2024-03-10 02:30:00", 1, 12),
        (3, "withdraw", "2024-03-10 02:30:00", 4, 11),
    ]


def test_splitting_skewed_accounts_does_not_change_reports(spark, awkward_dir):
    operations_df = spark.read.parquet(f"{awkward_dir}/account_operations.parquet")
    with override_spark_conf(NO_COALESCE_CONFIG):
        baseline_df = replay(operations_df)
        split_df = replay(operations_df, division=SkewSplitConfig(7, 3, 10))
        for build_report in (statement, monthly_balances):
            assert to_multiset(build_report(split_df)) == to_multiset(
                build_report(baseline_df)
            )


def test_small_batch_shuffles_only_balances_of_affected_accounts(spark, store):
    balances, plans = open_balances_table(store), []
    balances.upsert(
        0, lambda _: table(balances.schema, [(n, 10, 1, 0) for n in range(100)])
    )
    # Like a batch from a message broker, this DataFrame has no size statistics for the planner.
    batch_df = spark.createDataFrame(account(("withdraw", 4)).rdd, ACCOUNT_OPERATIONS)

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    with mock.patch(
        "tallyhouse.plans.ledger.replay.checkpoint", capture_plan_and_checkpoint
    ):
        assert collect_tuples(compute_updated_balances(balances.read(), batch_df)) == [
            (1, 6, 2, 0)
        ]
    [plan] = plans
    assert plan.index("Exchange hashpartitioning(account_id") < plan.index("LeftSemi")
