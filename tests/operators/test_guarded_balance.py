import random
from itertools import pairwise
from math import gcd

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.guarded_balance import (
    SkewSplitConfig,
    guarded_balance,
    run_trials,
)
from tallyhouse.operators.ordered import BLOCK
from tallyhouse.operators.relay import AccountReplayState, SegmentResult
from tests.helpers import (
    NO_COALESCE_CONFIG,
    connect_duckdb,
    inject_task_failure,
    override_spark_conf,
    table,
)

AMOUNT_GENERATORS = {
    "well funded": lambda rng: rng.randint(-900, 1500),
    "strained": lambda rng: rng.randint(-150, 90),
    "erratic": lambda rng: rng.randint(-(10**9), 10**8),
    "round sums": lambda rng: rng.choice([-500, -1000, 500, 7]),
}


def run_guarded_balance(transactions_df, opening, floor, leg_pieces=10):
    args = (F.lit(opening), F.col("change"), floor, SkewSplitConfig(12, 7, leg_pieces))
    return guarded_balance(transactions_df, "account", ["step"], *args)


def reference_balances(changes, balance, floor):
    for change in changes:
        if change > 0 or balance + change >= floor:
            balance += change
        yield balance


def reference_segment_result(changes, opening, floor):
    balances = [opening, *reference_balances(changes, opening, floor)]
    margins = [
        prev_balance + change - floor
        for prev_balance, change in zip(balances, changes)
        if change < 0
    ]
    return SegmentResult(
        opening,
        closing=balances[-1],
        may_fall=min((margin for margin in margins if margin >= 0), default=2**63 - 1),
        may_rise=min(
            (-1 - margin for margin in margins if margin < 0), default=2**63 - 1
        ),
        trough=min(balances[:-1]),
        peak=max(balances[:-1]),
        step=gcd(*(change for change in changes if change < 0)),
    )


def replay_segments_locally(segments, opening, floor):
    """Replay segments without Spark; return closing balances and the segment count per pass."""
    state = AccountReplayState(range(len(segments)))
    results = {}
    segments_per_pass = []
    while pending := state.advance(results):
        segments_per_pass.append(len(pending))
        for segment_id, estimated_opening in pending.items():
            results[segment_id] = reference_segment_result(
                segments[segment_id],
                opening if estimated_opening is None else estimated_opening,
                floor,
            )
    return state.closings, segments_per_pass


def test_spark_segment_results_match_reference_implementation():
    rng = random.Random(1)
    changes = [
        [AMOUNT_GENERATORS[scenario](rng) for _ in range(300)]
        for scenario in AMOUNT_GENERATORS
    ]
    segments = [(segment_id, 40, amounts) for segment_id, amounts in enumerate(changes)]
    segments = table(f"{BLOCK} int, own bigint, changes array<bigint>", segments)
    assert run_trials(segments, {0: None, 1: 7, 3: -2}, floor=1) == {
        segment_id: reference_segment_result(changes[segment_id], opening, 1)
        for segment_id, opening in [(0, 40), (1, 7), (3, -2)]
    }


@pytest.mark.parametrize(
    ("habit", "leg_pieces"),
    [("well funded", 20), ("strained", 50), ("erratic", 60), ("round sums", 40)],
)
def test_balances_are_exact_for_account_split_across_tasks(habit, leg_pieces):
    rng = random.Random(habit)
    accounts = [rng.choice([50, 50, 51, rng.randrange(100)]) for _ in range(4000)]
    rows = [
        (account, step, AMOUNT_GENERATORS[habit](rng))
        for step, account in enumerate(accounts)
    ]
    transactions_df = table("account int, step int, change bigint", rows)

    with override_spark_conf(NO_COALESCE_CONFIG):
        balances_df = run_guarded_balance(
            transactions_df, opening=-20, floor=1, leg_pieces=leg_pieces
        )
        actual = sorted(balances_df.collect(), key=lambda row: row.step)

    assert [row[:3] for row in actual] == rows
    assert len({row[BLOCK] for row in actual if row.account == 50}) >= 4
    for account in set(accounts):
        account_rows = [row for row in actual if row.account == account]
        expected = list(
            reference_balances([row.change for row in account_rows], -20, floor=1)
        )
        assert [row.balance for row in account_rows] == expected
        assert [row.applied for row in account_rows] == [
            a != b for a, b in pairwise([-20, *expected])
        ]
        assert [row.is_first for row in account_rows] == [True] + [False] * (
            len(account_rows) - 1
        )


def test_task_failures_do_not_change_balances():
    changes = random.Random(2).choices(range(-9, 9), k=500)
    transactions_df = inject_task_failure(
        table("step int, change int", enumerate(changes)), "step"
    )
    with override_spark_conf(NO_COALESCE_CONFIG):
        balances_df = run_guarded_balance(
            transactions_df.withColumn("account", F.lit(1)), opening=0, floor=0
        )
        actual = [row.balance for row in balances_df.orderBy("step").collect()]
    assert actual == list(reference_balances(changes, 0, floor=0))


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-30, 30), min_size=1, max_size=8), min_size=1, max_size=12
    ),
    st.integers(-20, 40),
    st.sampled_from([0, 1]),
)
def test_segment_replay_produces_exact_closing_balances(segments, opening, floor):
    expected = [opening]
    for segment in segments:
        expected.append(list(reference_balances(segment, expected[-1], floor))[-1])
    assert replay_segments_locally(segments, opening, floor)[0] == expected[1:]


def test_well_funded_account_with_long_history_converges_in_few_passes():
    rng = random.Random(3)
    segments = [
        [AMOUNT_GENERATORS["well funded"](rng) for _ in range(200)] for _ in range(500)
    ]
    assert len(replay_segments_locally(segments, 0, floor=1)[1]) <= 3


def test_pending_segments_shrink_geometrically_for_underfunded_account():
    rng = random.Random(5)
    segments = [
        [AMOUNT_GENERATORS["strained"](rng) for _ in range(3000)] for _ in range(200)
    ]
    _, segments_per_pass = replay_segments_locally(segments, 0, floor=1)
    large_pass_sizes = [count for count in segments_per_pass[1:] if count > 2]
    assert large_pass_sizes and all(
        current < previous / 2 for previous, current in pairwise(large_pass_sizes)
    )


@pytest.mark.parametrize("habit", AMOUNT_GENERATORS)
def test_replay_cost_stays_linear_when_opening_estimates_are_wrong(habit):
    rng = random.Random(4)
    segments = [[AMOUNT_GENERATORS[habit](rng) for _ in range(50)] for _ in range(200)]
    assert sum(replay_segments_locally(segments, 0, floor=1)[1]) <= 5 * len(segments)


@pytest.mark.parametrize("legs", [10, 60])
def test_periodic_history_needs_about_two_replays_per_segment(large_dir, legs):
    amounts = connect_duckdb(large_dir).sql("""
        SELECT (greatest(amount, 0) * if(kind = 'deposit', 100, -100))::BIGINT
        FROM account_operations
        WHERE kind IN ('deposit', 'withdraw')
            AND account_id = (SELECT mode(account_id) FROM account_operations)
        ORDER BY op_time, operation_id
    """)
    history = [amount for (amount,) in amounts.fetchall()] * 2
    closing_balances, segments_per_pass = replay_segments_locally(
        [history] * legs, 0, floor=1
    )
    assert (
        closing_balances[-1] == list(reference_balances(history * legs, 0, floor=1))[-1]
    )
    assert sum(segments_per_pass) <= 2.2 * legs
