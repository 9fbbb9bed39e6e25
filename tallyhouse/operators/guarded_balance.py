"""A running balance per account that rejects withdrawals with insufficient funds.

This is not a running sum: whether a withdrawal applies depends on which earlier ones were rejected.
Rows are therefore collected into chunks of bounded size, each folded with Spark's `aggregate`.

A regular account is a single chunk. The rows of skewed accounts are numbered in order and split
into chunks, and the amounts of consecutive chunks form a segment. `AccountReplayState` resolves
each segment's opening balance, a fold over the segment gives each chunk's opening balance, and all
chunks are then replayed in parallel.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_scan
from tallyhouse.functions.columns import make_struct
from tallyhouse.operators.ordered import BLOCK, add_row_numbers, lookup_by_block
from tallyhouse.operators.relay import (
    OpeningBalances,
    AccountReplayState,
    SegmentResult,
)
from tallyhouse.scratch import snapshot, stored

_log = logging.getLogger(__name__)

_UNLIMITED = 2**63 - 1
_ROUND_AMOUNTS = (1, 5, 10, 50, 100, 500, 1_000, 2_000, 5_000, 10_000)


@dataclass(frozen=True)
class SkewSplitConfig:
    """Accounts over `busy_above` rows are split into segments of `leg_pieces * piece_rows` rows."""

    busy_above: int = 20_000
    piece_rows: int = 512
    leg_pieces: int = 4_096


def guarded_balance(
    df: DataFrame,
    account_col: str,
    order_by: Sequence[str],
    opening: Column,
    change: Column,
    floor: int,
    division: SkewSplitConfig = SkewSplitConfig(),
) -> DataFrame:
    """Apply each account's changes in order, rejecting withdrawals that would go below `floor`.

    Accounts and amounts must be non-null integers, and `order_by` must be a total order within an
    account. An account starts from the `opening` of its first row. Adds the columns `is_first`,
    `applied`, `balance` and `BLOCK` (the segment ID for skewed accounts, otherwise null).
    """
    changes_df = df.withColumns(
        {"_opening": opening.cast("bigint"), "_change": change.cast("bigint")}
    )
    fields = [*order_by, *(name for name in changes_df.columns if name not in order_by)]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*fields))).alias("_rows")
    skewed_keys_df = (
        df.groupBy(account_col).count().filter(F.col("count") > division.busy_above)
    )

    def replay_unsplit(regular_df: DataFrame) -> DataFrame:
        null_cols = {
            BLOCK: F.lit(None).cast("int"),
            "_carried": F.lit(None).cast("bigint"),
        }
        chunks_df = (
            regular_df.repartition(account_col).groupBy(account_col).agg(sorted_rows)
        )
        return _replay_chunks(chunks_df.withColumns(null_cols), df.columns, floor)

    if skewed_keys_df.isEmpty():
        return replay_unsplit(changes_df)
    # Materialize the skewed keys so Spark knows their size and can decide whether to broadcast them.
    skewed_keys_df = stored(skewed_keys_df.select(account_col), "busy-accounts")
    numbered_df = add_row_numbers(
        changes_df.join(skewed_keys_df, account_col, "left_semi"),
        [account_col, *order_by],
        "_no",
        0,
    )
    assigned_df = numbered_df.withColumn(
        "_piece", F.expr(f"_no div {division.piece_rows}")
    )
    assigned_df = assigned_df.withColumn(
        BLOCK, F.expr(f"int(_piece div {division.leg_pieces})")
    )
    chunks_df = stored(
        assigned_df.groupBy(account_col, BLOCK, "_piece").agg(sorted_rows), "pieces"
    )
    skewed_chunks_df = chunks_df.join(
        _compute_chunk_openings(chunks_df, account_col, floor), [account_col, "_piece"]
    )
    regular_balances_df = replay_unsplit(
        changes_df.join(skewed_keys_df, account_col, "left_anti")
    )
    return regular_balances_df.union(
        _replay_chunks(skewed_chunks_df, df.columns, floor)
    )


def _apply_change(balance: Column, change: Column, floor: int) -> Column:
    return F.when(
        (change > 0) | (balance + change >= floor), balance + change
    ).otherwise(balance)


def _replay_chunks(
    chunks_df: DataFrame, columns: Sequence[str], floor: int
) -> DataFrame:
    """Replay each chunk's `_rows` from its `_carried` balance, or its first `_opening` if null."""
    rows = F.col("_rows")
    carried = F.col("_carried")
    balances = F.col("_trail")
    opening = F.coalesce(carried, rows[0]["_opening"])

    def build_result(row: Column, index: Column) -> Column:
        is_first = (index == 0) & carried.isNull()
        new_balance = balances[index + 1]
        return make_struct(
            row=row,
            is_first=is_first,
            applied=new_balance != balances[index],
            balance=new_balance,
        )

    return (
        chunks_df.withColumn(
            "_trail",
            array_scan(rows["_change"], opening, partial(_apply_change, floor=floor)),
        )
        .select(BLOCK, F.inline(F.transform(rows, build_result)))
        .select(
            *(F.col("row")[n].alias(n) for n in columns),
            "is_first",
            "applied",
            "balance",
            BLOCK,
        )
    )


def _compute_chunk_openings(
    chunks_df: DataFrame, account_col: str, floor: int
) -> DataFrame:
    """Compute the opening balance (`_carried`) of each chunk; null for an account's first chunk."""
    rows, chunks = F.col("_rows"), F.col("parts")
    amounts = make_struct(
        piece=F.col("_piece"), opening=rows["_opening"][0], changes=rows["_change"]
    )
    segments_df = chunks_df.groupBy(account_col, BLOCK).agg(
        F.sort_array(F.collect_list(amounts)).alias("parts")
    )
    bounds_df = chunks_df.groupBy(BLOCK).agg(
        F.min(account_col).alias("first"), F.max(account_col).alias("last")
    )
    boundary_accounts = {
        segment[BLOCK]: segment.last
        for segment, next_segment in pairwise(sorted(bounds_df.collect()))
        if segment.last == next_segment.first
    }
    closings = _compute_closing_balances(
        segments_df.filter(F.col(account_col) == lookup_by_block(boundary_accounts)),
        boundary_accounts,
        floor,
    )
    prev_account = lookup_by_block(
        {segment + 1: account for segment, account in boundary_accounts.items()}
    )
    prev_closing = lookup_by_block(
        {segment + 1: closing for segment, closing in closings.items()}
    )
    segment_opening = F.when(F.col(account_col) == prev_account, prev_closing)

    def apply_chunk(balance: Column, chunk: Column) -> Column:
        return F.aggregate(
            chunk["changes"],
            balance,
            lambda acc, change: _apply_change(acc, change, floor),
        )

    balances = array_scan(
        chunks, F.coalesce(segment_opening, chunks[0]["opening"]), apply_chunk
    )
    carried = F.array_prepend(F.slice(balances, 2, F.size(chunks) - 1), segment_opening)
    openings_df = segments_df.select(
        account_col, F.inline(F.arrays_zip(chunks["piece"], carried))
    )
    return openings_df.toDF(account_col, "_piece", "_carried")


def _compute_closing_balances(
    segments_df: DataFrame, account_by_segment: Mapping[int, int], floor: int
) -> dict[int, int]:
    """Compute each segment's exact closing balance, collecting only a few numbers per segment."""
    segments_by_account: dict[int, list[int]] = {}
    for segment, account in account_by_segment.items():
        segments_by_account.setdefault(account, []).append(segment)
    if not segments_by_account:
        return {}
    states = [AccountReplayState(segments) for segments in segments_by_account.values()]
    results = {}
    amounts_df = segments_df.select(
        BLOCK,
        F.col("parts")[0]["opening"].alias("own"),
        F.flatten("parts.changes").alias("changes"),
    )
    # Partition the snapshot by segment so each pass reads only the segments it replays.
    with snapshot(amounts_df, BLOCK) as snapshot_df:
        while pending_openings := _advance_all(states, results):
            _log.debug("Trying %d legs.", len(pending_openings))
            results |= run_trials(snapshot_df, pending_openings, floor)
    return {
        segment: closing
        for segments, state in zip(segments_by_account.values(), states)
        for segment, closing in zip(segments, state.closings, strict=True)
    }


def _advance_all(
    states: Iterable[AccountReplayState], results: Mapping[int, SegmentResult]
) -> OpeningBalances:
    return {
        segment: opening
        for state in states
        for segment, opening in state.advance(results).items()
    }


def run_trials(
    segments_df: DataFrame, openings: OpeningBalances, floor: int
) -> dict[int, SegmentResult]:
    """Replay each segment in `openings` from the given balance, falling back to its `own` column."""

    def update_state(state: Column, change: Column) -> Column:
        balance = state["closing"]
        margin = F.when(change < 0, balance + change - floor)
        return make_struct(
            closing=_apply_change(balance, change, floor),
            may_fall=F.least(state["may_fall"], F.when(margin >= 0, margin)),
            may_rise=F.least(state["may_rise"], F.when(margin < 0, -1 - margin)),
            trough=F.least(state["trough"], balance),
            peak=F.greatest(state["peak"], balance),
        )

    def divides_all_withdrawals(step: Column) -> Column:
        return F.forall("changes", lambda change: (change >= 0) | (change % step == 0))

    opening = F.coalesce(lookup_by_block(openings), "own")
    unlimited = F.lit(_UNLIMITED)
    initial_state = make_struct(
        closing=opening,
        may_fall=unlimited,
        may_rise=unlimited,
        trough=opening,
        peak=opening,
    )
    step = F.array_max(F.filter(F.lit(list(_ROUND_AMOUNTS)), divides_all_withdrawals))
    selected_df = segments_df.filter(
        lookup_by_block(dict.fromkeys(openings, 1)).isNotNull()
    )
    results = selected_df.select(
        BLOCK, opening, F.aggregate("changes", initial_state, update_state), step
    ).collect()
    return {
        segment: SegmentResult(assumed_opening, *state, step)
        for segment, assumed_opening, state, step in results
    }
