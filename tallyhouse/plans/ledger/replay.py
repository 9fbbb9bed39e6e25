"""Account transaction rules and the statements and balances derived from them.

An account starts at 0 and its operations are applied in `op_time`, `operation_id` order. A
`deposit` requires a positive amount. A `withdraw` requires a positive amount strictly below the
balance. An `open` sets the balance, but only if it is the account's first operation. All other
operations are rejected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_timestamp_seconds
from tallyhouse.functions.numbers import MONEY_TYPE, sum_money
from tallyhouse.operators.guarded_balance import SkewSplitConfig, guarded_balance
from tallyhouse.operators.ordered import BLOCK, running_total
from tallyhouse.scratch import checkpoint, snapshot
from tallyhouse.sources.store import Store

OPEN = "open"
DEPOSIT = "deposit"
WITHDRAW = "withdraw"

BALANCES_SCHEMA = "account_id bigint, balance decimal(20,2), accepted_count bigint, refused_count bigint"

_SORT_COLUMNS = ("op_time", "operation_id")


def replay(
    operations: DataFrame,
    allow_zero: bool = False,
    division: SkewSplitConfig = SkewSplitConfig(),
) -> DataFrame:
    """Replay operations in order, adding the `accepted`, `balance_after` and `BLOCK` columns.

    `BLOCK` is null for accounts that are not split. With `allow_zero`, a withdrawal may reduce the
    balance to zero. `division` controls how skewed accounts are split and only affects performance.
    """
    kind = F.col("kind")
    cents = (F.col("amount") * 100).cast("bigint")
    is_opening = kind.eqNullSafe(OPEN) & F.col("amount").isNotNull()
    sign = F.when(kind == DEPOSIT, 1).when(kind == WITHDRAW, -1).otherwise(0)
    with_balances = guarded_balance(
        operations,
        "account_id",
        _SORT_COLUMNS,
        opening=F.when(is_opening, cents).otherwise(0),
        change=sign * F.greatest(cents, F.lit(0)),
        floor=0 if allow_zero else 1,
        division=division,
    )
    return with_balances.select(
        *operations.columns,
        (F.col("applied") | (is_opening & F.col("is_first"))).alias("accepted"),
        (F.col("balance") * F.expr("0.01")).cast(MONEY_TYPE).alias("balance_after"),
        BLOCK,
    )


def statement(replayed: DataFrame) -> DataFrame:
    """Build numbered statement lines per account: accepted deposits, then accepted withdrawals."""
    transactions = replayed.filter(F.col("accepted") & (F.col("kind") != OPEN))
    is_unsplit = F.col(BLOCK).isNull()
    line_no = F.row_number().over(
        Window.partitionBy("account_id").orderBy("kind", *_SORT_COLUMNS)
    )
    unsplit_lines = transactions.filter(is_unsplit).withColumn("line_no", line_no)
    split_lines = running_total(
        transactions.filter(~is_unsplit),
        F.lit(1),
        "line_no",
        ["account_id"],
        _SORT_COLUMNS,
        ["kind", BLOCK],
    )
    time_text = format_timestamp_seconds("op_time").alias("time_text")
    return unsplit_lines.unionByName(split_lines).select(
        "account_id",
        "line_no",
        "operation_id",
        "kind",
        time_text,
        "amount",
        "balance_after",
    )


def monthly_balances(replayed: DataFrame) -> DataFrame:
    """Aggregate operations per account for each month with activity.

    Returns the opening and closing balances, total credits and debits, and the rejection count.
    """
    month = F.trunc(F.col("op_time").cast("date"), "month").alias("month_start")
    monthly_totals = replayed.groupBy("account_id", month).agg(
        _sum_credits().alias("paid_in"),
        _sum_debits().alias("paid_out"),
        F.count_if(~F.col("accepted")).alias("refused"),
    )
    net_change = F.col("paid_in") - F.col("paid_out")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    return monthly_totals.select(
        "account_id",
        "month_start",
        (closing_balance - net_change).cast(MONEY_TYPE).alias("opening_balance"),
        "paid_in",
        "paid_out",
        "refused",
        closing_balance.cast(MONEY_TYPE).alias("closing_balance"),
    )


def compute_updated_balances(
    balances: DataFrame, operations: DataFrame, allow_zero: bool = False
) -> DataFrame:
    """Return an updated `BALANCES_SCHEMA` row for each account in a later batch of `operations`.

    An existing balance is carried forward as an `open` with a null timestamp, so it sorts first.
    """
    opening_operations = balances.select(
        "account_id",
        F.lit(OPEN).alias("kind"),
        F.col("balance").alias("amount"),
        "accepted_count",
        "refused_count",
    )
    # Materialize the account ids so that Spark has size statistics. If there are few, it can then
    # filter out other accounts at scan time, before any shuffle in the plan for `balances`.
    with snapshot(operations.select("account_id").distinct()) as affected_accounts:
        carried_forward = checkpoint(
            opening_operations.join(affected_accounts, "account_id", "left_semi")
        )
    combined = operations.unionByName(carried_forward, allowMissingColumns=True)

    def accumulate_count(name: str, condition: Column) -> Column:
        return F.sum(F.coalesce(name, condition.cast("bigint"))).alias(name)

    return (
        replay(combined, allow_zero)
        .groupBy("account_id")
        .agg(
            (_sum_credits() - _sum_debits()).cast(MONEY_TYPE).alias("balance"),
            accumulate_count("accepted_count", F.col("accepted")),
            accumulate_count("refused_count", ~F.col("accepted")),
        )
    )


def write_reports(
    operations: DataFrame, target: Store, allow_zero: bool = False
) -> None:
    """Write the replayed operations, statements and monthly balances from a single replay."""
    with snapshot(replay(operations, allow_zero)) as replayed:
        target.replace("ledger_replay", replayed.drop(BLOCK))
        target.replace("ledger_statement", statement(replayed))
        target.replace("ledger_monthly_balances", monthly_balances(replayed))


def _sum_credits() -> Column:
    return sum_money(
        F.when(F.col("accepted") & (F.col("kind") != WITHDRAW), F.col("amount"))
    )


def _sum_debits() -> Column:
    return sum_money(
        F.when(F.col("accepted") & (F.col("kind") == WITHDRAW), F.col("amount"))
    )
