"""Array functions not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let


def array_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Like `aggregate`, but return an array of `initial` and the accumulator after each element.

    Appending to an array copies it, so the result is built in blocks of about sqrt(n) elements.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

    def scan_in_blocks(values: Column) -> Column:
        size = F.greatest(F.size(values), F.lit(1))
        block_size = F.sqrt(size).cast("int") + 8

        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(values, start, block_size), F.slice(acc, -1, 1), append_result
            )
            return F.concat(acc, F.slice(block, 2, block_size))

        return F.aggregate(
            F.sequence(F.lit(1), size, block_size), F.array(initial), append_block
        )

    return let(values, scan_in_blocks)
