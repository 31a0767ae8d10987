"""Column expression helpers for working with arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that downstream filters and projections reuse it without recomputing it."""
    return F.explode(F.array(value))


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, using log2(n) passes with a doubling stride."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)

    return let(numbers, scan)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
