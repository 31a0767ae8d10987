"""Raking (iterative proportional fitting) of a table with many rows and few columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.session import materialize


def rake(
    cells: DataFrame,
    period: str,
    row: str,
    column: str,
    categories: Sequence[str],
    weight: str,
    goal: str,
    sweeps: int,
) -> DataFrame:
    """Return the cells with the `factor` that fits their weights to each period's target marginals.

    Each of the `sweeps` iterations scales every row to its `goal` total, then every column.
    `column` takes the values in `categories`; weights must be positive and keys non-null.

    A fitted weight is the initial weight times a row factor and a column factor, and the row
    factors are derived from the column factors. So after one shuffle to pivot to wide format,
    each iteration is a simple scan that yields one number per period and category, and the query
    plan does not grow between iterations.
    """
    if sweeps < 1:
        raise ValueError("raking takes at least one sweep")
    indices = range(len(categories))
    pivot_aggs = [
        F.sum(F.when(F.col(column) == category, F.col(source_col)).otherwise(0)).alias(
            f"{prefix}{i}"
        )
        for prefix, source_col in (("_weight", weight), ("_goal", goal))
        for i, category in enumerate(categories)
    ]
    wide_df = materialize(
        cells.groupBy(period, row).agg(F.sum(goal).alias("_row_goal"), *pivot_aggs)
    )

    factor_aggs = [
        F.expr(
            f"coalesce(try_divide(sum(_goal{i}), sum(_weight{i} * _row_factor)), 1D)"
        )
        for i in indices
    ]
    factors = {
        key: [1.0] * len(indices)
        for (key,) in wide_df.select(period).distinct().collect()
    }
    if not factors:
        return cells.select(
            period, row, column, goal, weight, F.lit(1.0).alias("factor")
        ).limit(0)
    row_total_sql = " + ".join(f"_weight{i} * _factors[{i}]" for i in indices)
    for _ in range(sweeps):
        scaled = _with_factors(wide_df, period, factors).selectExpr(
            "*", f"_row_goal / ({row_total_sql}) AS _row_factor"
        )
        factors = {
            key: values
            for key, *values in scaled.groupBy(period).agg(*factor_aggs).collect()
        }

    fitted_cells = [
        F.struct(
            F.lit(category).alias(column),
            F.col(f"_goal{i}").alias(goal),
            F.col(f"_weight{i}").alias(weight),
            F.expr(f"_row_factor * _factors[{i}] AS factor"),
        )
        for i, category in enumerate(categories)
    ]
    long_df = _with_factors(scaled, period, factors).select(
        period, row, F.inline(F.array(*fitted_cells))
    )
    return long_df.filter(F.col(weight) > 0)


def _with_factors(
    df: DataFrame, period: str, factors: Mapping[int, list[float]]
) -> DataFrame:
    entries = ", ".join(
        f"{key:d}L, array({', '.join(f'double({str(value)!r})' for value in values)})"
        for key, values in factors.items()
    )
    return df.withColumn("_factors", F.expr(f"map({entries})[{period}]"))
