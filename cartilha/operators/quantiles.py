"""Weighted quantiles with bounded rank error. Spark's built-in sketch does not support weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.005,
    num_slices: int = 1024,
) -> DataFrame:
    """Return an observed value and the key's exact `row_count` for each key and `percentile`.

    For percentile p, at least p / 100 of the key's weight is at or below the value, and less than
    p / 100 + `rank_error` is strictly below it. Values must be non-null and weights positive.

    No task sorts a whole group. Its distinct values are hashed into `num_slices` slices, each
    compressed to one point per `rank_error` of its weight. The error is under `rank_error` for each
    slice, and therefore for the group, and only the compressed points are merged.
    """
    points = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias("_weight"), F.count("*").alias("_rows"))
        .withColumn("_slice", F.pmod(F.xxhash64(value_col), F.lit(num_slices)))
    )
    share_below = _cumulative_weight_share([*keys, "_slice"], value_col, last_row=-1)
    sketch = (
        points.withColumn("_step", F.floor(share_below / rank_error))
        .groupBy(*keys, "_slice", "_step")
        .agg(
            F.max(value_col).alias(value_col),
            *(F.sum(name).alias(name) for name in ("_weight", "_rows"))
        )
        .withColumn(
            "_reached",
            _cumulative_weight_share(keys, value_col, last_row=Window.currentRow),
        )
    )
    quantiles = [
        F.struct(
            F.lit(percentile).alias("percentile"),
            F.min(
                F.when(F.col("_reached") >= percentile / 100, F.col(value_col))
            ).alias(value_col),
        )
        for percentile in percentiles
    ]
    summary = sketch.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), F.array(*quantiles).alias("_quantiles")
    )
    return summary.select(*keys, "row_count", F.inline("_quantiles"))


def _cumulative_weight_share(
    keys: Sequence[str], value_col: str, last_row: int
) -> Column:
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, last_row)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.coalesce(F.sum("_weight").over(running_window), F.lit(0.0)) / F.sum(
        "_weight"
    ).over(full_window)
