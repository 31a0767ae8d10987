"""Order-dependent operations that avoid shuffling a whole group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import null_safe_join
from cartilha.session import materialize


def with_range_id(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition by `order_cols` and add each row's partition ID as `output_col`."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            output_col, F.spark_partition_id()
        )
    )


def with_midranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add each row's midrank: the weight below its value plus half its own, over the key's total.

    `df` must have one row per key and value. Each range partition computes a local running sum,
    offset by the totals of the preceding partitions.
    """
    partitioned = with_range_id(df, [*keys, value_col], "_range")
    range_keys = [*keys, "_range"]
    key_window = Window.partitionBy(*keys)
    weight_sum = F.sum(weight_col)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy(*range_keys).agg(
        F.zeroifnull(F.sum(weight_sum).over(preceding_window)).alias("_before"),
        F.sum(weight_sum).over(key_window).alias("_total"),
    )
    cumulative_weight = F.col("_before") + weight_sum.over(
        Window.partitionBy(*range_keys).orderBy(value_col)
    )
    midrank = (cumulative_weight - F.col(weight_col) / 2) / F.col("_total")
    return null_safe_join(partitioned, totals, range_keys, "inner").select(
        *df.columns, midrank.alias(output_col)
    )
