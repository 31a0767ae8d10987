"""Joins that handle skewed keys.

Spark automatically broadcasts a side that fits under `spark.sql.autoBroadcastJoinThreshold`, in
which case skew is harmless. Above that size, hot keys are detected and salted, with the number
of salts for each key proportional to its share of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.session import materialize, get_shuffle_partitions


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if extra_condition is not None:
        condition &= extra_condition
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` if that needs no shuffle; otherwise return `df` unchanged.

    Intended for use before aggregating by the same key. If `keys_df` is too large to broadcast,
    aggregating all rows and filtering afterwards is cheaper and avoids skew.
    """
    return (
        null_safe_join(df, keys_df, keys_df.columns, "semi")
        if can_broadcast(keys_df)
        else df
    )


def prune_partitions(table: DataFrame, df: DataFrame, partition_col: str) -> DataFrame:
    """Filter `table` to the partitions whose `partition_col` value appears in `df`.

    The values, at most one per partition, are collected first so Spark skips all other partitions.
    """
    values = [value for (value,) in df.select(partition_col).distinct().collect()]
    predicate = F.col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return table.filter(
        predicate | F.col(partition_col).isNull() if None in values else predicate
    )


def key_bucket(*keys: str, num_buckets: int = 16) -> Column:
    """Return a hash partition column that lets `prune_partitions` skip most rows in small lookups."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def skew_join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    census: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Left- or inner-join a possibly skewed DataFrame to a dimension with one row per key.

    Hot keys are detected from `census`, which defaults to `df`. If `df` is expensive to compute
    twice, pass a cheaper table with a similar key distribution. If the dimension already has a
    row count per key, pass that column's name as `counted_in` instead.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if match_nulls
            else left.join(right, on, how)
        )

    keys = list(keys)
    if not can_broadcast(dimension):
        # Spark estimates an aggregate to be as large as its input. Materialize to get the true size.
        dimension = materialize(dimension)
    if can_broadcast(dimension):
        return join(df, dimension, keys)
    if counted_in:
        hot_keys = _find_hot_keys(dimension, keys, F.sum(counted_in))
    else:
        hot_keys = _find_hot_keys(df if census is None else census, keys, F.count("*"))
    replicated = _replicate_per_salt(dimension, hot_keys, keys).drop("_pieces")
    return join(_salt_hot_keys(df, hot_keys, keys), replicated, [*keys, "_salt"]).drop(
        "_salt"
    )


def skew_join_details(
    df: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `df` to all matching rows of `details`, which may have hot keys.

    Adaptive query execution can't split skewed partitions on the right side of a left join.
    """
    keys = list(keys)
    if can_broadcast(details):
        return df.join(details, keys, "left")
    details = details.dropna(subset=keys)
    hot_keys = _find_hot_keys(details, keys, F.count("*"))
    salted = _salt_hot_keys(details, hot_keys, keys).withColumn("_matched", F.lit(True))
    joined = _replicate_per_salt(df, hot_keys, keys).join(
        salted, [*keys, "_salt"], "left"
    )
    # A hot key always has at least one match, so its unmatched replicas can be dropped.
    return joined.filter("_pieces IS NULL OR _matched").drop(
        "_pieces", "_salt", "_matched"
    )


def _find_hot_keys(df: DataFrame, keys: list[str], count_expr: Column) -> DataFrame:
    """Return the keys that exceed a quarter of an average partition, with their salt counts.

    There are fewer than four such keys per shuffle partition, regardless of data size,
    so they can always be broadcast.
    """
    rows_per_salt = max(
        (df.agg(count_expr).first()[0] or 0)
        / (4 * get_shuffle_partitions(df.sparkSession)),
        1.0,
    )
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(count_expr / rows_per_salt).cast("int").alias("_pieces")
    )
    return F.broadcast(materialize(salt_counts.filter("_pieces > 1").hint("rebalance")))


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Assign a salt to each row of a hot key.

    The salt hashes the row's values and partition ID, not its position. This spreads exact
    duplicates too, and a task retried after executor loss assigns every row the same salt.
    """
    row_hash = F.hash(F.spark_partition_id(), *df.columns)
    salt = F.coalesce(F.pmod(row_hash, F.col("_pieces")), F.lit(0))
    return (
        null_safe_join(df, hot_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
    )


def _replicate_per_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Replicate each row of a hot key once per salt value."""
    salts = F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    return null_safe_join(df, hot_keys, keys, "left").withColumn("_salt", salts)
