"""Top-N ranking and deduplication by key, without shuffling a whole group into one task.

Sort order is given as descending columns (`desc_cols`) followed by ascending columns (`asc_cols`).
Nulls sort last in both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import can_broadcast
from cartilha.operators.repeats import split_duplicate_candidates


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    rank_col: str,
    desc_cols: Sequence[str],
    asc_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so a hot key emits at most `n` rows
    per input partition. Its fast sort-prefix comparison covers only the first eight bytes of the
    first column. IDs often share that prefix, so the window partitions by a hash of the key first.
    """
    order = [*map(F.desc_nulls_last, desc_cols), *map(F.asc_nulls_last, asc_cols)]
    window = Window.partitionBy(F.hash(*keys), *keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n:d}"
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    desc_cols: Sequence[str],
    asc_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep the top-ranked row per key. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, 1, "_position", desc_cols, asc_cols).drop(
        "_position"
    )


def deduplicate_mostly_unique(
    df: DataFrame,
    keys: Sequence[str],
    desc_cols: Sequence[str],
    asc_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `deduplicate_by_key` to a stored table whose keys are expected to be mostly unique.

    Only duplicate candidates are sorted and shuffled. A table that is small enough to
    broadcast is deduplicated directly, which takes fewer stages.
    """
    if can_broadcast(df):
        return deduplicate_by_key(df, keys, desc_cols, asc_cols)
    unique_df, candidates_df = split_duplicate_candidates(df, keys)
    return unique_df.unionByName(
        deduplicate_by_key(candidates_df, keys, desc_cols, asc_cols)
    )


def deduplicate_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    desc_col: str,
    asc_cols: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Return the sort columns of each key's top-ranked row, plus aggregates over all its rows.

    This is `deduplicate_by_key` expressed as an aggregation. It is somewhat more expensive, but
    can aggregate the discarded rows and also supports streaming. `desc_col` must be numeric.
    """
    order = [f"{desc_col} IS NULL", f"-{desc_col} AS {desc_col}"]
    order += [f"{name} IS NULL, {name}" for name in asc_cols]
    top_row = F.expr(f"min(struct({', '.join(order)})) AS _best")
    grouped = df.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(top_row, *aggs)
    unpack_exprs = [
        f"-_best.{desc_col} AS {desc_col}",
        *(f"_best.{name}" for name in asc_cols),
    ]
    return grouped.selectExpr("*", *unpack_exprs).drop("_hash", "_best")
