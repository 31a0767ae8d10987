"""Helpers for reading corpus tables and passing their rows through operators unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `NAME.parquet` or `NAME` from `data_dir`."""
    return spark.read.parquet(files.resolve_table_path(spark, data_dir, name))


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def nest_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add working columns without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unnest_row(df: DataFrame, *kept: str, **result_cols: Column) -> DataFrame:
    """Expand the `row` struct, then append the `kept` working columns and the result columns."""
    result_cols = {name: F.col(name) for name in kept} | result_cols
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in result_cols.items()),
    )


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample the `size` rows with the lowest seeded hashes, independent of partitioning.

    Rows are prefiltered by a hash threshold, so the final top-k step sees about twice `size`
    rows in total instead of `size` rows from every partition.
    """
    hash_range = 1 << 62
    row_hash = F.pmod(F.xxhash64(F.lit(seed), F.struct("*")), F.lit(hash_range))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    candidates_df = nest_row(df, lot=row_hash).filter(
        F.col("lot") < int(fraction * hash_range)
    )
    return unnest_row(candidates_df.orderBy("lot").limit(size))
