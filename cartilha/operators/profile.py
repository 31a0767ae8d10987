"""Data profiling: table sizes, key uniqueness, missing values and cardinality. All counts are exact."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.text import is_blank
from cartilha.operators.reshape import (
    union_with_label,
    create_literal_df,
    union_by_name,
)


def summarise_tables(tables: Mapping[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Return one row per table with its row count, column count and any `extra_aggs`."""

    def summarise(df: DataFrame) -> DataFrame:
        column_count = F.lit(len(df.columns)).cast("bigint")
        return df.agg(
            F.count("*").alias("row_count"),
            column_count.alias("column_count"),
            *extra_aggs,
        )

    return union_with_label({name: summarise(df) for name, df in tables.items()})


def count_row_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def profile_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting rows, distinct keys, duplicate keys and keys with conflicting rows."""
    per_key = count_row_copies(df).groupBy(*keys)
    counts = per_key.agg(
        F.sum("copies").alias("_rows"), F.count("*").alias("_versions")
    )
    return counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "count(*) AS key_count",
        "count_if(_rows > 1) AS repeated_keys",
        "count_if(_versions > 1) AS conflicting_keys",
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and blank strings in a single scan, returning one row per column."""
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    blank_flags = {
        f"_blank_{name}": is_blank(name) if name in string_cols else F.lit(False)
        for name in columns
    }
    counts = [
        f"""struct('{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count_if(_blank_{name}) AS blank_count)"""
        for name in columns
    ]
    return df.withColumns(blank_flags).selectExpr(f"inline(array({', '.join(counts)}))")


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its distinct non-null count, and the value if there is only one.

    Values are shuffled by (column name, value), so a high-cardinality column is spread across all
    tasks while a constant column emits a single row per task.
    """
    columns = df.columns
    string_df = df.selectExpr(*(f"string({name}) AS {name}" for name in columns))
    values = string_df.unpivot([], columns, "column_name", "value").distinct()
    # Union in the column names so they appear in the report even when the table is empty.
    columns_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    per_column = union_by_name([values, columns_df]).groupBy("column_name")
    return per_column.agg(
        F.count("value").alias("distinct_values"),
        F.when(F.count("value") == 1, F.min("value")).alias("only_value"),
    )


def count_unparseable_values(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count the occurrences of each non-null string for which its column's parser returns null."""
    failures = df.select(
        *(
            F.when(parse(name).isNull(), F.col(name)).alias(name)
            for name, parse in parsers.items()
        )
    )
    raw_values = failures.unpivot(
        [], list(parsers), "column_name", "raw_value"
    ).dropna()
    return raw_values.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
