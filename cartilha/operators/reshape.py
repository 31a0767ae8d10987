"""Reshaping helpers: unions, unpivoting and small literal DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.sources.schemas import column_names


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a column with the name of each row's source table."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_non_null(
    df: DataFrame, column_labels: Mapping[str, int], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot the numeric columns in `column_labels`, dropping null and NaN values.

    `column_labels` maps each column to its integer label in `label_col`. Other columns are repeated.
    """
    structs = [
        f"struct({label}L AS {label_col}, {name} AS {value_col})"
        for name, label in column_labels.items()
    ]
    long_df = df.selectExpr("*", f"inline(array({', '.join(structs)}))").drop(
        *column_labels
    )
    return long_df.filter(f"{value_col} IS NOT NULL AND NOT isnan({value_col})")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a job's parameters.

    Unlike `createDataFrame`, this starts no Python workers and its size is known to the optimiser.
    """
    records = [dict(zip(column_names(schema), row, strict=True)) for row in rows]
    structs = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(structs)).limit(len(records))
