"""Shuffle narrow numeric rows in bundles.

Spark's per-row overhead far exceeds the cost of such a row's data. A bundle is a single Spark row
that stores, as arrays, all the rows that a batch sends to one partition (`part`).
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartilha.llm.batches import mix64
from cartilha.session import get_shuffle_partitions

Columns = dict[str, np.ndarray]

# A task holds one logical partition in memory at a time.
ROWS_PER_PART = 1 << 18


def get_num_partitions(num_rows: float) -> int:
    return max(1, math.ceil(num_rows / ROWS_PER_PART))


def take(columns: Columns, indexer: np.ndarray | slice) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def group_into_lists(columns: Columns, *keys: str) -> pa.RecordBatch:
    """Group consecutive rows with equal keys, collecting the other columns into lists."""
    is_group_start = np.ones(len(columns[keys[0]]), bool)
    is_group_start[1:] = np.any(
        [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
    )
    offsets = np.flatnonzero(np.append(is_group_start, True))
    value_names = [name for name in columns if name not in keys]
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, columns[name]) for name in value_names
    }
    return pa.record_batch(
        {key: columns[key][is_group_start] for key in keys} | list_columns
    )


def bundle_by_partition(
    columns: Columns, keys: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Hash-partition rows by `keys`, returning one bundle per non-empty partition."""
    partition_ids = (mix64(keys.view(np.uint64)) % np.uint64(num_partitions)).astype(
        np.int32
    )
    return group_into_lists(
        take(
            {"part": partition_ids} | columns, np.argsort(partition_ids, kind="stable")
        ),
        "part",
    )


def apply_per_partition(
    bundles_df: DataFrame,
    num_partitions: int,
    func: Callable[[Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle bundles by `part` and apply `func` to each partition's flattened rows."""

    def process_partition(partition: pa.Table) -> pa.Table:
        columns = {
            name: pc.list_flatten(partition[name]).to_numpy()
            for name in partition.column_names[1:]
        }
        return pa.table(func(columns))

    num_tasks = min(num_partitions, 2 * get_shuffle_partitions(bundles_df.sparkSession))
    return (
        bundles_df.repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(process_partition, schema)
    )
