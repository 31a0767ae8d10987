"""Stateful streaming operators that emit only the new or changed rows of each micro-batch.

All of them combine rows per key before the shuffle, so a burst of duplicates cannot cause skew.
The aggregation-based operators identify micro-batches by `current_timestamp`, which Spark keeps
constant within a batch and restores on replay.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.ranking import deduplicate_with_aggregates
from cartilha.sources.changelog import CHANGE_TYPE, INSERTED, UPDATED


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in its first micro-batch and drop duplicates, however late."""
    flagged_df = (
        _with_batch_timestamp(stream_df)
        .groupBy(*stream_df.columns)
        .agg(_is_new().alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def deduplicate_stream_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID, keeping only IDs in state. Rows sharing an ID must be duplicates."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def track_best_per_key(
    stream_df: DataFrame,
    keys: Sequence[str],
    score_column: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Emit a key's top-ranked row with a `change_type` when its first or a better row arrives."""
    change_type = F.when(_is_new(), INSERTED).otherwise(UPDATED).alias(CHANGE_TYPE)
    best_rows_df = deduplicate_with_aggregates(
        _with_batch_timestamp(stream_df),
        keys,
        score_column,
        [*tie_breakers, "_batch"],
        [change_type],
    )
    return best_rows_df.filter(F.col("_batch") == F.current_timestamp()).drop("_batch")


def _with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    return stream_df.withColumn("_batch", F.current_timestamp())


def _is_new() -> Column:
    return F.min("_batch") == F.max("_batch")
