"""Prefix doubling over suffixes represented as sequences of phrases.

In each round, Spark sorts the suffixes by a rank pair: their own rank and the rank of the suffix
1, 2, 4, ... phrases ahead. Suffixes with equal pairs get the same new rank. A suffix is discarded
as soon as its rank is unique, and is finished once its rank covers the requested number of phrases.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartilha.llm.bundles import (
    Columns,
    group_into_lists,
    bundle_by_partition,
    apply_per_partition,
    take,
)
from cartilha.session import materialize

SUFFIX_SCHEMA = """
    text long, phrases int, place array<int>, skip array<int>, left array<long>, right array<long>
"""

_RANKED_FIELDS = {
    "id": pa.int64(),
    "phrases": pa.int32(),
    "skip": pa.int32(),
    "rank": pa.int64(),
}
_BOUNDARY_FIELDS = dict.fromkeys(["id", "left", "right", "rank"], pa.int64()) | {
    "is_shared": pa.bool_()
}
_RANK_OUTPUT_SCHEMA = pa.schema(
    {"part": pa.int32()}
    | {name: pa.list_(dtype) for name, dtype in _RANKED_FIELDS.items()}
    | {"edge": pa.struct(_BOUNDARY_FIELDS)}
)
_UNIQUE_RANK = -1


def rank_by_prefix_doubling(suffixes: DataFrame, places: int, parts: int) -> DataFrame:
    """Return, per `text`, the positions (`places`) and `ranks` of suffixes not discarded as unique.

    Each `SUFFIX_SCHEMA` row lists the suffixes of one text to rank by a prefix of length `phrases`,
    a power of two. `left` and `right` identify a suffix's first phrase, and its second phrase
    starts the suffix `skip` positions ahead. Suffixes with equal `phrases` get the same rank if and
    only if those prefixes are equal. The `places` argument is the maximum number of suffixes per
    text, and `parts` is the number of partitions the texts are shuffled into between rounds.
    """
    suffixes = materialize(suffixes)
    finished = []
    offset = 1
    while not suffixes.isEmpty():
        ranked, rank_mapping = _rerank_suffixes(suffixes, places, parts)
        pair_fn = partial(_pair_suffixes, rank_mapping, offset, places)
        paired = materialize(apply_per_partition(ranked, parts, pair_fn, SUFFIX_SCHEMA))
        finished.append(paired.where(F.col("phrases") == offset))
        suffixes = paired.where(F.col("phrases") > offset)
        offset *= 2
    grouped_by_text = reduce(DataFrame.union, finished, suffixes).groupBy("text")
    return grouped_by_text.agg(
        F.collect_list(F.struct("place", "left")).alias("lists")
    ).select(
        "text",
        F.flatten("lists.place").alias("places"),
        F.flatten("lists.left").alias("ranks"),
    )


def _rerank_suffixes(
    suffixes: DataFrame, places: int, parts: int
) -> tuple[DataFrame, pd.Series]:
    """Sort the suffixes, rank each by the lowest id with the same pair, and drop the unique ones.

    The id is part of the sort key, so a skewed pair can span multiple partitions. The returned
    rank mapping reconciles the ranks at partition boundaries, two per partition.
    """
    zipped = F.arrays_zip("place", "skip", "left", "right")
    pairs = suffixes.select("text", "phrases", F.inline(zipped)).select(
        "left",
        "right",
        (F.col("text") * places + F.col("place")).alias("id"),
        "phrases",
        "skip",
    )
    sorted_pairs = pairs.sort("left", "right", "id")
    rank_fn = partial(_rank_partition, places, parts)
    ranked = materialize(
        sorted_pairs.mapInArrow(rank_fn, from_arrow_schema(_RANK_OUTPUT_SCHEMA))
    )

    boundaries = ranked.where("edge IS NOT NULL").select("edge.*").toArrow().to_pandas()
    grouped_by_pair = boundaries.groupby(["left", "right"])
    min_rank = grouped_by_pair["rank"].transform("min")
    is_split = grouped_by_pair["id"].transform("max") > min_rank
    is_shared = grouped_by_pair["is_shared"].transform("any") | is_split
    rank_mapping = (
        min_rank.where(is_shared, _UNIQUE_RANK).groupby(boundaries["rank"]).first()
    )
    return ranked.where("part IS NOT NULL").drop("edge"), rank_mapping


def _rank_partition(
    places: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank one sorted partition, buffering each batch's last row until the next row is available.

    The first and last rows are always kept, as they may have duplicates in adjacent partitions.
    """

    def build_ranked_batch(rows: Columns, boundary_id: int) -> pa.RecordBatch:
        keep_mask = rows["is_shared"] | (rows["id"] == boundary_id)
        filtered = take({name: rows[name] for name in _RANKED_FIELDS}, keep_mask)
        bundles = bundle_by_partition(filtered, filtered["id"] // places, parts)
        return bundles.append_column(
            "edge", pa.nulls(len(bundles), pa.struct(_BOUNDARY_FIELDS))
        )

    def build_boundary_batch(rows: Columns) -> pa.RecordBatch:
        first_row = {name: rows[name][0].item() for name in _BOUNDARY_FIELDS}
        return pa.RecordBatch.from_pylist([{"edge": first_row}], _RANK_OUTPUT_SCHEMA)

    pending_row = None
    for batch in batches:
        rows = {name: batch[name].to_numpy() for name in batch.schema.names}
        rows["rank"] = rows["id"]
        if pending_row:
            rows = {
                name: np.append(pending_row[name], values)
                for name, values in rows.items()
            }
        equals_next = (np.diff(rows["left"]) == 0) & (np.diff(rows["right"]) == 0)
        is_group_start = np.append(True, ~equals_next)
        rows["rank"] = rows["rank"][is_group_start][np.cumsum(is_group_start) - 1]
        rows["is_shared"] = (rows["rank"] != rows["id"]) | np.append(equals_next, False)
        if not pending_row:
            first_id = rows["id"][0]
            yield build_boundary_batch(rows)
        yield build_ranked_batch(take(rows, slice(-1)), first_id)
        pending_row = take(rows, slice(-1, None))
    if pending_row:
        yield from (
            build_ranked_batch(pending_row, pending_row["id"][0]),
            build_boundary_batch(pending_row),
        )


def _pair_suffixes(
    renamed: pd.Series, offset: int, places: int, rows: Columns
) -> pa.RecordBatch:
    """Build the next round's rank pairs from ranks that cover `offset` phrases.

    `rows` must contain complete texts, and `renamed` maps boundary ranks to their reconciled
    values. A suffix whose successor was discarded as unique is also unique.
    """
    ranks = rows["rank"].copy()
    mapping_idx = renamed.index.get_indexer(rows["rank"])
    ranks[mapping_idx >= 0] = renamed.to_numpy()[mapping_idx[mapping_idx >= 0]]
    order = np.argsort(rows["id"])
    rows = take(rows | {"rank": ranks}, order[ranks[order] != _UNIQUE_RANK])

    ids, phrases, skip, ranks = (rows[name] for name in _RANKED_FIELDS)
    successor_idx = np.minimum(ids.searchsorted(ids + skip), len(ids) - 1)
    is_active = (phrases > offset) & (ids[successor_idx] == ids + skip)
    pairs = {
        "text": ids // places,
        "phrases": phrases,
        "place": (ids % places).astype(np.int32),
        "skip": skip + skip[successor_idx],
        "left": ranks,
        "right": ranks[successor_idx] * is_active,
    }
    order = np.lexsort((phrases, pairs["text"]))
    output_idx = order[(is_active | (phrases == offset))[order]]
    return group_into_lists(take(pairs, output_idx), "text", "phrases")
