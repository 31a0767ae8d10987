"""Track collection progress per municipality against a roster of expected pupils."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import percent
from cartilha.operators.joins import key_bucket, prune_partitions
from cartilha.operators.reshape import union_by_name
from cartilha.plans.silver.pupils import PUPIL_KEY, PUPILS
from cartilha.session import materialize
from cartilha.sources.lake import Lake, Table
from cartilha.streaming.feeds import (
    DEFAULT_STREAM_CONFIG,
    Pacing,
    append_batches,
    read_raw_stream,
)
from cartilha.streaming.state import deduplicate_stream

MUNICIPALITY_YEAR_KEY = ("ano", "id_municipio")


def _build_roster(lake: Lake) -> DataFrame:
    pupils_df = lake.get(PUPILS).dropna(subset=[*PUPIL_KEY, "id_municipio"])
    return pupils_df.withColumn("bucket", key_bucket("id_aluno")).hint(
        "rebalance", "ano", "bucket"
    )


ROSTER = Table(
    "live",
    "alunos_esperados",
    "ano bigint, bucket int, id_aluno string, id_municipio string",
    _build_roster,
    partition_by=("ano", "bucket"),
)


def to_pupil_occurrences(submissions_df: DataFrame) -> DataFrame:
    """Explode each submission into a global (null municipality) and a municipal occurrence."""
    municipality_id = F.explode(F.array(F.lit(None), "id_municipio")).alias(
        "id_municipio"
    )
    return submissions_df.filter("id_aluno IS NOT NULL").select(
        *PUPIL_KEY, municipality_id
    )


def compute_progress_deltas(
    first_occurrences_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Convert first occurrences to `received` and `unexpected` deltas to sum per municipality.

    Every municipal occurrence counts as unexpected and is offset if the pupil is on the roster.
    This requires only an inner join, so a small batch does not shuffle the roster. Only the year
    and bucket partitions of the batch's pupils are scanned.
    """
    lookup_keys_df = first_occurrences_df.withColumn("bucket", key_bucket("id_aluno"))
    for column in ROSTER.partition_by:
        roster_df = prune_partitions(roster_df, lookup_keys_df, column)
    expected_df = roster_df.withColumnRenamed("id_municipio", "home")
    corrections_df = expected_df.join(first_occurrences_df, list(PUPIL_KEY)).selectExpr(
        "ano",
        "coalesce(id_municipio, home) AS id_municipio",
        "if(id_municipio IS NULL, 1L, 0L) AS received",
        "if(id_municipio IS NULL, 0L, -1L) AS unexpected",
    )
    municipal_df = first_occurrences_df.filter("id_municipio IS NOT NULL")
    return union_by_name(
        [
            corrections_df,
            municipal_df.selectExpr(*MUNICIPALITY_YEAR_KEY, "1L AS unexpected"),
        ]
    )


def stream_collection_progress(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Track the number of expected and unexpected pupils submitted per municipality.

    An expected pupil counts towards their roster municipality, regardless of the one submitted.
    Each micro-batch writes only its own partial counts. A new release of the pupils table resets
    the counts, so all batches are measured against the same roster.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    roster_df = lake.ensure(ROSTER)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _sum_progress_counts(
            compute_progress_deltas(materialize(batch_df), roster_df)
        )

    deltas_df = append_batches(
        lake,
        ("live", "coleta", lake.release(ROSTER, "alunos")),
        deduplicate_stream(
            to_pupil_occurrences(read_raw_stream(lake, "alunos_streaming", pacing))
        ),
        pacing,
        summarise=aggregate_batch,
        schema="ano bigint, id_municipio string, received bigint, unexpected bigint",
    )
    counts_df = _sum_progress_counts(
        union_by_name(
            [deltas_df, roster_df.selectExpr(*MUNICIPALITY_YEAR_KEY, "1L AS expected")]
        )
    )
    progress = percent(F.col("received"), F.col("expected")).alias("progress")
    started_df = counts_df.filter("received > 0")
    return started_df.select(
        *MUNICIPALITY_YEAR_KEY, "expected", "received", progress, "unexpected"
    )


def _sum_progress_counts(counts_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts_df.drop(*MUNICIPALITY_YEAR_KEY).columns
    )
    return counts_df.groupBy(*MUNICIPALITY_YEAR_KEY).agg(*sum_exprs)
