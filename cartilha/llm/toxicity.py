"""Toxicity scoring: train on a bounded labelled sample, then score every window of every text.

The model has a fixed size of about 13 MB. It is broadcast, so scoring needs no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.llm.batches import broadcast_with_code
from cartilha.llm.corpus import (
    bounded_sample,
    null_to_empty,
    nest_row,
    read_table,
    unnest_row,
)
from cartilha.llm.toxicity_model import TrainingConfig, ToxicityModel, fit

THRESHOLD = 0.5


def is_held_out(key: Column) -> Column:
    """Return whether the key is in the deterministic 20% evaluation split. False for null keys."""
    return (F.crc32(key.cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 2000,
    max_bytes_per_label: int = 8 << 20,
    settings: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the classifier on the documents that have a `toxic` value of 0 or 1 in `labels`.

    For each label, a seeded sample of at most `max_rows_per_label` distinct texts and
    `max_bytes_per_label` bytes is collected. Null labels and keys are ignored, and a key with both
    labels counts as toxic. If either class has no texts, the model scores everything 0.
    """
    labels_by_key = labels.groupBy(F.col(key_col).alias("key")).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    toxic_keys, clean_keys = (
        bounded_sample(
            labels_by_key.filter(F.col("toxic") == label),
            max_rows_per_label,
            settings.seed,
        )
        for label in (True, False)
    )
    size = F.octet_length("text")
    cumulative_bytes = F.sum(size).over(
        Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    )
    sample = (
        docs.select(
            F.col(key_col).alias("key"), F.make_valid_utf8(text_col).alias("text")
        )
        .join(F.broadcast(toxic_keys.union(clean_keys)), "key")
        .groupBy("key", "toxic")
        .agg(F.max("text").alias("text"))
        .filter(size <= max_bytes_per_label)
        .select("text", "toxic")
        .distinct()
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(F.col("bytes_so_far") <= max_bytes_per_label)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("bytes_so_far", "ascending")])
    )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` column from 0 to 1: the maximum window score, regardless of text length.

    Texts without words, including null and empty ones, score 0.
    """
    model_broadcast = broadcast_with_code(docs.sparkSession, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.scores(texts))

    # Mark the UDF nondeterministic so a filter on the score does not run inference a second time.
    score = toxicity.asNondeterministic()(F.make_valid_utf8(null_to_empty(text_col)))
    return docs.withColumn("toxicity", score)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(nest_row(docs, text=F.col(text_col)), model)
    return unnest_row(scored.filter(F.col("toxicity") < threshold))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in `data_dir`, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
