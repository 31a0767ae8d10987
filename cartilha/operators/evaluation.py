"""Metrics for evaluating rankings against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_ranking_metrics(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute `cases`, `positives`, and exact `average_precision` and `roc_area` (AUC) per key.

    Tied scores share one threshold and no interpolation is applied. Rows are aggregated by distinct
    score and only those counts are sorted, so scores should be rounded beforehand.
    """
    score_counts = df.groupBy(*keys, score_col).agg(
        F.count("*").alias("tied"), F.count_if(label_col).alias("hits")
    )
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    curve = score_counts.withColumns(
        {"flagged": F.sum("tied").over(window), "caught": F.sum("hits").over(window)}
    )
    # Each negative forms a concordant pair with every higher-scored positive; ties count as half.
    concordant_pairs = "sum((tied - hits) * (caught - hits / 2))"
    return curve.groupBy(*keys).agg(
        F.expr("sum(tied) AS cases"),
        F.expr("sum(hits) AS positives"),
        F.expr(
            "try_divide(sum(hits * (caught / flagged)), sum(hits)) AS average_precision"
        ),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(hits)) * sum(tied - hits)) AS roc_area"
        ),
    )
