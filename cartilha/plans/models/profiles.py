"""Assign educational vulnerability profiles using k-means on four standardised features."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.plans.gold.evolution import LATER
from cartilha.plans.models.features import compute_score_statistics
from cartilha.plans.silver.pupils import PUPILS
from cartilha.session import cached, materialize
from cartilha.sources.lake import Lake

PROFILE_FEATURES = (
    "indicador_alfabetizacao",
    "participation",
    "mean_score",
    "score_spread",
)

_FEWEST_TASKS, _ROWS_PER_TASK = 4, 250_000

# K-means converges once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def with_profiles(municipalities: DataFrame, profiles: int, seed: int) -> DataFrame:
    """Add a `profile` cluster label, numbered from 1 by ascending mean indicator.

    All `PROFILE_FEATURES` must be non-null.
    """
    row_count, distinct_count = municipalities.agg(
        F.count("*"), F.count_distinct(*PROFILE_FEATURES)
    ).first()
    num_clusters = min(profiles, distinct_count)
    if num_clusters < 2:
        return municipalities.withColumn("profile", F.lit(1))
    stages = [
        VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="figures"),
        StandardScaler(inputCol="figures", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
        ),
    ]
    # K-means samples initial centroids by row position, so a seed is only reproducible with
    # deterministic partitioning and row order.
    partitioned_df = municipalities.repartition(
        _FEWEST_TASKS + row_count // _ROWS_PER_TASK, "id_municipio"
    )
    with cached(partitioned_df.sortWithinPartitions("id_municipio")) as train_df:
        model = Pipeline(stages=stages).fit(train_df)
    clustered_df = model.transform(municipalities)
    cluster_means = (
        clustered_df.groupBy("prediction").agg(*map(F.avg, PROFILE_FEATURES)).collect()
    )
    cluster_order = [
        row["prediction"] for row in sorted(cluster_means, key=lambda row: row[1:])
    ]
    profile = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered_df.select(*municipalities.columns, profile.alias("profile"))


def cluster_vulnerability(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    year: int = LATER,
    profiles: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster municipalities into profiles for `year`. Profile 1 is the most vulnerable."""
    pupils = Lake(spark, raw_dir, lake_dir).get(PUPILS).filter(F.col("ano") == year)
    features = (
        compute_score_statistics(pupils)
        .select("id_municipio", *PROFILE_FEATURES)
        .dropna()
    )
    return with_profiles(materialize(features), profiles, seed)
