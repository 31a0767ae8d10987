"""Fit linear and logistic models with MLlib and apply them as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.session import cached

# Cross-validation grid of ridge penalties on standardised coefficients. They are relative to the
# sum of squared errors, so they stabilise small fits and have little effect on large ones. The
# minimum prevents probabilities of 0 or 1 when a feature separates a few labels by chance.
_PENALTIES = (10.0, 20.0, 40.0, 80.0, 160.0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model on mean-centred features, with intercept `baseline` and coefficients `slopes`.

    Null feature values are imputed with the training mean.
    """

    baseline: float
    means: Mapping[str, float]
    slopes: Mapping[str, float]

    def contribution(self, feature: str) -> Column:
        return self.slopes[feature] * _centre_feature(feature, self.means[feature])

    def total(self) -> Column:
        """Return the predicted value, or the log-odds for a logistic model."""
        return sum(map(self.contribution, self.slopes), F.lit(self.baseline))


def fit(df: DataFrame, feature_cols: Sequence[str], label: Column) -> LinearModel:
    """Fit a ridge regression for a numeric label, or a logistic regression for a boolean label.

    Rows with a null label are dropped. If no rows remain, or a boolean label has only one class,
    the returned model's `total()` is 0. The penalty is selected by cross-validation on the
    training rows only.
    """
    labelled_df = df.select(*feature_cols, label.alias("label")).filter(
        "label IS NOT NULL"
    )
    is_binary = dict(labelled_df.dtypes)["label"] == "boolean"
    with cached(
        labelled_df.withColumn("label", F.col("label").cast("double"))
    ) as train_df:
        row_count, label_stddev, *mean_values = train_df.agg(
            F.count("*"),
            F.stddev_pop("label"),
            *(F.zeroifnull(F.avg(name)) for name in feature_cols),
        ).first()
        means = dict(zip(feature_cols, mean_values, strict=True))
        if row_count == 0 or (is_binary and label_stddev == 0):
            return LinearModel(0.0, means, dict.fromkeys(feature_cols, 0.0))
        centred_df = train_df.withColumns(
            {name: _centre_feature(name, means[name]) for name in feature_cols}
        )
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(centred_df)
        penalty = (
            _select_penalty_by_gcv(centred_df, feature_cols, row_count) / row_count
        )
        if is_binary:
            # Log loss has the curvature of squared error scaled by the label variance.
            model = LogisticRegression(regParam=penalty * label_stddev**2).fit(
                assembled_df
            )
        else:
            # MLlib divides this penalty by the label's standard deviation.
            model = LinearRegression(regParam=penalty * label_stddev).fit(assembled_df)
    coefficients = dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(model.intercept, means, coefficients)


def _select_penalty_by_gcv(
    df: DataFrame, feature_cols: Sequence[str], row_count: int
) -> float:
    """Select the penalty by generalised cross-validation, a one-pass leave-one-out estimate."""
    columns = [*feature_cols, "label"]
    covariance_sql = ", ".join(f"covar_pop({x}, {y})" for x in columns for y in columns)
    covariance = np.reshape(
        df.selectExpr(f"array({covariance_sql})").first()[0], (len(columns), -1)
    )
    stddevs = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1))
    gram_matrix = row_count * covariance / np.outer(stddevs, stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
    squared_projections = (eigenvectors.T @ gram_matrix[:-1, -1]) ** 2

    def compute_gcv_error(penalty: float) -> float:
        explained = (
            squared_projections
            * (eigenvalues + 2 * penalty)
            / (eigenvalues + penalty) ** 2
        )
        residual_dof = row_count - 1 - np.sum(eigenvalues / (eigenvalues + penalty))
        return (gram_matrix[-1, -1] - explained.sum()) / max(residual_dof, 1e-9) ** 2

    return min(reversed(_PENALTIES), key=compute_gcv_error)


def _centre_feature(feature: str, mean: float) -> Column:
    return F.zeroifnull(F.col(feature) - mean)
