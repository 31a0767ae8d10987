"""Rounding, percentages and weighted moments."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero.

    The last bits of a floating-point sum depend on row order. Rounding off that error first
    makes exact ties round the same way on every run.
    """
    return F.round(F.round(value, 11), 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if either input is null or the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def rounded_difference(value: Column | str, benchmark: Column | str) -> Column:
    """Return `value - benchmark`, rounded, or null if either is null."""
    return round_half_up(_to_column(value) - _to_column(benchmark))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean aggregate. Excluded rows must have a null weight."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def weighted_sum_of_squares(value: Column, weight: Column) -> Column:
    """Return an aggregate for the weighted sum of squared deviations from the weighted mean.

    Equal to n * (cov(w*x, x) - mean * cov(w, x)). Spark accumulates covariances around running
    means, so this takes one pass and avoids the catastrophic cancellation of subtracting two
    large sums of squares. Excluded rows must have a null weight.
    """
    mean_square = F.covar_pop(weight * value, value) - weighted_mean(
        value, weight
    ) * F.covar_pop(weight, value)
    return F.when(mean_square < 0, 0.0).otherwise(F.count(weight) * mean_square)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range [lower, upper], preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
