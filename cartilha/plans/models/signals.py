"""Build features for predicting a municipality's next indicator from its history.

Most networks are small, so yearly results are noisy. The models therefore start from a `level`
smoothed with the previous year and learn how much to shrink it toward more stable estimates.
Each feature is the gap, in percentage points, to one of those estimates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import clamp, logistic
from cartilha.functions.clock import next_year_value, previous_year_value
from cartilha.functions.rates import LITERACY_CUTOFF
from cartilha.operators.joins import skew_join_dimension
from cartilha.plans.models.features import compute_score_statistics
from cartilha.plans.silver.directory import with_location_columns
from cartilha.session import materialize

FEATURE_COLUMNS = ("score_pull", "state_pull", "small_sample_pull")

# `level` subtracts this fraction of the year-over-year change net of the state's average change.
_SMOOTHING = 1 / 3

# Valid pupil count at which half of a result's deviation from the state mean is treated as noise.
_HALF_RELIABILITY_SAMPLE_SIZE = 20.0

# Scales the logistic function to approximate the standard normal CDF.
_PROBIT_SCALE = 1.702


def build_yearly_features(
    pupils: DataFrame, directory: DataFrame, year: int
) -> DataFrame:
    """Compute `level`, `reliability` and features per municipality for `year` and `year - 1`.

    Rows without a rate are excluded. `next_indicator` is the label for training and evaluation;
    no other column uses future data.
    """
    rates = _compute_municipal_rates(pupils, year)
    enriched_df = materialize(
        with_location_columns(
            rates, directory, "sigla_uf", "capital_uf", "amazonia_legal"
        )
    )
    state_means = enriched_df.groupBy("ano", "sigla_uf").agg(
        F.avg("result").alias("state_result"), F.avg("change").alias("state_change")
    )
    valid_count = F.expr("qtd_alunos * participation / 100")
    z_score = F.expr(f"try_divide(mean_score - {LITERACY_CUTOFF}, score_spread)")
    excess_change = F.expr("zeroifnull(change - state_change)")
    return (
        skew_join_dimension(
            enriched_df, state_means, ["ano", "sigla_uf"], match_nulls=True
        )
        .withColumn("level", F.col("result") - _SMOOTHING * excess_change)
        .withColumn(
            "reliability", valid_count / (valid_count + _HALF_RELIABILITY_SAMPLE_SIZE)
        )
        .withColumns(
            {
                "score_pull": 100 * logistic(_PROBIT_SCALE * z_score) - F.col("result"),
                "state_pull": F.expr("state_result - level"),
                "small_sample_pull": F.expr(
                    "(state_result - level) * (1 - reliability)"
                ),
            }
        )
        .fillna(0.0, list(FEATURE_COLUMNS))
    )


def _compute_municipal_rates(pupils: DataFrame, year: int) -> DataFrame:
    """Compute rates clamped to [0, 100], since negative weights can push them far out of range."""
    statistics = compute_score_statistics(
        pupils.filter(F.col("ano").between(year - 2, year + 1))
    )
    results = statistics.withColumn(
        "result", clamp(F.col("indicador_alfabetizacao"), 0.0, 100.0)
    )
    municipality_window = Window.partitionBy("id_municipio")
    lag_lead_cols = {
        "change": F.col("result") - previous_year_value("result", municipality_window),
        "next_indicator": next_year_value("result", municipality_window),
    }
    has_recent_result = F.col("ano").between(year - 1, year) & F.isnotnull("result")
    return results.withColumns(lag_lead_cols).filter(has_recent_result)
