"""The literacy indicator: the weighted share of valid pupils who reach the cut score.

It is stored as three additive measures (pupil count, valid weight, literate weight) until the
final step. Every roll-up therefore pools pupils instead of averaging rates, and can start from
the municipal table rather than from pupil-level records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import percent, round_half_up

# The minimum score on the national scale at which a pupil counts as literate.
LITERACY_CUTOFF = 743.0

SUM_COLUMNS = ("qtd_alunos", "peso_total", "peso_alfabetizados")


def pupil_sum_aggs() -> list[Column]:
    """Return aggregates that compute `SUM_COLUMNS` from cleaned pupil records.

    A non-qualifying pupil contributes 0, so a weight sum is null only if every pupil in the
    group qualifies and has a null weight.
    """
    is_valid = F.col("registro_valido")
    weight = F.col("peso_aluno")
    is_literate = is_valid & F.col("alfabetizado_calculado")
    return [
        F.count("*").alias("qtd_alunos"),
        F.sum(F.when(is_valid, weight).otherwise(0.0)).alias("peso_total"),
        F.sum(F.when(is_literate, weight).otherwise(0.0)).alias("peso_alfabetizados"),
    ]


def rollup_sum_aggs() -> list[Column]:
    """Return aggregates that roll up `SUM_COLUMNS` to a coarser grain."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def rate(
    literate_weight: Column | None = None, total_weight: Column | None = None
) -> Column:
    """Return the rounded indicator, or null without valid weight. Defaults to the row's sums."""
    literate_weight = (
        F.col("peso_alfabetizados") if literate_weight is None else literate_weight
    )
    total_weight = F.col("peso_total") if total_weight is None else total_weight
    return round_half_up(percent(literate_weight, total_weight))


def is_valid_weighted_pupil() -> Column:
    """Check whether a cleaned pupil counts in weighted statistics: valid, with positive weight."""
    return F.col("registro_valido") & (F.col("peso_aluno") > 0)
