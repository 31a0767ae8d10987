"""Tests comparing sketches, resampling and raking with brute-force reference implementations."""

from itertools import product

from itertools import product

import numpy as np
import pandas as pd
import pytest

from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.operators.quantiles import weighted_quantiles
from cartilha.operators.resampling import bootstrap_sums
from cartilha.plans.analysis.calibration import calibrate_weights
from cartilha.plans.analysis.reach import approx_distinct_counts
from cartilha.plans.analysis.scores import approx_score_quantiles
from cartilha.plans.analysis.uncertainty import bootstrap_indicator_interval
from tests.comparison import assert_same_rows, to_sorted_tuples, run_sql

pytestmark = pytest.mark.side_by_side

WEIGHTED_PUPILS_SQL = (
    "FROM placed_pupils WHERE registro_valido AND ano IS NOT NULL AND peso_aluno > 0"
)

on_sample_and_edge_case_tables = pytest.mark.parametrize("tables", ["sf0.01", "odd"])


def assert_quantile(estimate, percentile, values, weights, rank_error=0.005):
    values = np.array(values)
    shares = np.array(weights) / sum(weights)
    assert shares[values <= estimate].sum() >= percentile / 100 - 1e-9
    assert shares[values < estimate].sum() <= percentile / 100 + rank_error
    assert estimate in values


@on_sample_and_edge_case_tables
def test_score_quantiles_are_within_rank_error(spark, raw_dirs, tables):
    raw_dir = raw_dirs[tables]
    sql = f"""
        SELECT ano, sigla_uf, rede, list(proficiencia), list(peso_aluno) {WEIGHTED_PUPILS_SQL}
        AND proficiencia IS NOT NULL AND rede IN ('1', '2', '3', '4') GROUP BY ALL
    """
    groups = {row[:3]: row[3:] for row in run_sql(raw_dir, sql).fetchall()}
    quantiles = approx_score_quantiles(spark, raw_dir).collect()
    assert len(quantiles) == len({row[:4] for row in quantiles}) == 5 * len(groups)
    for row in quantiles:
        scores, weights = groups[row[:3]]
        assert row.pupils == len(scores)
        assert_quantile(row.score, row.percentile, scores, weights)


def test_compressed_group_quantiles_are_within_rank_error_with_skewed_weights(spark):
    df = spark.range(20_000).selectExpr(
        "1 AS k", "if(id % 3 = 0, 2D, exp(5 * randn(1))) AS x", "exp(2 * randn(2)) AS w"
    )
    _, values, weights = zip(*df.collect(), strict=True)
    quantiles = weighted_quantiles(
        df, ["k"], "x", "w", range(5, 101, 5), rank_error=0.02
    ).collect()
    assert len(quantiles) == 20
    for row in quantiles:
        assert_quantile(row.x, row.percentile, values, weights, rank_error=0.02)


@on_sample_and_edge_case_tables
def test_distinct_counts_are_within_five_percent(spark, raw_dirs, tables):
    raw_dir = raw_dirs[tables]
    sql = """
        SELECT ['state_year', 'year', 'all'][grouping(ano) + grouping(sigla_uf) + 1], ano, sigla_uf,
            count(*), count(DISTINCT id_aluno), count(DISTINCT id_escola),
            count(DISTINCT id_municipio)
        FROM (FROM alunos UNION ALL BY NAME FROM alunos_streaming)
        LEFT JOIN silver_directory USING (id_municipio)
        WHERE ano IS NOT NULL GROUP BY ROLLUP (ano, sigla_uf)
    """
    exact_counts = to_sorted_tuples(run_sql(raw_dir, sql).fetchall())
    for actual, expected in zip(
        to_sorted_tuples(approx_distinct_counts(spark, raw_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def reference_bootstrap_rates(literate, total):
    """Return the rate of every possible resample, or of 40,000 random ones if there are too many."""
    size = len(total)
    if size <= 6:
        draws = np.array(list(product(range(size), repeat=size)))
    else:
        draws = np.random.default_rng(5).integers(size, size=(40_000, size))
    return (
        100 * np.array(literate)[draws].sum(axis=1) / np.array(total)[draws].sum(axis=1)
    )


@on_sample_and_edge_case_tables
def test_confidence_intervals_are_close_to_reference_bootstrap(spark, raw_dirs, tables):
    raw_dir = raw_dirs[tables]
    sql = f"""
        SELECT ano, sigla_uf, list(literate), list(total) FROM (
            SELECT ano, sigla_uf, id_escola, sum(peso_alfabetizados) AS literate,
                sum(peso_total) AS total
            {WEIGHTED_PUPILS_SQL} AND id_escola IS NOT NULL AND rede IN ('2', '3') GROUP BY ALL
        ) GROUP BY ALL
    """
    groups = {row[:2]: row[2:] for row in run_sql(raw_dir, sql).fetchall()}
    intervals = bootstrap_indicator_interval(spark, raw_dir).collect()
    assert len(intervals) == len(groups)
    for row in intervals:
        literate, total = groups[row[:2]]
        assert row.schools == len(total)
        assert row.rate == pytest.approx(100 * sum(literate) / sum(total), abs=0.00501)
        if row.schools == 1:
            assert row.lower_limit is None and row.upper_limit is None
            continue
        reference_rates = reference_bootstrap_rates(literate, total)
        bounds = np.percentile(
            reference_rates, [0.5, 6, 94, 99.5], method="inverted_cdf"
        )
        assert bounds[0] - 0.01 <= row.lower_limit <= bounds[1] + 0.01
        assert bounds[2] - 0.01 <= row.upper_limit <= bounds[3] + 0.01


def test_resampling_in_blocks_preserves_variance_and_is_partition_independent(spark):
    units_df = spark.range(3000).selectExpr(
        "bigint(NULL) AS k",
        "id",
        "3000 AS size",
        "1D AS draws",
        "pow(id / 3000, 4) AS x",
    )

    def resample(df):
        return bootstrap_sums(
            df, ["k"], "id", "size", ["draws", "x"], 2000, 7, block_size=200
        )

    sums = resample(units_df).toPandas()
    values = units_df.toPandas().x
    assert sums.draws.tolist() == [3000] * 2000
    assert sums.x.mean() == pytest.approx(values.sum(), rel=0.005)
    assert sums.x.std() == pytest.approx(values.std() * 3000**0.5, rel=0.05)
    assert_same_rows(resample(units_df.repartition(7)), resample(units_df))


@pytest.mark.parametrize("block_size", [1, 2, 1000])
def test_resampling_matches_exact_distribution_at_any_block_size(spark, block_size):
    # Each unit is a distinct power of ten, so each digit of the sum is one unit's draw count.
    units_df = spark.range(4).selectExpr(
        "'k' AS k", "id", "4 AS size", "pow(10, id) AS digit"
    )
    sums = bootstrap_sums(
        units_df, ["k"], "id", "size", ["digit"], 40_000, 1, block_size
    ).toPandas()
    reference_sums = pd.Series(map(sum, product([1.0, 10.0, 100.0, 1000.0], repeat=4)))
    frequencies = sums.digit.value_counts(normalize=True).to_dict()
    assert frequencies == pytest.approx(
        reference_sums.value_counts(normalize=True).to_dict(), abs=0.005
    )


def test_nearest_neighbours_match_brute_force_on_clusters_duplicates_and_outliers(
    spark,
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(5)
    clusters = (
        rng.normal(0, 1, (150, 2)),
        rng.normal(3, 1e-7, (60, 2)),
        np.ones((90, 2)),
    )
    points = np.concatenate([*clusters, rng.integers(-9, -5, (40, 2)), [[1e4, -1e4]]])
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=["x", "y"]).reset_index()
    )
    neighbours_df = find_nearest_neighbours(points_df, "index", ["x", "y"], 4).select(
        "index", "rank", "neighbour"
    )
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :4]
    assert_same_rows(
        neighbours_df,
        [
            (index, rank + 1, neighbour)
            for (index, rank), neighbour in np.ndenumerate(nearest)
        ],
    )


@on_sample_and_edge_case_tables
def test_calibration_matches_reference_raking_per_cell(spark, raw_dirs, tables):
    raw_dir = raw_dirs[tables]
    sql = """
        SELECT ano, id_municipio, rede, qtd_alunos, peso_total, peso_total AS weight
        FROM silver_indicator
        WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IN ('1', '2', '3', '4')
            AND peso_total > 0
    """
    cells = run_sql(raw_dir, sql).df()
    for margin in ["id_municipio", "rede"] * 20:
        sums = cells.groupby(["ano", margin])[["qtd_alunos", "weight"]].transform("sum")
        cells["weight"] *= sums.qtd_alunos / sums.weight
    cells["factor"] = cells.weight / cells.peso_total
    assert_same_rows(calibrate_weights(spark, raw_dir), cells.itertuples(index=False))
