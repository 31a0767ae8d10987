"""Rule-based quality checks for raw tables. `rules` names a TOML file that replaces the defaults."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.clock import previous_year_value
from cartilha.functions.text import read_integer, read_number
from cartilha.operators import profile
from cartilha.operators.reshape import union_with_label, create_literal_df
from cartilha.plans.quality.rules import load_rules_for_tests
from cartilha.sources.lake import Lake

# Expected formats of the foreign keys that reference the directory.
KEY_PATTERNS = {"id_municipio": r"^[0-9]{7}\z", "sigla_uf": r"^[A-Z]{2}\z"}

# The first and last year that the programme plans for.
EXPECTED_YEAR_RANGE = (2020, 2029)


def find_orphan_keys(
    tables: Mapping[str, DataFrame], directory: DataFrame
) -> DataFrame:
    """Find foreign keys missing from the directory. Each table must hold only its key column."""
    keys = union_with_label({name: _unpivot_keys(df) for name, df in tables.items()})
    key_counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
    directory_keys = _unpivot_keys(directory.select(*KEY_PATTERNS)).distinct()
    patterns = F.map_from_arrays(
        F.lit(list(KEY_PATTERNS)), F.lit(list(KEY_PATTERNS.values()))
    )
    is_malformed = ~F.regexp_like("orphan_value", patterns[F.col("column_name")])
    orphans = key_counts.join(directory_keys, directory_keys.columns, "anti")
    return orphans.select(*key_counts.columns, is_malformed.alias("is_malformed"))


def _unpivot_keys(df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "column_name", "orphan_value").dropna()


def count_rows_by_year(
    tables: Mapping[str, DataFrame], expected: DataFrame
) -> DataFrame:
    """Count rows per table and year, with the previous year's count and any `expected_count`."""
    years = union_with_label({name: df.select("ano") for name, df in tables.items()})
    counts = years.groupBy("table_name", "ano").agg(F.count("*").alias("row_count"))
    report = counts.join(expected, ["table_name", "ano"], "left").select(
        *counts.columns,
        previous_year_value("row_count", Window.partitionBy("table_name")).alias(
            "previous_count"
        ),
        F.col("ano").between(*EXPECTED_YEAR_RANGE).eqNullSafe(True).alias("in_range"),
        "expected_count",
        (F.col("row_count") == F.col("expected_count")).alias("passed"),
    )
    return report.orderBy("table_name", F.asc_nulls_last("ano"))


def check_unique_grain(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    rules: str | None = None
) -> DataFrame:
    """Check each raw table for duplicate keys, distinguishing exact duplicates from conflicts."""
    lake = Lake(spark, raw_dir, lake_dir)
    reports = {
        rule.table: profile.profile_key_uniqueness(lake.raw(rule.table), rule.unique)
        for rule in load_rules_for_tests("unique", path=rules)
    }
    return union_with_label(reports).withColumn("passed", F.col("repeated_keys") == 0)


def check_not_null(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    rules: str | None = None
) -> DataFrame:
    """Count nulls and blank strings in the keys and main measures of each raw table."""
    lake = Lake(spark, raw_dir, lake_dir)
    reports = {
        rule.table: profile.count_missing_values(lake.raw(rule.table), rule.not_null)
        for rule in load_rules_for_tests("not_null", path=rules)
    }
    return union_with_label(reports).withColumn("passed", F.col("null_count") == 0)


def check_relationships(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    rules: str | None = None
) -> DataFrame:
    """List municipality IDs and state codes that are missing from the directory.

    Values are compared without normalization, as in the joins. A malformed value, such as an ID
    with a missing digit, indicates an ingestion error rather than a gap in the directory.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    tables = {
        rule.table: lake.raw(rule.table).select(rule.in_directory)
        for rule in load_rules_for_tests("in_directory", path=rules)
    }
    return find_orphan_keys(tables, lake.raw("diretorio_municipio"))


def check_rows_by_year(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    rules: str | None = None
) -> DataFrame:
    """Count rows per raw table and year to detect partial loads and unexpected or missing years."""
    lake = Lake(spark, raw_dir, lake_dir)
    yearly_rules = load_rules_for_tests("has_years", path=rules)
    expected_counts = [
        (rule.table, int(year), count)
        for rule in yearly_rules
        for year, count in rule.expected_rows.items()
    ]
    return count_rows_by_year(
        {rule.table: lake.raw(rule.table) for rule in yearly_rules},
        create_literal_df(
            spark,
            expected_counts,
            "table_name string, ano bigint, expected_count bigint",
        ),
    )


def check_constant_columns(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    rules: str | None = None
) -> DataFrame:
    """Count the distinct values of every column to detect constant columns."""
    lake = Lake(spark, raw_dir, lake_dir)
    reports = {
        rule.table: profile.count_distinct_values(lake.raw(rule.table))
        for rule in load_rules_for_tests("profiled", path=rules)
    }
    return union_with_label(reports).selectExpr(
        "* EXCEPT (only_value)", "distinct_values = 1 AS is_constant", "only_value"
    )


def check_unreadable_values(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    rules: str | None = None
) -> DataFrame:
    """List the unparseable raw values that cleaning converts to null, with their frequencies."""
    lake = Lake(spark, raw_dir, lake_dir)
    reports = {
        rule.table: profile.count_unparseable_values(
            lake.raw(rule.table),
            dict.fromkeys(rule.integers, read_integer)
            | dict.fromkeys(rule.numbers, read_number),
        )
        for rule in load_rules_for_tests("integers", "numbers", path=rules)
    }
    return union_with_label(reports)
