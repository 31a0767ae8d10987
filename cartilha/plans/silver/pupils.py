"""Cleaned pupils: one typed row per pupil and year, flagged for validity and literacy."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.rates import LITERACY_CUTOFF
from cartilha.functions.text import read_flag, read_number
from cartilha.operators.ranking import deduplicate_mostly_unique, deduplicate_by_key
from cartilha.sources.lake import Lake, Table

PUPIL_KEY = ("id_aluno", "ano")
SCORE_COLUMN = "proficiencia"
FLAG_COLUMNS = ("presenca", "preenchimento_caderno", "alfabetizado")

# Score ties are broken by the lowest raw string value, column by column. The list covers every
# other column, so deduplication is deterministic regardless of input order.
TIE_BREAKERS = (
    "id_municipio",
    "id_escola",
    "rede",
    "presenca",
    "preenchimento_caderno",
    "alfabetizado",
    "peso_aluno",
    "serie",
)


def cast_score(raw_df: DataFrame) -> DataFrame:
    """Cast the score to a number for ranking; as strings, 99 would rank above 743."""
    return raw_df.withColumn(SCORE_COLUMN, read_number(SCORE_COLUMN))


def cast_pupils(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Convert `cast_score` output to the cleaned pupil schema, followed by `extra_columns`.

    A result is valid if the pupil was present and filled in the booklet. Rows that are invalid,
    or whose validity is unknown, are flagged rather than dropped so that they can be audited.
    """
    flags = {name: read_flag(name) for name in FLAG_COLUMNS}
    typed = df.withColumns(flags | {"peso_aluno": read_number("peso_aluno")})
    flagged = typed.selectExpr(
        "*",
        "alfabetizado IS TRUE AS alfabetizado_original",
        f"{SCORE_COLUMN} >= {LITERACY_CUTOFF} AS alfabetizado_calculado",
        "presenca AND preenchimento_caderno AS registro_valido",
    )
    return flagged.selectExpr(*PUPILS.columns, *extra_columns)


def clean_pupils(raw_df: DataFrame, last_tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by pupil and year, keeping the highest-scoring row, and cast its columns.

    Columns in `last_tie_breakers` break any remaining ties and are included in the output.
    """
    deduplicated = deduplicate_by_key(
        cast_score(raw_df),
        PUPIL_KEY,
        [SCORE_COLUMN],
        [*TIE_BREAKERS, *last_tie_breakers],
    )
    return cast_pupils(deduplicated, last_tie_breakers)


def clean_batch_pupils(raw_df: DataFrame) -> DataFrame:
    """Clean pupils like `clean_pupils`, optimized for a stored batch table with few duplicates."""
    return cast_pupils(
        deduplicate_mostly_unique(
            cast_score(raw_df), PUPIL_KEY, [SCORE_COLUMN], TIE_BREAKERS
        )
    )


def filter_by_networks(df: DataFrame, network_codes: Iterable[str]) -> DataFrame:
    """Filter pupil records or aggregates to rows with a non-null year and one of the networks."""
    return df.filter(F.col("ano").isNotNull() & F.col("rede").isin(*network_codes))


PUPILS = Table(
    "silver",
    "alunos_tratados",
    """
    ano bigint, id_municipio string, id_escola string, id_aluno string, serie string,
    rede string, presenca boolean, preenchimento_caderno boolean, alfabetizado_original boolean,
    proficiencia double, alfabetizado_calculado boolean, peso_aluno double,
    registro_valido boolean
    """,
    lambda lake: clean_batch_pupils(lake.raw("alunos")),
    partition_by=("ano",),
)


def silver_pupils(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the highest-scoring row for each pupil and year, typed and flagged."""
    return Lake(spark, raw_dir, lake_dir).rebuild(PUPILS)
