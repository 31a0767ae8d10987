"""Declared schemas of the raw tables.

Tables are read with these schemas regardless of the types in their files. IDs are strings to
preserve leading zeros. Flags and metrics read as strings are cast in the silver layer.
"""

PUPIL_COLUMNS = (
    "ano",
    "id_municipio",
    "id_escola",
    "id_aluno",
    "serie",
    "rede",
    "presenca",
    "preenchimento_caderno",
    "alfabetizado",
    "proficiencia",
    "peso_aluno",
)
SUBMISSION_COLUMNS = (*PUPIL_COLUMNS, "ts_submissao")

LEVEL_SHARE_COLUMNS = tuple(f"proporcao_aluno_nivel_{level}" for level in range(9))
PUBLISHED_METRICS = ("taxa_alfabetizacao", "media_portugues", *LEVEL_SHARE_COLUMNS)
CENSUS_METRICS = ("renda_per_capita", "alfabetizacao_adultos", "taxa_urbanizacao")

# Target reports are in wide format, with one column per target year.
TARGET_COLUMN_YEARS = {f"meta_alfabetizacao_{year}": year for year in range(2024, 2031)}


def ddl_fields(data_type: str, *names: str) -> str:
    """Build a DDL schema fragment for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]


_TARGET_METRICS_DDL = ddl_fields(
    "double", "percentual_participacao", *TARGET_COLUMN_YEARS
)

RAW_SCHEMAS = {
    "alunos": f"ano bigint, {ddl_fields('string', *PUPIL_COLUMNS[1:])}",
    "alunos_streaming": f"ano bigint, {ddl_fields('string', *SUBMISSION_COLUMNS[1:])}",
    "mensagens_alunos": """
        id_mensagem bigint, ts_publicacao timestamp_ntz, uf string, ano string, dados string
    """,
    "municipio": f"""
        ano bigint, id_municipio string, serie string, rede string,
        {ddl_fields("string", *PUBLISHED_METRICS)}
    """,
    "uf": """
        ano bigint, sigla_uf string, serie string, rede string, taxa_alfabetizacao string,
        media_portugues string
    """,
    "meta_alfabetizacao_municipio": f"""
        ano bigint, id_municipio string, rede string, taxa_alfabetizacao double,
        nivel_alfabetizacao string, {_TARGET_METRICS_DDL}
    """,
    "meta_alfabetizacao_uf": f"""
        ano bigint, sigla_uf string, rede string, taxa_alfabetizacao double, {_TARGET_METRICS_DDL}
    """,
    "meta_alfabetizacao_brasil": f"""
        ano bigint, rede string, taxa_alfabetizacao double, {_TARGET_METRICS_DDL}
    """,
    "diretorio_municipio": """
        id_municipio string, nome string, sigla_uf string, nome_uf string, nome_regiao string,
        capital_uf int, amazonia_legal int, ddd string
    """,
    "socioeconomico_municipio": ddl_fields("string", "id_municipio", *CENSUS_METRICS),
}
