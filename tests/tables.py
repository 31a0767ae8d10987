"""Small raw test tables. All pupils, municipalities and malformed strings are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartilha.sources.schemas import (
    CENSUS_METRICS,
    PUBLISHED_METRICS,
    RAW_SCHEMAS,
    TARGET_COLUMN_YEARS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

TOWN, OTHER_TOWN = "1200001", "1200002"


def make_pupil(
    id_aluno: str | None = "1", proficiencia: str | None = "750", **columns
) -> dict:
    """Build a raw pupil row, defaulting to a valid record from a municipal school."""
    return {
        "ano": 2024,
        "id_municipio": TOWN,
        "id_escola": "10000001",
        "id_aluno": id_aluno,
        "serie": "2",
        "rede": "3",
        "presenca": "1",
        "preenchimento_caderno": "1",
        "alfabetizado": "1",
        "proficiencia": proficiencia,
        "peso_aluno": "1",
    } | columns


def make_submission(*pupil_args, at: str = "2024-10-21T08:00:00", **columns) -> dict:
    return make_pupil(*pupil_args, **columns) | {"ts_submissao": at}


def make_message(message_id: int, payload: dict | str, **columns) -> dict:
    return {
        "id_mensagem": message_id,
        "ts_publicacao": datetime(2024, 10, 21, 8, 0, 5),
        "uf": "AC",
        "ano": "2024",
        "dados": payload if isinstance(payload, str) else json.dumps(payload),
    } | columns


def place(id_municipio: str = TOWN, sigla_uf: str | None = "AC", **columns) -> dict:
    return {
        "id_municipio": id_municipio,
        "nome": "Vila",
        "sigla_uf": sigla_uf,
    } | columns


def make_target_report(
    ano: int | None, rede: str | None, targets_by_year: Mapping[int, float], **columns
) -> dict:
    """Build a wide-format target report row for any geographic level."""
    targets = {
        f"meta_alfabetizacao_{year}": value for year, value in targets_by_year.items()
    }
    return (
        {"ano": ano, "rede": rede, "id_municipio": TOWN, "sigla_uf": "AC"}
        | targets
        | columns
    )


def add_file(raw_dir: str | Path, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a raw table's directory."""
    columns = [field.split() for field in RAW_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = Path(raw_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet"
    )


def write_tables(raw_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table in RAW_SCHEMAS:
        add_file(raw_dir, table, tables.get(table, []))
    return str(raw_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all raw tables with many nulls, duplicate keys, ties, and padded or malformed strings."""
    rng = random.Random(seed)
    municipality_ids = [f"120000{i}" for i in range(1, 9)]

    def sample_value(typical_values: Sequence, *edge_cases):
        return rng.choice(
            typical_values if rng.random() < 0.85 else (None, *edge_cases)
        )

    def random_year():
        return sample_value([2023, 2024, 2025], 2019, 2031)

    def random_municipality():
        return sample_value(municipality_ids, "", " 1200001", "120000", "9999999")

    def random_state():
        return sample_value(["AC", "BA", "SP"], "ac", "\tBA\xa0", "XX", "")

    def random_numeric_string(low: int, high: int):
        typical_values = [str(rng.randrange(low * 4, high * 4) / 4)]
        return sample_value(
            typical_values,
            "",
            "NaN",
            "7,5",
            "1e999",
            "0x1F",
            "5d",
            f"\xa0{high} ",
            "+.5e1",
        )

    def random_flag():
        return sample_value(
            ["1"] * 7 + ["0"], " 1 ", "+01", "1.0", "2", "Não", "9" * 20
        )

    def random_pupil():
        return {
            "ano": random_year(),
            "id_municipio": random_municipality(),
            "id_escola": sample_value([f"1000000{i}" for i in range(6)], ""),
            "id_aluno": sample_value([str(rng.randrange(260))], "", " 7"),
            "serie": sample_value(["2"]),
            "rede": sample_value("33333224", "1", "5", "9", " 3", "Municipal"),
            "presenca": random_flag(),
            "preenchimento_caderno": random_flag(),
            "alfabetizado": random_flag(),
            "proficiencia": sample_value(
                [random_numeric_string(660, 840)], "743", "7.43e2", "742.99", "99"
            ),
            "peso_aluno": sample_value([random_numeric_string(1, 3)], "0", "-0.5"),
        }

    def random_timestamp():
        return datetime(2024, 10, 5, 20) + timedelta(seconds=900 * rng.randrange(70))

    def random_submission():
        valid_ts = (
            random_timestamp() + timedelta(seconds=rng.choice([0, 0, 1]))
        ).isoformat()
        malformed = (
            "2024-02-30T10:00:00",
            "2024-10-06 10:00:00",
            "2024-10-06T24:00:00",
            f"{valid_ts} ",
        )
        submitted_at = sample_value([valid_ts], *malformed) or ""
        return random_pupil() | {
            "ano": rng.choice([2024, 2025]),
            "ts_submissao": submitted_at,
        }

    def random_message(message_id: int):
        fields = random_submission() | {
            "ano": sample_value([2024, 2025, "2025"], " 2024", 2025.5, "dois")
        }
        fields |= rng.choice(
            [{}, {"proficiencia": 801.25}, {"observacao": {"ano": 2024}}]
        )
        text = json.dumps(
            dict(rng.sample(sorted(fields.items()), k=len(fields) - message_id % 2))
        )
        payload = (
            sample_value(
                [text], text[:-5], f"[{text}]", f"{text} x", "{}", "null", "teste"
            )
            or ""
        )
        published_at = random_timestamp() + timedelta(milliseconds=rng.choice([0, 999]))
        return make_message(
            message_id, payload, ts_publicacao=published_at, uf=random_state()
        )

    def random_published_result():
        network = sample_value("02334556", "1", "9")
        keys = {
            "ano": random_year(),
            "id_municipio": random_municipality(),
            "sigla_uf": random_state(),
            "rede": network,
        }
        metrics = {name: random_numeric_string(0, 100) for name in PUBLISHED_METRICS}
        return keys | metrics | {"serie": sample_value(["2"], "02", "2º")}

    def random_target_report(*labels: str):
        targets = {
            target_year: sample_value([rng.randrange(120, 360) / 4], float("nan"), 50.0)
            for target_year in TARGET_COLUMN_YEARS.values()
        }
        network = sample_value(
            labels, " MUNICIPAL\t", "3", "pública", "Privada", "federal"
        )
        return make_target_report(
            random_year(),
            network,
            targets,
            id_municipio=random_municipality(),
            sigla_uf=random_state(),
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(all_rows, k=len(all_rows))

    regions = (
        [("AC", "Norte")] * 3 + [("BA", "Nordeste")] * 2 + [(None, None), ("SP", None)]
    )
    directory = [
        place(
            municipality_id,
            state,
            nome_regiao=region,
            capital_uf=i % 2,
            amazonia_legal=i // 4,
        )
        for i, (municipality_id, (state, region)) in enumerate(
            zip(municipality_ids, regions, strict=False)
        )
    ]
    state_network_labels = ("Pública", "Pública", "Municipal")
    tables = {
        "alunos": [random_pupil() for _ in range(900)],
        "alunos_streaming": [random_submission() for _ in range(320)],
        "mensagens_alunos": [random_message(message_id) for message_id in range(160)],
        "municipio": [random_published_result() for _ in range(140)],
        "uf": [random_published_result() for _ in range(70)],
        "meta_alfabetizacao_municipio": [
            random_target_report("Municipal", "Estadual") for _ in range(70)
        ],
        "meta_alfabetizacao_uf": [
            random_target_report(*state_network_labels) for _ in range(20)
        ],
        "meta_alfabetizacao_brasil": [
            random_target_report("Pública", "Estadual") for _ in range(6)
        ],
        "diretorio_municipio": [*directory, place("1300000", "AM", nome=None)],
    }
    tables = {name: with_duplicates(rows) for name, rows in tables.items()}
    incomes = ["400", "400", " 900 ", "1e3", "0", "7,5", "2500", None]
    census = [
        dict(
            zip(
                ("id_municipio", *CENSUS_METRICS),
                (municipality_id, income, str(70 + i**2), "50"),
            )
        )
        for i, (municipality_id, income) in enumerate(
            zip(municipality_ids, incomes, strict=True)
        )
    ]
    return tables | {"socioeconomico_municipio": with_duplicates(census)}
