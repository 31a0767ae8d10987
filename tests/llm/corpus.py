"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï 😀 \x00 \xa0wide  ÀB",
    "two\r\nlines\x0b\x0c",
]

# Column names that collide with the operators' own columns or require quoting.
COLLIDING_COLUMNS = """
    row key id doc lot tag cut scan lines words spans first content identity fingerprint matches
    secrets toxicity clean pool Kept a.b
""".split()


def make_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).capitalize()
        + "."
    )


def make_toxic_text(seed: int) -> str:
    """Generate prose containing two synthetic insults, each a stem with a random suffix."""
    rng = random.Random(-seed)
    words = make_prose(seed, 78).split()
    for stem in rng.choices(["grumble", "snarf", "blorq"], k=2):
        words.insert(rng.randrange(len(words)), stem + rng.choice(SYLLABLES))
    return " ".join(words)


def write_table(data_dir: Path, name: str, **columns: pa.Array) -> str:
    """Write a table as three Parquet files so that it is read as multiple partitions."""
    table = pa.table(columns)
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    part_size = len(table) // 3 + 1
    for part in range(3):
        pq.write_table(
            table.slice(part * part_size, part_size), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def write_documents(
    data_dir: Path, texts: Sequence, ids: Sequence | None = None
) -> str:
    return write_table(
        data_dir,
        "documents",
        doc_id=pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        n_chars=pa.array([len(text or "") for text in texts], pa.int64()),
    )


def make_documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a documents DataFrame with each of the `COLLIDING_COLUMNS` set to its own name."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, "string")})
    )
    return df.repartition(3).select(
        "*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_columns_preserved(df: DataFrame, *replaced: str) -> list:
    """Assert that colliding columns not in `replaced` are unchanged, and return the rows."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in replaced
    )
    return rows


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
