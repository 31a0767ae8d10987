"""The registry of batch sources. `registry.toml` is the default and explains the format."""

import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

from cartilha.sources.raw import RawTables


@dataclass(frozen=True)
class Source:
    """A source table to ingest into the raw layer."""

    name: str
    partition_column: str | None = None
    table: str | None = None
    skip: bool = False
    keep_history: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"{self.name!r} can't name both a folder and a catalog table"
            )

    def read(self, raw_tables: RawTables) -> DataFrame:
        """Read all source columns, using the catalog schema or the merged Parquet schema.

        This supports schema evolution: new columns are ingested even if only newer files have them.
        """
        if self.table:
            return raw_tables.spark.table(self.table)
        return raw_tables.spark.read.parquet(
            raw_tables.path(self.name), mergeSchema=True
        )


def load_active_sources(registry_path: str | None = None) -> dict[str, Source]:
    """Load sources not marked `skip`, keyed by name, from a TOML file or the default registry."""
    registry_file = (
        Path(registry_path)
        if registry_path
        else resources.files(__package__) / "registry.toml"
    )
    entries = tomllib.loads(registry_file.read_text(encoding="utf-8"))["sources"]
    sources = (Source(name, **settings) for name, settings in entries.items())
    active_sources = {source.name: source for source in sources if not source.skip}
    if not active_sources:
        raise ValueError(f"{registry_file} leaves no source to read")
    return active_sources
