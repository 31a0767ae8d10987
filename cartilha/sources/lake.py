"""Data lake access: read raw tables and store derived tables by layer."""

from __future__ import annotations

import copy
import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.session import new_scratch_path
from cartilha.sources import files
from cartilha.sources.raw import RawTables
from cartilha.sources.schemas import column_names

log = logging.getLogger(__name__)

# Sidecar file with the fingerprints of the raw tables that a table was derived from.
INPUTS_MANIFEST = "_inputs.json"


@dataclass(frozen=True)
class Table:
    """Definition of a derived table: its location, schema, transformation and storage layout."""

    layer: str
    name: str
    schema: str
    derive: Callable[[Lake], DataFrame]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)


class Lake:
    """Reads raw tables from `raw_dir` and stores derived tables at `lake_dir/LAYER/NAME`.

    Without a `lake_dir`, tables are written to a new directory under `spark.checkpoint.dir`, which
    suits one-off runs. Set `lake_dir` to share tables between jobs and to resume streams. A stored
    table is reused only while its raw input files are unchanged, so results do not depend on job
    order. Each instance caches input fingerprints on first access.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, lake_dir: str | None = None
    ) -> None:
        # Resolve this even when `lake_dir` is set, to fail fast if a cluster has no checkpoint dir.
        scratch_path = new_scratch_path(spark)
        self.spark = spark
        self.sources = RawTables(spark, str(raw_dir))
        self.root = str(lake_dir) if lake_dir else scratch_path
        self._is_lasting = bool(lake_dir)
        self._inputs: dict[str, str | None] | None = None

    def path(self, *path_parts: str) -> str:
        return "/".join([self.root, *path_parts])

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        if self._inputs is not None:
            self._inputs[name] = self.sources.fingerprint(name)
        return self.sources.read(name)

    def release(self, table: Table, source_name: str) -> str:
        """Return the fingerprint of the raw table version that `get(table)` currently reflects."""
        return self.sources.fingerprint(source_name) or self._stored_inputs(table).get(
            source_name, "none"
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table is stored and up to date. Missing sources don't make it stale."""
        self.settle(table.layer, table.name)
        return files.is_complete(
            self.spark, self.path(table.layer, table.name)
        ) and all(
            self.sources.fingerprint(name) in (stored_fingerprint, None)
            for name, stored_fingerprint in self._stored_inputs(table).items()
        )

    def stored(self, table: Table) -> DataFrame:
        """Read the stored table, even if its sources have changed since it was written."""
        if self._inputs is not None:
            self._inputs |= self._stored_inputs(table)
        return read_parquet(
            self.spark, self.path(table.layer, table.name), table.schema
        )

    def get(self, table: Table) -> DataFrame:
        """Read the stored table if it is up to date; otherwise derive it without writing it."""
        return self.stored(table) if self.holds(table) else self._derive(table)

    def ensure(self, table: Table) -> DataFrame:
        """Read the stored table, rebuilding it first if it is missing or stale."""
        return self.stored(table) if self.holds(table) else self.rebuild(table)

    def rebuild(self, table: Table) -> DataFrame:
        """Derive the table, replace any stored version and read it back."""
        start_time = time.monotonic()
        tracking_lake = copy.copy(self)
        tracking_lake._inputs = {} if self._is_lasting else None
        df = tracking_lake._derive(table)
        if table.cluster_by:
            df = _cluster_by_range(df, [*table.partition_by, *table.cluster_by])

        def write_table(output_path: str) -> None:
            with files.without_write_sort(
                df, () if table.cluster_by else table.partition_by
            ) as output_df:
                files.overwrite_writer(output_df).partitionBy(
                    *table.partition_by
                ).parquet(output_path)
            if inputs := tracking_lake._inputs:
                files.write_text_file(
                    self.spark, f"{output_path}/{INPUTS_MANIFEST}", json.dumps(inputs)
                )

        self.replace(write_table, table.layer, table.name)
        log.info(
            "stored %s/%s in %.1f s",
            table.layer,
            table.name,
            time.monotonic() - start_time,
        )
        return self.stored(table)

    def store(self, df: DataFrame, *path_parts: str) -> DataFrame:
        """Overwrite an output that no downstream job depends on, and read it back."""
        self.replace(files.overwrite_writer(df).parquet, *path_parts)
        return self.spark.read.schema(df.schema).parquet(self.path(*path_parts))

    def replace(self, write_fn: Callable[[str], None], *path_parts: str) -> None:
        """Replace a directory with the output of `write_fn`, only after the write completes."""
        files.replace_folder(
            self.spark, self.path(*path_parts), self.workspace(*path_parts), write_fn
        )
        self.refresh_names(*path_parts)

    def settle(self, *path_parts: str) -> None:
        """Finish a directory replacement that was interrupted before its final rename."""
        files.finish_folder_replacement(
            self.spark, self.path(*path_parts), self.workspace(*path_parts)
        )

    def workspace(self, *path_parts: str) -> str:
        """Return the path that holds a directory's staged and archived versions."""
        return self.path("_versions", *path_parts)

    def note_name(self, table_name: str, *path_parts: str) -> None:
        """Write a marker file recording that a catalog table points to a directory."""
        files.write_text_file(
            self.spark, self.path("_names", *path_parts, table_name), ""
        )

    def refresh_names(self, *path_parts: str) -> None:
        """Refresh the cached file listings of the catalog tables that point to a directory."""
        for marker in files.matching(self.spark, self.path("_names", *path_parts, "*")):
            if self.spark.catalog.tableExists(table_name := marker.rpartition("/")[2]):
                self.spark.catalog.refreshTable(table_name)

    def _derive(self, table: Table) -> DataFrame:
        return table.derive(self).selectExpr(*table.columns)

    def _stored_inputs(self, table: Table) -> dict[str, str]:
        manifest = files.read_text_file(
            self.spark, self.path(table.layer, table.name, INPUTS_MANIFEST)
        )
        return json.loads(manifest or "{}")


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, keeping its column order even for partition columns."""
    return spark.read.schema(schema).parquet(path).selectExpr(*column_names(schema))


def _cluster_by_range(df: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Range-partition and sort by key. The row hash spreads a hot key across multiple files."""
    return df.repartitionByRange(*sort_keys, F.hash(*df.columns)).sortWithinPartitions(
        *sort_keys
    )
