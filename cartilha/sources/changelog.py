"""A keyed, merge-on-read Parquet table that supports inserts, updates and deletes.

Plain Parquet has no MERGE, and rewriting a year of pupil records for every batch of submissions
would cause heavy write amplification. Instead, each change set is written as a numbered version
that becomes visible only once it is complete:

    changes/version=N/change_type=inserted|updated|deleted/
    snapshots/version=N/

Reads scan the stored rows and anti-join them against keys updated or deleted in later versions.
Those keys are stored in separate partitions, so Spark can estimate their size and, if they are
small enough to broadcast, avoid shuffling the table.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.operators.joins import null_safe_join, prune_partitions
from cartilha.operators.reshape import create_literal_df
from cartilha.sources import files
from cartilha.sources.lake import read_parquet
from cartilha.sources.schemas import column_names

CHANGE_TYPE = "change_type"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


@dataclass(frozen=True)
class ChangeLog:
    """A versioned table in which updates replace, and deletes remove, earlier rows by key.

    Key comparison is null-safe. A full snapshot is written every `compact_every` versions, so
    readers only have to apply the changes since that snapshot.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_every: int = 50

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._versions("changes"), default=None)

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table by committing `df` as version 0."""
        self.commit(0, df.withColumn(CHANGE_TYPE, F.lit(INSERTED)))

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Write rows with a `change_type` as a version. The latest version may be overwritten."""
        if version < (self.latest() or 0):
            raise ValueError(
                f"{self.folder} is past version {version}; was its progress lost?"
            )
        writer = files.overwrite_writer(changes_df).partitionBy(
            CHANGE_TYPE, *self.partition_by
        )
        writer.parquet(self._path("changes", version))
        if version and version % self.compact_every == 0:
            snapshot_df = self._as_of(version + 1, self._versions("snapshots", version))
            writer = files.overwrite_writer(snapshot_df).partitionBy(*self.partition_by)
            writer.parquet(self._path("snapshots", version))

    def changes(self, version: int, *extra_fields: str) -> DataFrame:
        """Read one version's changes. `extra_fields` declares additional columns as DDL."""
        schema = ", ".join([self.schema, f"{CHANGE_TYPE} string", *extra_fields])
        df = self.spark.read.schema(schema).parquet(self._path("changes", version))
        return df.select(StructType.fromDDL(schema).names)

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Look up rows by key as they were before the given version, using partition pruning."""
        previous_df = self.read(before)
        for column in set(self.partition_by) & set(keys_df.columns):
            previous_df = prune_partitions(previous_df, keys_df, column)
        return null_safe_join(
            previous_df, keys_df.select(*self.keys), self.keys, "semi"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state before the given version."""
        return self._as_of(before, self._versions("snapshots", before))

    def _as_of(self, before: int | None, snapshot_versions: list[int]) -> DataFrame:
        base_version = max(snapshot_versions, default=-1)
        versions = [
            version
            for version in self._versions("changes", before)
            if version > base_version
        ]
        df = self._scan(self._folders(versions, INSERTED, UPDATED)).drop(CHANGE_TYPE)
        if snapshot_versions:
            snapshot_df = read_parquet(
                self.spark, self._path("snapshots", base_version), self.schema
            )
            df = df.unionByName(snapshot_df.withColumn("version", F.lit(base_version)))
        if update_delete_paths := self._folders(versions, UPDATED, DELETED):
            changed_keys_df = (
                self._scan(update_delete_paths)
                .groupBy(*self.keys)
                .agg(F.max("version").alias("_new"))
            )
            df = null_safe_join(
                df, changed_keys_df, self.keys, "anti", F.expr("version < _new")
            )
        return df.selectExpr(*column_names(self.schema))

    def _path(self, subdir: str, version: int | str) -> str:
        return f"{self.folder}/{subdir}/version={version}"

    def _versions(self, subdir: str, before: int | None = None) -> list[int]:
        markers = files.matching(
            self.spark, f"{self._path(subdir, '*')}/{files.SUCCESS_MARKER}"
        )
        versions = (int(re.findall(r"version=(\d+)", marker)[-1]) for marker in markers)
        return sorted(
            version for version in versions if before is None or version < before
        )

    def _folders(self, versions: Sequence[int], *change_types: str) -> list[str]:
        pattern = f"{CHANGE_TYPE}={{{','.join(change_types)}}}"
        return [
            path
            for version in versions
            for path in files.matching(
                self.spark, f"{self._path('changes', version)}/{pattern}"
            )
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {CHANGE_TYPE} string, version bigint"
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/changes"
        )
        return reader.parquet(*paths).selectExpr(*column_names(schema))
