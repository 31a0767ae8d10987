"""Read raw tables with their declared schemas, regardless of the types stored in their files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from cartilha.sources import files
from cartilha.sources.schemas import RAW_SCHEMAS

CATALOG_PREFIX = "catalog:"

# Disable partition discovery for the topic: its subdirectories only separate published batches.
READ_OPTIONS = {"mensagens_alunos": {"recursiveFileLookup": "true"}}


class RawTables:
    """Reads raw tables from a directory, or from a database given as `catalog:DATABASE`.

    Schemas and fingerprints are cached, so an instance should not be reused across jobs.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.home = spark, location
        self.database = (
            location.removeprefix(CATALOG_PREFIX)
            if location.startswith(CATALOG_PREFIX)
            else ""
        )
        self._schemas: dict[str, StructType] = {}
        self._fingerprints: dict[str, str | None] = {}

    def path(self, name: str) -> str:
        if not self.database:
            return files.resolve_table_path(self.spark, self.home, name)
        metadata_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.database}.{name}")
        return metadata_df.filter("col_name = 'Location'").first().data_type

    def read(self, name: str) -> DataFrame:
        if self.database:
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
            return cast_to_raw_schema(self.spark.table(f"{self.database}.{name}"), name)
        reader = self.spark.read.schema(self.stored_schema(name))
        return cast_to_raw_schema(
            reader.parquet(self.path(name), **READ_OPTIONS.get(name, {})), name
        )

    def stored_schema(self, name: str) -> StructType:
        """Return the declared columns with the types inferred from the table's first file."""
        if name not in self._schemas:
            inferred_fields = {field.name: field for field in self.discovered(name)}
            # Partition paths don't encode the year's integer width, or its type when it is null.
            year_type = (
                inferred_fields["ano"].dataType
                if "ano" in inferred_fields
                else StringType()
            )
            if not isinstance(year_type, StringType | FractionalType):
                del inferred_fields["ano"]
            declared_schema = StructType.fromDDL(RAW_SCHEMAS[name])
            self._schemas[name] = StructType(
                [inferred_fields.get(field.name, field) for field in declared_schema]
            )
        return self._schemas[name]

    def fingerprint(self, name: str) -> str | None:
        """Return the cached fingerprint of the table's files, or None if the table is missing."""
        if name not in self._fingerprints:
            self._fingerprints[name] = files.fingerprint(self.spark, self.path(name))
        return self._fingerprints[name]

    def discovered(self, name: str, **options: bool) -> StructType:
        """Infer the table's schema, including partition columns. It is empty if no files exist."""
        try:
            reader = self.spark.read.options(**READ_OPTIONS.get(name, {}), **options)
            return reader.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()


def cast_to_raw_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast to a raw table's declared schema. String casts drop a zero fraction: 3.0 becomes '3'."""
    source_types = {field.name: field.dataType for field in df.schema}

    def build_cast_expr(column: str, target_type: DataType) -> str:
        if source_types.get(column) == target_type:
            return column
        expr = f"try_cast({column if column in source_types else 'NULL'} AS {target_type.simpleString()})"
        if isinstance(source_types.get(column), FractionalType) and isinstance(
            target_type, StringType
        ):
            expr = f"regexp_replace({expr}, '[.]0+$', '')"
        return f"{expr} AS {column}"

    declared_schema = StructType.fromDDL(RAW_SCHEMAS[name])
    return df.selectExpr(
        *(build_cast_expr(field.name, field.dataType) for field in declared_schema)
    )
