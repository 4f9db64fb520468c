"""Catalog tables created on demand. Schema evolution adds nullable columns, but never drops or retypes any."""

import dataclasses
import logging
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from skytally.functions.columns import quote_name, quote_text
from skytally.functions.type_families import family_of, spark_type
from skytally.session import collect_bounded
from skytally.sources.files import Folder
from skytally.sources.tables import PartitionValue, StoredTable

log = logging.getLogger(__name__)

MAX_COLUMNS = 10_000

# Field metadata key for the unquoted default value, used for rows written without the column.
DEFAULT_TEXT_KEY = "default_text"


@dataclasses.dataclass(frozen=True)
class SchemaChanges:
    """Changes applied by ``ensure``, and schema differences that need manual resolution.

    ``found`` maps the lowercase name of each pre-existing column to its type family.
    """

    created: bool = False
    added: tuple[str, ...] = ()
    blocked: tuple[str, ...] = ()
    mismatched: tuple[str, ...] = ()
    found: Mapping[str, str] = dataclasses.field(
        default_factory=dict, compare=False, repr=False
    )

    def verdict(self, column: str) -> str:
        columns_by_status = {
            "addable": self.added,
            "blocked": self.blocked,
            "mismatched": self.mismatched,
        }
        return next(
            (
                status
                for status, columns in columns_by_status.items()
                if column in columns
            ),
            "fine",
        )


def build_expected_schema(expected_columns_df: DataFrame) -> StructType:
    """Build a schema from ``(column_name, column_no, type_family, is_nullable, default_text)`` rows."""
    rows = collect_bounded(expected_columns_df, MAX_COLUMNS, "wanted columns")
    return StructType(
        [
            StructField(
                row.column_name,
                spark_type(row.type_family),
                row.is_nullable,
                (
                    {}
                    if row.default_text is None
                    else {DEFAULT_TEXT_KEY: row.default_text}
                ),
            )
            for row in sorted(rows, key=lambda row: (row.column_no, row.column_name))
        ]
    )


def default_sql(field: StructField) -> str | None:
    """Return the field's default as a SQL expression cast to its type, or ``None`` if it has no default."""
    if DEFAULT_TEXT_KEY not in field.metadata:
        return None
    return f"CAST({quote_text(field.metadata[DEFAULT_TEXT_KEY])} AS {field.dataType.simpleString()})"


def _column_ddl(field: StructField) -> str:
    parts = [quote_name(field.name), field.dataType.simpleString()]
    if not field.nullable:
        parts.append("NOT NULL")
    if default := default_sql(field) or field.metadata.get("CURRENT_DEFAULT"):
        parts.append(f"DEFAULT {default}")
    return " ".join(parts)


@dataclasses.dataclass(frozen=True, kw_only=True)
class CatalogTable(StoredTable):
    """A stored table registered in the catalog as ``namespace.table``. ``columns`` is the expected schema."""

    name: str

    def ensure(self) -> SchemaChanges:
        """Create the table if it does not exist, otherwise add any missing nullable columns.

        No files are rewritten: existing rows return an added column's default. Missing non-nullable columns
        and type mismatches are only reported. A table that exists on disk but not in the catalog is
        registered and treated as an existing table.
        """
        if not self.spark.catalog.tableExists(self.name):
            disk_schema = self._schema_on_disk()
            self._register(disk_schema or super().stored_schema())
            if disk_schema is None:
                self._note_schema()
                return SchemaChanges(created=True)

        type_families = {
            field.name.lower(): family_of(field.dataType)
            for field in self.stored_schema()
        }
        missing_fields = [
            field for field in self.columns if field.name.lower() not in type_families
        ]
        new_fields = [field for field in missing_fields if field.nullable]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD COLUMNS ({', '.join(map(_column_ddl, new_fields))})"
            )
            self._note_schema()
        changes = SchemaChanges(
            added=tuple(field.name for field in new_fields),
            blocked=tuple(field.name for field in missing_fields if not field.nullable),
            mismatched=tuple(
                field.name
                for field in self.columns
                if field not in missing_fields
                and type_families[field.name.lower()] != family_of(field.dataType)
            ),
            found=type_families,
        )
        if changes.blocked or changes.mismatched:
            log.warning("%s differs from its wanted schema: %s", self.name, changes)
        return changes

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return super().read(partitions)
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self.in_partitions(partitions))

    def mend(self) -> bool:
        recovered = super().mend()
        if recovered and self.spark.catalog.tableExists(self.name):
            self.spark.catalog.recoverPartitions(self.name)
        return recovered

    def stored_schema(self) -> StructType:
        if self.spark.catalog.tableExists(self.name):
            return self.spark.table(self.name).schema
        return self._schema_on_disk() or super().stored_schema()

    @property
    def _sql_name(self) -> str:
        return ".".join(map(quote_name, self.name.split(".")))

    def _note_schema(self) -> None:
        """Write the schema and defaults to a sidecar file. Schemas only grow, so no version is overwritten."""
        schema = self.stored_schema()
        Folder(self.spark, self.path).write_note(
            f"_schema_{len(schema):05d}.json", schema.jsonValue()
        )

    def _schema_on_disk(self) -> StructType | None:
        """Return the latest sidecar schema, falling back to the data files' schema, or ``None`` if neither exists."""
        table_dir = Folder(self.spark, self.path)
        for file_name in sorted(table_dir.newest_first("_schema_*.json"), reverse=True):
            if schema_json := table_dir.read_note(file_name):
                return StructType.fromJson(schema_json)
        try:
            return (
                self.spark.read.parquet(self.path, mergeSchema=True).schema
                if table_dir.exists()
                else None
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _register(self, schema: StructType) -> None:
        if namespace := self._sql_name.rpartition(".")[0]:
            namespace_path = f"{self.path.rstrip('/').rpartition('/')[0]}/{self.name.split('.')[-2]}.db"
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quote_text(namespace_path)}"
            )
        path_exists = Folder(self.spark, self.path).exists()
        partition_ddl = (
            f"PARTITIONED BY ({quote_name(self.partitioning.column)})"
            if self.partitioning
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._sql_name} ({', '.join(map(_column_ddl, schema))}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_ddl} LOCATION {quote_text(self.path)}"
        )
        if path_exists and self.partitioning:
            self.spark.catalog.recoverPartitions(self.name)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        self.ensure()
        return super()._laid_out(rows)

    def _save(self, rows: DataFrame, mode: str) -> None:
        rows.write.insertInto(self.name, overwrite=mode == "overwrite")
