"""Export files: Parquet partitioned by ``year=/month=/day=``, or a table containing their rows as JSON."""

import dataclasses
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit, regexp_extract, regexp_replace
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.operators.frames import (
    align_to_schema,
    empty,
    rebalance_for_write,
    spread,
)
from skytally.operators.sizing import broadcast_if_small
from skytally.records.conform import conform_json
from skytally.session import materialize
from skytally.sources.files import Folder
from skytally.sources.parquet_files import (
    LISTING_SCHEMA,
    validate_files,
    listing_columns,
)

_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}

# The leading underscore hides this directory from readers.
_UNPUBLISHED_DIR = "_unpublished"


def day_partition_path(day: date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def parse_export_date(path_col: str = "file_path") -> Column:
    """Parse the partition date from a file path, returning null if the path has no valid date."""
    partition_path = regexp_extract(path_col, r"/year=(\d{4}/month=\d\d/day=\d\d)/", 1)
    return regexp_replace(partition_path, "/[a-z]+=", "-").try_cast("date")


class ExportSource(Protocol):
    """Input source for a load. Passing ``export_date`` restricts reads to that date's partition."""

    def versions(self, export_date: date | None = None) -> DataFrame:
        """Return one ``(file_path, file_size, modified_at)`` row per file."""

    def rows(
        self,
        target_schema: StructType,
        export_date: date | None = None,
        versions: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize the rows of all files, or only ``versions``, each conformed to the schema or marked rejected."""


@dataclasses.dataclass(frozen=True)
class ExportDump:
    """Export files represented as a table, with one ``record_json`` per file row."""

    export_rows: DataFrame

    def on(self, export_date: date | None) -> DataFrame:
        """Return the unparsed rows for ``export_date``, or all rows if it is ``None``."""
        if export_date is None:
            return self.export_rows
        return self.export_rows.filter(
            col("file_path").contains(f"/{day_partition_path(export_date)}/")
        )

    def versions(self, export_date: date | None = None) -> DataFrame:
        return self.on(export_date).select(*schemas.FILE_VERSION.names).distinct()

    def rows(
        self,
        target_schema: StructType,
        export_date: date | None = None,
        versions: DataFrame | None = None,
    ) -> DataFrame:
        df = spread(self.on(export_date))
        if versions is not None:
            df = df.join(
                broadcast_if_small(versions), schemas.FILE_VERSION.names, "left_semi"
            )
        return materialize(conform_json(df, target_schema))


@dataclasses.dataclass(frozen=True)
class ExportFolder:
    """A directory of Parquet export files. Writes use a fixed schema; external files may have any schema."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, export_date: date) -> None:
        """Append records to the ``export_date`` partition, keeping files from earlier runs."""
        self._save(self._laid_out(df, lit(export_date)), "append")

    def prepare(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch to a staging directory that is hidden from readers."""
        align_to_schema(df, schemas.EXPORT_FILE).hint("rebalance").write.parquet(
            f"{self.path}/{_UNPUBLISHED_DIR}/{batch_id}"
        )

    def publish(self, batch_id: str, export_date: date) -> int:
        """Move a batch's unpublished files to the date partition, prefixed with ``batch_id``. Return the file count."""
        export_dir = Folder(self.spark, self.path)
        staging_dir = f"{_UNPUBLISHED_DIR}/{batch_id}"
        file_names = [
            name for name in export_dir.names(staging_dir) if name.endswith(".parquet")
        ]
        for name in file_names:
            export_dir.move(
                f"{staging_dir}/{name}",
                f"{day_partition_path(export_date)}/{batch_id}-{name}",
            )
        return len(file_names)

    def replace(self, df: DataFrame, export_date: Column) -> None:
        """Partition records by ``export_date`` and overwrite only the affected partitions."""
        self._save(self._laid_out(df, export_date), "overwrite")

    def read(self, export_date: date | None = None) -> DataFrame:
        """Read files using the fixed schema plus the ``year``, ``month`` and ``day`` partition columns."""
        schema = schemas.schema(
            schemas.EXPORT_FILE, **dict.fromkeys(_PARTITION_FORMATS, schemas.INT)
        )
        if not self._has_folder(export_date):
            return empty(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(self._root(export_date))
        )

    def versions(self, export_date: date | None = None) -> DataFrame:
        if not self._has_folder(export_date):
            return empty(self.spark, LISTING_SCHEMA)
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load(self._root(export_date)).select(*listing_columns())

    def rows(
        self,
        target_schema: StructType,
        export_date: date | None = None,
        versions: DataFrame | None = None,
    ) -> DataFrame:
        return validate_files(
            self.versions(export_date) if versions is None else versions, target_schema
        )

    def _root(self, export_date: date | None) -> str:
        return (
            self.path
            if export_date is None
            else f"{self.path}/{day_partition_path(export_date)}"
        )

    def _has_folder(self, export_date: date | None) -> bool:
        return Folder(self.spark, self._root(export_date)).exists()

    def _laid_out(self, df: DataFrame, export_date: Column) -> DataFrame:
        partition_cols = {
            name: date_format(export_date, fmt)
            for name, fmt in _PARTITION_FORMATS.items()
        }
        schema = schemas.schema(
            schemas.EXPORT_FILE, **dict.fromkeys(partition_cols, schemas.STRING)
        )
        return rebalance_for_write(
            align_to_schema(df.withColumns(partition_cols), schema), *partition_cols
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, partitionBy=list(_PARTITION_FORMATS))
