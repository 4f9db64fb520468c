"""Parquet tables with a declared schema, updated by appending or by overwriting whole partitions.

Each table assumes a single writer. Spark commits a write only after all its tasks succeed, so executor
loss leaves no partial output. Partitions are then swapped one at a time. An interrupted write therefore
leaves each partition either old or new, and every job is designed to complete the remaining work on rerun.
"""

import dataclasses
import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from itertools import accumulate
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, nvl, pmod
from pyspark.sql.types import DataType, StructType

from skytally import schemas
from skytally.functions.job_keys import key_date
from skytally.functions.times import plausible_date
from skytally.operators.frames import (
    align_to_schema,
    empty,
    rebalance_for_write,
    row_hash,
)
from skytally.session import setting
from skytally.sources.files import Folder

log = logging.getLogger(__name__)

PartitionValue = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark stages rewritten partitions here until it commits them.
_STAGED_PARTITION_GLOB = ".spark-staging-*/*=*"
# With this setting, a task sorts its rows only if it encounters a second partition.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "2"


@dataclasses.dataclass(frozen=True)
class Partitioning:
    """A table's partition column, with an optional expression to derive it for inputs that lack it."""

    column: str
    data_type: DataType = schemas.DATE
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        return (self.derive() if self.derive else col(self.column)).alias(self.column)


# The slot date is part of the job key, so all rows of a job always stay in the same partition.
# Keys without a plausible date go to the null partition, so malformed keys cannot inflate the partition count.
BY_SLOT_DATE = Partitioning("slot_date", derive=lambda: plausible_date(key_date()))


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A table backed by a directory of Parquet files. A missing directory reads as an empty table."""

    spark: SparkSession
    path: str
    columns: StructType
    partitioning: Partitioning | None = None

    def with_columns(self, **extra_columns: DataType) -> Self:
        """Return a copy of this table with additional declared columns. Writes drop undeclared columns."""
        return dataclasses.replace(
            self, columns=schemas.schema(self.columns, **extra_columns)
        )

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``, without listing files in other partitions."""
        table_dir = Folder(self.spark, self.path)
        subdirs = [""] if partitions is None else map(self._folder, partitions)
        paths = [
            f"{self.path}/{subdir}" for subdir in subdirs if table_dir.exists(subdir)
        ]
        if not paths:
            return empty(self.spark, self.stored_schema())
        options = {} if partitions is None else {"basePath": self.path}
        return (
            self.spark.read.schema(self.stored_schema())
            .options(**options)
            .parquet(*paths)
        )

    def read_to_change(
        self, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Recover from any interrupted write, then ``read``. Intended for the table's single writer."""
        self.mend()
        return self.read(partitions)

    def mend(self) -> bool:
        """Recover partitions lost in an interrupted overwrite, and return whether any were recovered.

        Spark deletes the old partition just before moving the new one into place. If the application is killed
        between the two steps, the complete new partition is still in staging and only needs to be moved.
        """
        table_dir = Folder(self.spark, self.path)
        recovered = False
        for staged_path in table_dir.newest_first(_STAGED_PARTITION_GLOB):
            staging_dir, partition_dir = staged_path.split("/")
            if table_dir.exists(f"{staging_dir}/_SUCCESS") and not table_dir.exists(
                partition_dir
            ):
                table_dir.move(staged_path, partition_dir)
                recovered = True
        return recovered

    def in_partitions(self, partitions: Collection[PartitionValue]) -> Column:
        partition_col = col(self.partitioning.column)
        predicate = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return predicate | partition_col.isNull() if None in partitions else predicate

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self.mend()
        self._save(self._laid_out(rows), "append")

    def replace(
        self, rows: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite every partition present in ``rows``, which may be derived from this table.

        Any of ``partitions`` that receive no rows are truncated. An unpartitioned table is overwritten in full,
        and in that case ``rows`` must not read from it.
        """
        table_dir = Folder(self.spark, self.path)
        old_files = {
            subdir: table_dir.any_entry(subdir)
            for subdir in map(self._folder, partitions)
        }
        rows = self._laid_out(rows)
        self._save(rows, "overwrite")
        for subdir, old_file in old_files.items():
            if old_file and table_dir.exists(old_file):
                empty_df = empty(self.spark, rows.schema).drop(self.partitioning.column)
                empty_df.write.parquet(f"{self.path}/{subdir}", mode="overwrite")

    def repack(self, file_counts: Mapping[PartitionValue, int]) -> None:
        """Compact each partition in ``file_counts`` into at most the given number of files.

        Each output file is written by its own task, which streams rows into it. Sorting them first, as Spark
        normally does for a partitioned write, would use many times the file's size in memory.
        """
        df = self.read_to_change(file_counts)
        partition_key = nvl(
            col(self.partitioning.column).cast("string"), lit(str(None))
        )

        def lookup_by_partition(values: Iterable[int]) -> Column:
            return create_map(
                *(lit(x) for pair in zip(map(str, file_counts), values) for x in pair)
            )[partition_key]

        *file_offsets, total_files = accumulate(file_counts.values(), initial=0)
        file_index = lookup_by_partition(file_offsets) + pmod(
            row_hash(df), lookup_by_partition(file_counts.values())
        )
        with setting(self.spark, *_CONCURRENT_WRITERS_CONF):
            self._save(
                df.repartitionById(total_files, file_index.cast("int")), "overwrite"
            )

    def files(self) -> DataFrame:
        """Return ``(partition, file_bytes)`` for each data file of a partitioned table, without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        files_df = (
            reader.load(self.path)
            if Folder(self.spark, self.path).exists()
            else self.spark.range(0)
        )
        schema = schemas.schema(
            **{self.partitioning.column: self.partitioning.data_type},
            length=schemas.BIGINT,
        )
        return align_to_schema(files_df, schema).toDF("partition", "file_bytes")

    def partition_sizes(self, rows: DataFrame) -> dict[PartitionValue, int]:
        """Count ``rows`` by target partition."""
        return dict(rows.groupBy(self.partitioning.value()).count().collect())

    def digest(
        self,
        name: str,
        agg_expr: Column,
        pre_aggregate: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    ) -> dict[PartitionValue, Any]:
        """Compute a small aggregate for each non-empty partition, scanning only partitions that changed.

        Results are cached under ``name`` in a sidecar file, with a fingerprint of their source files. They stay
        correct regardless of which job wrote last, and losing the cache only costs a rescan. ``pre_aggregate``
        optionally groups the rows first, and receives the key columns it must preserve. An unpartitioned table
        is always scanned, and its result is keyed by ``None``.
        """

        def compute_aggregate(rows: DataFrame, keys: list[str]) -> list[Row]:
            return (
                (pre_aggregate(rows, keys) if pre_aggregate else rows)
                .groupBy(*keys)
                .agg(agg_expr)
                .collect()
            )

        table_dir = Folder(self.spark, self.path)
        cache_file = f"_digest_{name}.json"
        subdirs = self._partition_folders(table_dir) if table_dir.exists() else []
        if subdirs is None:
            return {
                None: value
                for (value,) in compute_aggregate(self.read(), [])
                if value is not None
            }

        fingerprints = {subdir: table_dir.stamp(subdir) for subdir in subdirs}
        cache = table_dir.read_note(cache_file) or {}
        values = {
            subdir: value
            for subdir, (fp, value) in cache.items()
            if fingerprints.get(subdir) == fp
        }
        if changed_dirs := [subdir for subdir in fingerprints if subdir not in values]:
            # Bypass the catalog: the fingerprints describe the files on disk, which it may not reflect.
            changed_df = StoredTable.read(self, list(map(self._value, changed_dirs)))
            recomputed = dict(compute_aggregate(changed_df, [self.partitioning.column]))
            values |= {
                subdir: recomputed.get(self._value(subdir)) for subdir in changed_dirs
            }
            try:
                table_dir.write_note(
                    cache_file,
                    {
                        subdir: (fp, values[subdir])
                        for subdir, fp in fingerprints.items()
                    },
                )
            except Py4JJavaError:
                log.warning("Cannot keep the digest %s under %s.", name, self.path)
        return {
            self._value(subdir): value
            for subdir, value in values.items()
            if value is not None
        }

    def partitions(self) -> list[PartitionValue]:
        """List the non-empty partitions."""
        return list(self.digest("rows", count("*")))

    def row_count(self) -> int:
        return sum(self.digest("rows", count("*")).values())

    def highest(self, column: str) -> int:
        """Return the maximum of an ID column, or 0 if it has no values, so a writer can continue the sequence."""
        self.mend()
        return max(self.digest(f"highest_{column}", F.max(column)).values(), default=0)

    def stored_schema(self) -> StructType:
        """Return the declared schema, including the partition column."""
        if self.partitioning is None or self.partitioning.column in self.columns.names:
            return self.columns
        return schemas.schema(
            self.columns, **{self.partitioning.column: self.partitioning.data_type}
        )

    def _partition_folders(self, table_dir: Folder) -> list[str] | None:
        """List partition directories, or return ``None`` if the table is unpartitioned or has data outside them."""
        if self.partitioning is None:
            return None
        entries = [
            entry for entry in table_dir.names() if not entry.startswith(("_", "."))
        ]
        return (
            entries
            if all(
                entry.startswith(f"{self.partitioning.column}=") for entry in entries
            )
            else None
        )

    def _folder(self, value: PartitionValue) -> str:
        return (
            f"{self.partitioning.column}={_NULL_PARTITION if value is None else value}"
        )

    def _value(self, partition_dir: str) -> PartitionValue:
        raw_value = partition_dir.partition("=")[2]
        parse = (
            date.fromisoformat if self.partitioning.data_type == schemas.DATE else int
        )
        return None if raw_value == _NULL_PARTITION else parse(raw_value)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if self.partitioning is None:
            return align_to_schema(rows, self.stored_schema())
        partition_col = self.partitioning.column
        df = rows.withColumn(partition_col, self.partitioning.value())
        return rebalance_for_write(
            align_to_schema(df, self.stored_schema()), partition_col
        )

    def _save(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path,
            partitionBy=self.partitioning.column if self.partitioning else None,
        )


def publish(
    rows: DataFrame, path: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Write ``rows`` to the table at ``path`` and read the stored table back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, partitioning)
    table.replace(rows)
    return table.read().select(*rows.columns)
