"""Row-level operations on stored tables. Each reads and rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skytally.functions.columns import ColumnOrName, is_true
from skytally.operators.frames import align_to_schema, union_by_name
from skytally.operators.keyed import get_latest_by_key, replace_by_key
from skytally.sources.tables import PartitionValue, StoredTable


def delete_rows(
    table: StoredTable, predicate: Column | str | None, rows: DataFrame | None = None
) -> int:
    """Delete the rows matching ``predicate`` and return the number deleted.

    Rows where the predicate is null are kept, and an empty predicate deletes nothing. Pass ``rows`` to supply
    the table's rows with extra columns for the predicate to reference.
    """
    if isinstance(predicate, str):
        predicate = expr(predicate) if predicate.strip() else None
    if predicate is None:
        return 0
    rows = table.read_to_change() if rows is None else rows
    delete_counts = table.partition_sizes(rows.filter(predicate))
    if delete_counts:
        table.replace(
            rows.filter(table.in_partitions(delete_counts) & ~is_true(predicate)),
            delete_counts,
        )
    return sum(delete_counts.values())


def append_missing(
    table: StoredTable, rows: DataFrame, keys: Sequence[str]
) -> dict[PartitionValue, int]:
    """Append only the rows whose ``keys`` are not already in the table, making the append idempotent.

    Returns the input row count per partition, including skipped rows.
    """
    partition_counts = table.partition_sizes(rows)
    if partition_counts:
        table.append(
            rows.join(table.read_to_change(partition_counts), list(keys), "left_anti")
        )
    return partition_counts


def overwrite_keys(table: StoredTable, rows: DataFrame, key: str = "job_id") -> int:
    """Write ``rows``, replacing all existing rows with matching keys, and return the input row count.

    The key must determine the partition.
    """
    partition_counts = table.partition_sizes(rows)
    if partition_counts:
        table.replace(replace_by_key(table.read_to_change(partition_counts), rows, key))
    return sum(partition_counts.values())


def upsert_latest(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> list[PartitionValue]:
    """Upsert ``rows`` into a table with one row per key, keeping the latest by ``order``.

    The keys must determine the partition. The merge is idempotent and independent of the order in which
    rows arrive. Returns the rewritten partitions.
    """
    partitions = list(table.partition_sizes(rows))
    if partitions:
        combined = union_by_name(
            align_to_schema(df, table.columns)
            for df in (table.read_to_change(partitions), rows)
        )
        table.replace(get_latest_by_key(combined, keys, order, **aggregates))
    return partitions
