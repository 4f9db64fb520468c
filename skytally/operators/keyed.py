"""Key-based record operations: deduplicate, upsert, replace and patch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from skytally.functions.columns import ColumnOrName, as_column, quote_name
from skytally.operators.frames import join_skewed, union_by_name
from skytally.operators.sizing import broadcast_if_small


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), plus any named ``aggregates``.

    The entire row is selected, so its nulls are not filled from other rows. Partial aggregation reduces each
    key to one row per task before the shuffle. An aggregate replaces any column with the same name.
    """
    value_columns_sql = ", ".join(
        quote_name(name) for name in rows.columns if name not in {*keys, *aggregates}
    )
    latest_row = max_by(expr(f"struct({value_columns_sql})"), struct(*order)).alias(
        "_winner"
    )
    aggregate_columns = [
        aggregate.alias(name) for name, aggregate in aggregates.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *aggregate_columns)
        .select(*keys, "_winner.*", *aggregates)
    )


def split_null_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with non-null keys and those with null keys. Parquet does not enforce ``NOT NULL``."""
    return rows.filter(col(key).isNotNull()), rows.filter(col(key).isNull())


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    stored_order: Sequence[ColumnOrName],
    incoming_order: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the latest incoming row for each key, falling back to the latest stored row.

    ``upsert_action`` records whether the key was ``inserted``, ``updated`` or ``kept``.
    """
    is_new = col("_is_new")
    combined = union_by_name(
        [
            stored.withColumn("_is_new", lit(False)),
            incoming.withColumn("_is_new", lit(True)),
        ]
    )
    order = [
        is_new,
        *(when(is_new, as_column(column)) for column in incoming_order),
        *stored_order,
    ]
    action = (
        when(bool_and(is_new), "inserted")
        .when(bool_or(is_new), "updated")
        .otherwise("kept")
    )
    return get_latest_by_key(combined, [key], order, upsert_action=action).drop(
        "_is_new"
    )


def replace_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Delete stored rows whose key is in ``incoming``, then append ``incoming``. Rows are not deduplicated.

    A small set of incoming keys is broadcast to avoid shuffling the stored rows.
    """
    unchanged = stored.join(broadcast_if_small(incoming.select(key)), key, "left_anti")
    return union_by_name([unchanged, incoming])


def apply_field_patches(
    records: DataFrame,
    patches: DataFrame,
    fields: Sequence[str],
    key: str = "job_id",
    version: str = "seq",
    insert_unknown: bool = True,
) -> DataFrame:
    """Apply ``(patch_id, key, field_name, new_value)`` patches and add a ``was_patched`` flag.

    The latest patch per key and field is applied, even if its value is null. If records share a key, the
    one with the lowest ``version`` is patched. Patches with a null key or a field not in ``fields`` are ignored.
    """
    patch_struct = struct("patch_id", "new_value")
    latest_patches = [
        F.max(when(col("field_name") == field, patch_struct)).alias(field)
        for field in fields
    ]
    changes = (
        patches.filter(col(key).isNotNull() & col("field_name").isin(*fields))
        .groupBy(key)
        .agg(struct(*latest_patches).alias("_change"))
    )
    min_versions = records.groupBy(key).agg(F.min(version).alias(version))
    joined = join_skewed(
        records, changes.join(min_versions, key), [key, version], "left"
    )
    if insert_unknown:
        joined = union_by_name([joined, changes.join(min_versions, key, "left_anti")])

    def apply_patch(field: str) -> Column:
        change = col("_change")[field]
        return when(change.isNotNull(), change["new_value"]).otherwise(col(field))

    patched_columns = {field: apply_patch(field) for field in fields}
    return joined.withColumns(
        {**patched_columns, "was_patched": col("_change").isNotNull()}
    ).drop("_change")
