import dataclasses
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructField, StructType

from skytally.plans.edits import append_missing, delete_rows
from skytally.plans.upkeep import CompactionReport, compact_files
from skytally.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, schema
from skytally.session import collect_bounded, get_shared_folder
from skytally.sources.catalog import DEFAULT_TEXT_KEY, CatalogTable, SchemaChanges
from skytally.sources.tables import BY_SLOT_DATE, StoredTable
from tests.support import assert_rows, list_parquet_files, make_df, collect_rows

SCHEMA = schema(job_id=STRING, value=BIGINT)
ROWS = [
    {"job_id": "20240115_00_a", "value": 1},
    {"job_id": "20240116_00_a", "value": 2},
    {"job_id": "20240116_00_b", "value": None},
    {"job_id": None, "value": 3},
]


@pytest.fixture(params=["folder", "catalog"])
def table(request, spark, stores):
    if request.param == "folder":
        table = StoredTable(spark, stores.facts.path, SCHEMA, BY_SLOT_DATE)
    else:
        table = dataclasses.replace(stores.facts, columns=SCHEMA)
    assert table.read().isEmpty()
    table.append(make_df(spark, SCHEMA, ROWS))
    return table


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session(None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_delete_rows_modifies_only_affected_partitions(table):
    unaffected_files = list_parquet_files(Path(table.path) / "slot_date=2024-01-16")
    assert delete_rows(table, "value <> 2") == 2
    assert_rows(table.read().select("job_id"), [("20240116_00_a",), ("20240116_00_b",)])
    assert (
        list_parquet_files(Path(table.path) / "slot_date=2024-01-16")
        == unaffected_files
    )
    assert delete_rows(table, "value <> 2") == 0


def test_empty_predicate_deletes_nothing(table):
    assert [delete_rows(table, predicate) for predicate in (None, "", " ")] == [0, 0, 0]
    assert table.read().count() == len(ROWS)


def test_read_returns_only_requested_partitions(table):
    assert_rows(table.read([date(2024, 1, 15), None]).select("value"), [(1,), (3,)])
    assert table.read([]).isEmpty()


def test_failed_overwrite_leaves_table_unchanged(table):
    failing_expr = when(col("value") == 2, raise_error("made-up failure")).otherwise(0)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", failing_expr), table.partitions()
        )
    assert_rows(
        table.read().select(*SCHEMA.names), [tuple(row.values()) for row in ROWS]
    )


def test_next_write_recovers_partition_after_interrupted_overwrite(table):
    committed_dir, uncommitted_dir = (
        Path(table.path) / f".spark-staging-{name}"
        for name in ("finished", "unfinished")
    )
    (uncommitted_dir / "slot_date=2024-01-17").mkdir(parents=True)
    committed_dir.mkdir()
    (committed_dir / "_SUCCESS").touch()
    (Path(table.path) / "slot_date=2024-01-16").rename(
        committed_dir / "slot_date=2024-01-16"
    )

    assert delete_rows(table, "value = 2") == 1
    assert_rows(table.read().select("value"), [(1,), (None,), (3,)])
    assert not (Path(table.path) / "slot_date=2024-01-17").exists()


def test_append_missing_is_idempotent(spark, table):
    incoming_df = make_df(spark, SCHEMA, [ROWS[0], {"job_id": "20240115_01_a"}])
    for _ in range(2):
        append_missing(table, incoming_df, ["job_id"])
    assert table.read().count() == len(ROWS) + 1


def test_schema_evolution_adds_only_nullable_columns(spark, stores):
    old_table = dataclasses.replace(stores.facts, columns=SCHEMA)
    assert old_table.ensure() == SchemaChanges(created=True)
    old_table.append(make_df(spark, SCHEMA, ROWS[:1]))
    files_before = list_parquet_files(old_table.path)
    target_fields = [
        StructField("JOB_ID", BIGINT),
        StructField("rain", DOUBLE, metadata={DEFAULT_TEXT_KEY: "0"}),
        StructField("is_late", BOOLEAN, metadata={DEFAULT_TEXT_KEY: "false"}),
        StructField("note", STRING),
        StructField("owner", STRING, nullable=False),
    ]
    new_table = dataclasses.replace(old_table, columns=StructType(target_fields))

    assert new_table.ensure() == SchemaChanges(
        added=("rain", "is_late", "note"), blocked=("owner",), mismatched=("JOB_ID",)
    )
    assert new_table.ensure() == SchemaChanges(
        blocked=("owner",), mismatched=("JOB_ID",)
    )
    assert list_parquet_files(new_table.path) == files_before

    new_table.append(
        make_df(spark, schema(SCHEMA, rain=DOUBLE), [{**ROWS[1], "rain": 1.5}])
    )
    expected = [
        ("20240115_00_a", 1, 0.0, False, None),
        ("20240116_00_a", 2, 1.5, False, None),
    ]
    assert_rows(
        spark.sql(f"SELECT job_id, value, rain, is_late, note FROM {new_table.name}"),
        expected,
    )


def test_new_catalog_table_discovers_existing_files(spark, stores):
    dataclasses.replace(stores.facts, columns=SCHEMA).append(
        make_df(spark, SCHEMA, ROWS)
    )
    renamed_table = dataclasses.replace(
        stores.facts, columns=SCHEMA, name=f"{stores.facts.name}_again"
    )
    assert renamed_table.ensure() == SchemaChanges()
    assert len(collect_rows(spark.table(renamed_table.name))) == len(ROWS)


def test_new_catalog_tables_compare_against_stored_schema(stores, table):
    rain_field = StructField("rain", DOUBLE, metadata={DEFAULT_TEXT_KEY: "0"})
    target_schema = StructType([StructField("value", STRING), rain_field])
    first, second = (
        dataclasses.replace(
            stores.facts, columns=target_schema, name=f"{stores.facts.name}_{n}"
        )
        for n in "ab"
    )
    assert first.ensure() == SchemaChanges(added=("rain",), mismatched=("value",))
    expected = [(row["value"], 0.0) for row in ROWS]
    assert_rows(second.read().select("value", "rain"), expected)
    assert second.ensure() == SchemaChanges(mismatched=("value",))
    assert_rows(second.read().select("value", "rain"), expected)


def test_out_of_range_dates_use_null_partition(spark, table):
    table.append(
        make_df(
            spark,
            SCHEMA,
            [{"job_id": f"{year:04d}0101_00_a"} for year in (*range(1, 1900), 9999)],
        )
    )
    assert set(table.partitions()) == {date(2024, 1, 15), date(2024, 1, 16), None}
    assert table.read([None]).count() == 1901


def test_digest_scans_only_changed_partitions_and_stays_correct(spark, table):
    scanned_partitions = []

    def get_sums():
        def record_scan(df, _):
            scanned_partitions.append(
                {Path(file).parent.name for file in df.inputFiles()}
            )
            return df

        return table.digest("sums", F.sum("value"), record_scan)

    assert (
        get_sums()
        == get_sums()
        == {date(2024, 1, 15): 1, date(2024, 1, 16): 2, None: 3}
    )
    table.append(make_df(spark, SCHEMA, ROWS[:1]))
    assert get_sums() == {date(2024, 1, 15): 2, date(2024, 1, 16): 2, None: 3}
    table.replace(make_df(spark, SCHEMA, [{**ROWS[1], "value": 5}, ROWS[2]]))
    assert get_sums()[date(2024, 1, 16)] == 5
    assert scanned_partitions[1:] == [
        {"slot_date=2024-01-15"},
        {"slot_date=2024-01-16"},
    ]

    delete_rows(table, "value = 3")
    # Deliberately corrupt the digest cache.
    (Path(table.path) / "_digest_sums.json").write_text('{"slot_date=')
    assert get_sums() == {date(2024, 1, 15): 2, date(2024, 1, 16): 5}


def test_compaction_merges_small_files_and_skips_compacted_partitions(spark, table):
    table.append(make_df(spark, SCHEMA, ROWS[1:]))
    unaffected_files = list_parquet_files(Path(table.path) / "slot_date=2024-01-15")
    rows = collect_rows(table.read())
    assert compact_files(table, small_bytes=1) == CompactionReport(5, 5)
    assert compact_files(table) == CompactionReport(5, 3)
    compacted_files = list_parquet_files(table.path)
    assert compact_files(table) == CompactionReport(3, 3)
    assert unaffected_files < compacted_files == list_parquet_files(table.path)
    assert_rows(table.read(), rows)


def test_compaction_splits_large_partition_into_multiple_files(
    spark, many_partitions, stores
):
    table = StoredTable(spark, stores.facts.path, SCHEMA, BY_SLOT_DATE)
    df = spark.range(40_000).selectExpr(
        "'20240115_00_' || md5(string(id)) AS job_id", "id AS value"
    )
    df.write.option("maxRecordsPerFile", 1000).parquet(
        f"{table.path}/slot_date=2024-01-15"
    )
    compact_files(table, small_bytes=50_000)
    sizes = [file.stat().st_size for file in list_parquet_files(table.path)]
    assert len(sizes) > 1 and min(sizes) >= 50_000
    assert (
        table.read().drop("slot_date").exceptAll(df).isEmpty()
        and table.row_count() == 40_000
    )


def test_repack_writes_one_file_per_task_without_sorting(spark, stores, monkeypatch):
    table = dataclasses.replace(stores.facts, columns=SCHEMA)
    table.append(
        make_df(
            spark,
            SCHEMA,
            [{**row, "value": value} for row in ROWS for value in range(50)],
        )
    )
    rows_before = collect_rows(table.read())
    conf_before = spark.conf.getAll
    plans = []
    original_save = CatalogTable._save

    def explain_and_save(self, df, mode):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT OVERWRITE {self.name} SELECT * FROM {{rows}}", rows=df
            ).first()[0]
        )
        original_save(self, df, mode)

    monkeypatch.setattr(CatalogTable, "_save", explain_and_save)
    table.repack({date(2024, 1, 15): 2, date(2024, 1, 16): 3, None: 1})

    (plan,) = plans
    assert "WriteFiles" in plan and "Sort " not in plan
    assert sorted(
        int(file.name.split("-")[1]) for file in list_parquet_files(table.path)
    ) == list(range(6))
    assert spark.conf.getAll == conf_before
    assert_rows(table.read(), rows_before)
