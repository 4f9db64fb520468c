"""Recovery drills: inject faults at critical points to verify, on a copy of real data, that a rerun recovers."""

import dataclasses
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from skytally.plans.stores import Stores
from skytally.sources.export_files import ExportFolder
from skytally.sources.tables import StoredTable

_FAULT_MESSAGE = "fault injected by a recovery drill"


class _FailingExportFolder(ExportFolder):
    """Export folder that starts a real write and makes its tasks fail."""

    def prepare(self, records: DataFrame, batch: str) -> None:
        super().prepare(
            records.withColumn("job_id", raise_error(_FAULT_MESSAGE).cast("string")),
            batch,
        )


class _FailingTable(StoredTable):
    """Table that reads normally but fails on write."""

    def _save(self, rows: DataFrame, mode: str) -> None:
        raise OSError(_FAULT_MESSAGE)


def with_failing_exports(stores: Stores) -> Stores:
    return dataclasses.replace(
        stores, exports=_FailingExportFolder(stores.spark, stores.exports.path)
    )


def with_failing_table(stores: Stores, table_name: str) -> Stores:
    """Return a copy of ``stores`` in which writes to the named table fail."""
    table = getattr(stores, table_name)
    failing_table = _FailingTable(
        table.spark, table.path, table.columns, table.partitioning
    )
    return dataclasses.replace(stores, **{table_name: failing_table})


def make_stop_listener(stop_point: str) -> Callable[[str], None]:
    """Return a progress listener that fails the job when it reaches ``stop_point``."""

    def on_progress(point: str) -> None:
        if point == stop_point:
            raise OSError(_FAULT_MESSAGE)

    return on_progress


@contextmanager
def expecting_fault() -> Iterator[None]:
    """Assert that the injected fault occurs and suppress it. Any other error propagates."""
    try:
        yield
    except (PySparkException, OSError) as error:
        if _FAULT_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("The drill's fault did not occur, so it shows nothing.")
