"""Stream a directory of Parquet files in bounded micro-batches."""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skytally.sources.parquet_files import listing_columns

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclasses.dataclass(frozen=True)
class FileStreamSource:
    """A stream of the files arriving at ``path``, with ``progress`` as a single consumer's checkpoint directory.

    Without a ``poll_interval`` such as ``"1 minute"``, a job processes the available files and then stops. A batch
    is limited by ``max_bytes_per_batch`` if set, otherwise by ``max_files_per_batch``, and has at least one file.
    """

    spark: SparkSession
    path: str
    columns: StructType
    progress: str
    max_files_per_batch: int = 1000
    poll_interval: str | None = None
    max_bytes_per_batch: int | None = None

    def follow(
        self,
        process_batch: Callable[[DataFrame, int], object],
        columns: Sequence[str] = (),
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` for each micro-batch that has not been committed yet.

        If ``columns`` is given, only those columns are read.
        """
        # Spark does not push column pruning from a batch down to the stream, so narrow the read schema here.
        read_schema = (
            StructType([self.columns[name] for name in columns])
            if columns
            else self.columns
        )
        self.consume(
            self._reader().schema(read_schema).parquet(self.path), process_batch
        )

    def follow_listing(self, process_batch: Callable[[DataFrame, int], object]) -> None:
        """Like ``follow``, but batches contain only file metadata, so the files can have any schema."""
        reader = self._reader().options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        self.consume(
            reader.load(self.path, "binaryFile", _BINARY_FILE_SCHEMA).select(
                *listing_columns()
            ),
            process_batch,
        )

    def consume(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.progress
        )
        writer.trigger(**trigger).start().awaitTermination()

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores files that are more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.max_bytes_per_batch:
            return reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch)
