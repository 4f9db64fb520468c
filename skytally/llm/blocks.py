"""Corpus storage as a table bucketed by document block.

Multi-pass operators shuffle their intermediate results to the blocks, so the text itself is never shuffled.
Blocks are consecutive rows split by size alone, so a large source or duplicate group cannot cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    collect_list,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from skytally.llm.documents import (
    append_to_buckets,
    bucket_count,
    row_key_columns,
    temp_column_name,
    sanitized_text,
)
from skytally.operators.frames import spread
from skytally.session import scratch_path

# A task needs roughly 50 times the block size in memory. Larger blocks pre-aggregate better.
BLOCK_BYTES = 2**22

_ROW_BYTES = 64


@dataclass(frozen=True)
class TextBlocks:
    """A bucketed corpus. ``rows`` has ``block, row, doc_id, text_hash, text``. A block's ID is its first ``row``."""

    rows: DataFrame
    count: int
    buckets: int
    mail_path: str

    @classmethod
    def store(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra_columns: Column
    ) -> "TextBlocks":
        """Write ``docs`` and ``extra_columns`` to scratch storage. A text over ``block_bytes`` gets its own block."""

        @arrow_udf("long")
        def assign_block_ids(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            block_id, remaining_bytes = 0, 0
            for row_ids, sizes in batches:
                block_ids = np.empty(len(row_ids), np.int64)
                for i, (row_id, size) in enumerate(
                    zip(row_ids.to_pylist(), sizes.to_pylist())
                ):
                    if size > remaining_bytes:
                        block_id, remaining_bytes = row_id, block_bytes
                    block_ids[i], remaining_bytes = block_id, remaining_bytes - size
                yield pa.array(block_ids)

        num_buckets = bucket_count(docs.sparkSession)
        columns = [
            *row_key_columns(),
            sanitized_text().alias("text"),
            *(col.alias(name) for name, col in extra_columns.items()),
        ]
        numbered_df = spread(docs.select(*columns)).withColumn(
            "row", monotonically_increasing_id()
        )
        blocks_df = numbered_df.withColumn(
            "block",
            assign_block_ids("row", octet_length("text").cast("long") + _ROW_BYTES),
        )
        bucketed_df = append_to_buckets(
            blocks_df, scratch_path(docs.sparkSession, "blocks"), num_buckets, "block"
        )
        num_blocks = bucketed_df.filter(F.col("row") == F.col("block")).count()
        return cls(
            bucketed_df,
            num_blocks,
            num_buckets,
            scratch_path(docs.sparkSession, "mail"),
        )

    def keep(self, messages: DataFrame) -> DataFrame:
        """Append ``messages`` to a co-bucketed table to avoid further shuffles, and return all rows stored so far."""
        return append_to_buckets(
            messages.repartition(self.buckets, "block"),
            self.mail_path,
            self.buckets,
            "block",
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block's rows, sorted by ``row``."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(block.sort_by("row")), schema
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``messages`` on ``block`` and apply ``func`` to each pair of groups."""
        # Re-alias the columns to avoid self-join ambiguity, since the messages may derive from these same rows.
        blocks = self.rows.toDF(*self.rows.columns).groupBy("block")
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            lambda block, block_messages: func(block.sort_by("row"), block_messages),
            schema,
        )


def filter_rows_by_block(
    docs: DataFrame,
    select_rows: Callable[[TextBlocks], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter ``docs`` to the ``(block, row)`` keys returned by ``select_rows``, leaving all columns unchanged.

    The keys must be unique. The other columns are stored alongside the text and each block is joined to a
    boolean mask, so no document is shuffled.
    """
    names = [
        name.lower() if name.lower() in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    # Blocks hold sanitized text, so the original is stored separately only if it is null or invalid UTF-8.
    was_sanitized = ~F.col("text").eqNullSafe(sanitized_text())
    original_row = struct(*names).withField("text", when(was_sanitized, F.col("text")))
    blocks = TextBlocks.store(
        docs.toDF(*names), block_bytes, mended=was_sanitized, given=original_row
    )

    def build_mask_segment(row_id: Column, index: Column) -> Column:
        num_skipped = row_id - coalesce(get("rows", index - 1) + 1, F.col("block"))
        return array_append(array_repeat(lit(False), num_skipped.cast("int")), True)

    masks_df = (
        select_rows(replace(blocks, rows=blocks.rows.drop("mended", "given")))
        .groupBy("block")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .select("block", flatten(transform("rows", build_mask_segment)).alias("mask"))
    )
    original_text = when(F.col("mended"), F.col("given.text")).otherwise(F.col("text"))
    return (
        blocks.rows.join(masks_df.hint("shuffle_hash"), "block")
        .filter(get("mask", (F.col("row") - F.col("block")).cast("int")))
        .select(
            *(
                original_text if name == "text" else F.col("given")[name]
                for name in names
            )
        )
        .toDF(*docs.columns)
    )


def get_block_id(block: pa.Table) -> int:
    return block["block"][0].as_py()
