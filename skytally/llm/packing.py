"""Batch token sequences into a fixed number of length buckets, minimizing padding.

Every sequence is padded to the length of its bucket, so a trainer sees only a few tensor shapes. The bucket
lengths are optimal for the histogram of the whole corpus, which has at most one row per possible length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from skytally.llm.arrays import sizes_to_offsets, expand_group_indices
from skytally.llm.documents import append_to_buckets, bucket_count, sanitized_text
from skytally.llm.tokenizer import Tokenizer
from skytally.llm.words import iter_text_slices
from skytally.operators.frames import spread
from skytally.operators.ordering import add_row_numbers
from skytally.session import scratch_path

# Encoding more text per call increases the share of duplicate words within the call.
_ENCODED_BYTES = 2**23


@dataclass(frozen=True)
class Packing:
    """``sequences`` has ``doc_id, piece, n_tokens, bucket_length, batch_id, slot, tokens``. Indices are zero-based."""

    bucket_lengths: list[int]
    sequences: DataFrame

    def batches(self, pad_id: int) -> DataFrame:
        """Return one row per batch: ``batch_id, bucket_length, doc_ids, lengths`` and the padded matrix ``input_ids``."""
        padding = array_repeat(
            lit(pad_id), (col("bucket_length") - col("n_tokens")).cast("int")
        )
        row = struct(
            "slot", "doc_id", "n_tokens", concat("tokens", padding).alias("input_ids")
        )
        return (
            self.sequences.groupBy("batch_id", "bucket_length")
            .agg(sort_array(collect_list(row)).alias("rows"))
            .select(
                "batch_id",
                "bucket_length",
                col("rows.doc_id").alias("doc_ids"),
                col("rows.n_tokens").alias("lengths"),
                "rows.input_ids",
            )
        )


def pack_into_buckets(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> Packing:
    """Tokenize documents and pack the sequences into batches of at most ``token_budget`` tokens, including padding.

    Nothing is truncated: a text and its end token are split into pieces of ``max_length``, so a null or empty
    text is a one-token sequence. Within a bucket, sequences are shuffled by a hash of ``seed``, ``doc_id`` and
    piece, and only the last batch may be partial. Duplicate rows are all packed, with ties broken by input
    order. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces no buckets.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit the token budget."
        )
    spark = docs.sparkSession
    sequences = _tokenize_sequences(docs, tokenizer, max_length)
    sequences = append_to_buckets(
        sequences, scratch_path(spark, "tokens"), bucket_count(spark), "block"
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    lengths = optimal_bucket_lengths(histogram, buckets)

    batch_sizes = [token_budget // length for length in lengths]
    bucket_sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *lengths])
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-size // batch_size)
            for size, batch_size in zip(bucket_sizes, batch_sizes)
        ),
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return lit(values).cast("array<bigint>")[col("bucket")]

    shorter_lengths = F.filter(
        lit(lengths).cast("array<bigint>"), lambda length: length < col("n_tokens")
    )
    sequences = sequences.withColumn("bucket", F.size(shorter_lengths))
    sort_keys = sequences.select(
        "block", "nth", "bucket", xxhash64(lit(seed), "doc_id", "piece").alias("draw")
    )
    # Join the row numbers back to the bucketed blocks to avoid shuffling the tokens.
    row_numbers = (
        add_row_numbers(sort_keys, "place", ["draw", "block", "nth"], ["bucket"])
        .groupBy("block")
        .agg(sort_array(collect_list(struct("nth", "place")))["place"].alias("places"))
    )
    packed = (
        sequences.join(row_numbers.hint("shuffle_hash"), "block")
        .withColumns(
            {
                "place": col("places")[col("nth")],
                "capacity": lookup_by_bucket(batch_sizes),
            }
        )
        .select(
            "doc_id",
            "piece",
            "n_tokens",
            lookup_by_bucket(lengths).alias("bucket_length"),
            (lookup_by_bucket(batch_offsets) + expr("(place - 1) div capacity")).alias(
                "batch_id"
            ),
            expr("(place - 1) % capacity").alias("slot"),
            "tokens",
        )
    )
    return Packing(lengths, packed)


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` bucket lengths that minimize padding. Ties go to the earlier split point.

    ``cost[end]`` is the minimum padded token count for the ``end`` shortest lengths. The optimal start of the last
    bucket is non-decreasing in its end, so each additional bucket is computed by divide and conquer.
    """
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    prefix_sums = sizes_to_offsets([histogram[length] for length in lengths])
    cost = prefix_sums * np.append(0, lengths)
    backpointers = []
    for n_prev_buckets in range(1, buckets):
        next_cost = cost.copy()
        starts = np.zeros(len(cost), int)
        stack = [(n_prev_buckets + 1, len(lengths), n_prev_buckets, len(lengths))]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                candidate_costs = (
                    cost[candidates]
                    + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
                )
                best_start = min_start + candidate_costs.argmin()
                next_cost[end], starts[end] = candidate_costs.min(), best_start
                stack += [
                    (min_end, end - 1, min_start, best_start),
                    (end + 1, max_end, best_start, max_start),
                ]
        cost = next_cost
        backpointers.append(starts)

    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def _tokenize_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Return one row per token sequence. Sequences encoded together share a ``block`` and are indexed by ``nth``."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(tokenizer.ranks)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tokenizer = Tokenizer(broadcast_ranks.value)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _ENCODED_BYTES):
                token_ids, doc_offsets = local_tokenizer.encode(
                    batch["text"][row_slice]
                )
                doc_idx, piece_idx = expand_group_indices(
                    -(-np.diff(doc_offsets) // max_length)
                )
                piece_offsets = np.append(
                    doc_offsets[doc_idx] + piece_idx * max_length, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "nth": np.arange(len(doc_idx), dtype=np.int32),
                        "piece": piece_idx,
                        "n_tokens": np.diff(piece_offsets),
                        "tokens": pa.ListArray.from_arrays(
                            piece_offsets.astype(np.int32), token_ids
                        ),
                    }
                )

    texts = spread(
        docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    )
    sequences = texts.mapInArrow(
        tokenize,
        "doc_id bigint, nth int, piece bigint, n_tokens bigint, tokens array<int>",
    )
    return sequences.withColumn("block", monotonically_increasing_id() - col("nth"))
