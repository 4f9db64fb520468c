"""Find benchmark text in training documents with a positional inverted index.

The index is partitioned by document, as in a search engine: each segment covers a few megabytes of text,
so posting lists stay short even for the most frequent words. It is built without a shuffle, stored once, and
reusable across benchmarks. A search shuffles only the postings of words that appear in the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skytally.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    merge_spans,
    split_by_weight,
)
from skytally.llm.documents import row_key_columns, stored, sanitized_text, without
from skytally.llm.words import ALPHANUMERIC, Words, iter_text_slices
from skytally.operators.frames import spread, union_by_name

SEGMENT_BYTES = 2**23

# Benchmarks are searched in parts of roughly this many bytes, each of which is broadcast.
BENCHMARK_BYTES = 2**21

_MAX_CANDIDATES = 2**17
_INDEX_SCHEMA = "segment bigint, term string, positions array<int>, row bigint, doc_id bigint, text_hash bigint"
_MATCHES_SCHEMA = (
    "row bigint, doc_id bigint, item_id string, exact boolean, start bigint, end bigint"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index. ``entries`` is a plain DataFrame that can be saved and reloaded.

    A row with a ``term`` lists that word's ``positions`` in a segment. A row with a null ``term`` represents a
    document and holds its start and exclusive end positions.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word: a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment_slice in iter_text_slices(batch["text"], segment_bytes):
                    yield from _build_segment_index(batch[segment_slice]).to_batches()

        texts_df = spread(
            docs.select(*row_key_columns(), sanitized_text().alias("text"))
        )
        numbered_df = texts_df.withColumn("row", monotonically_increasing_id())
        return cls(
            stored(numbered_df.mapInArrow(index_batches, _INDEX_SCHEMA), "index")
        )

    def matches(
        self,
        benchmark: DataFrame,
        width: int = 10,
        slop: int = 2,
        part_bytes: int = BENCHMARK_BYTES,
    ) -> DataFrame:
        """Return the word spans that match benchmark windows, as ``row, doc_id, item_id, exact, start, end``.

        A window is ``width`` consecutive words of an item, or the whole item if it is shorter. In an exact match
        the words are consecutive; in a near match each is at most ``slop`` words after its expected position.
        Exact matches are also near matches and are reported as both. Spans are zero-based and half-open, and
        overlapping spans are merged. Items are deduplicated, and items without words never match.
        """
        if width < 1 or slop < 0:
            raise ValueError(
                "A window has at least one word, and the slop cannot be negative."
            )
        items_df = benchmark.select(
            col("item_id").cast("string"), sanitized_text().alias("text")
        ).distinct()
        total_bytes = (
            items_df.agg(
                F.sum(octet_length(concat_ws(" ", "item_id", "text")))
            ).first()[0]
            or 0
        )
        num_parts = total_bytes // part_bytes + 1
        part_id = pmod(xxhash64("item_id", "text"), lit(num_parts))
        return union_by_name(
            stored(
                self._search(items_df.filter(part_id == part).toArrow(), width, slop),
                "matches",
            )
            for part in range(num_parts)
        )

    def contamination(
        self,
        benchmark: DataFrame,
        width: int = 10,
        slop: int = 2,
        part_bytes: int = BENCHMARK_BYTES,
    ) -> DataFrame:
        """Return one row per document: ``doc_id, n_words, n_hit, n_near, item_ids, contaminated, text_hash``.

        ``n_hit`` and ``n_near`` count the words covered by exact and near ``matches``. ``item_ids`` holds the
        sorted, distinct IDs of exactly matching items, as strings. Items with a null ID contribute to the counts
        but are not listed.

        Null or empty text has no words, and long text is never truncated. Duplicate rows and rows with null IDs
        are each reported, and other columns are ignored. An empty corpus produces no rows, and an empty
        benchmark produces no hits.
        """
        span = struct("start", "end")
        match_stats_df = (
            self.matches(benchmark, width, slop, part_bytes)
            .groupBy("row")
            .agg(
                _count_covered_words(collect_set(when(col("exact"), span))).alias(
                    "n_hit"
                ),
                _count_covered_words(collect_set(span)).alias("n_near"),
                sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                    "item_ids"
                ),
            )
        )
        documents_df = self.entries.filter(col("term").isNull())
        return (
            documents_df.join(match_stats_df, "row", "left")
            .fillna(0, ["n_hit", "n_near"])
            .select(
                "doc_id",
                (col("positions")[1] - col("positions")[0])
                .cast("long")
                .alias("n_words"),
                "n_hit",
                "n_near",
                coalesce("item_ids", F.array()).alias("item_ids"),
                (col("n_hit") > 0).alias("contaminated"),
                "text_hash",
            )
        )

    def _search(self, items: pa.Table, width: int, slop: int) -> DataFrame:
        spark = self.entries.sparkSession
        words = Words.of(items["text"], ALPHANUMERIC)
        terms = words.strings().dictionary_encode()
        vocabulary = pa.table(
            {
                "term": terms.dictionary.cast(pa.string()),
                "number": np.arange(len(terms.dictionary)),
            }
        )
        broadcast_items = spark.sparkContext.broadcast(
            (items["item_id"], terms.indices.to_numpy(), words.bounds)
        )

        postings_df = self.entries.select("segment", "term", "positions").join(
            broadcast(spark.createDataFrame(vocabulary)), "term"
        )
        return (
            union_by_name(
                [
                    postings_df.drop("term"),
                    self.entries.filter(col("term").isNull()).drop("term"),
                ]
            )
            .groupBy("segment")
            .applyInArrow(
                lambda segment: _search_segment(
                    segment, *broadcast_items.value, width, slop
                ),
                _MATCHES_SCHEMA,
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop documents that contain an exact match for any benchmark window, preserving all columns."""
    report_df = PositionalIndex.build(docs).contamination(benchmark, width, slop=0)
    return without(docs, report_df.filter("contaminated"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``."""
    zero = lit(0).cast("long")

    def add_span(acc: Column, span: Column) -> Column:
        new_words = greatest(span["end"] - greatest(span["start"], acc["end"]), zero)
        return struct(
            (acc["words"] + new_words).alias("words"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    return aggregate(
        sort_array(spans), struct(zero.alias("words"), zero.alias("end")), add_span
    )["words"]


def _build_segment_index(docs: pa.RecordBatch) -> pa.Table:
    words = Words.of(docs["text"], ALPHANUMERIC)
    terms = words.strings().dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(words))).astype(np.int32)
    postings = {
        "term": terms.dictionary.cast(pa.string()),
        "positions": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(term_ids)).astype(np.int32), positions
        ),
    }
    doc_spans = np.repeat(words.bounds, 2)[1:-1].astype(np.int32)
    documents = {
        "positions": pa.ListArray.from_arrays(
            np.arange(0, len(doc_spans) + 1, 2, dtype=np.int32), doc_spans
        ),
        **{name: docs[name] for name in ("row", "doc_id", "text_hash")},
    }
    entries = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return entries.add_column(
        0, "segment", pa.repeat(docs["row"][0], len(entries))
    ).combine_chunks()


def _search_segment(
    segment: pa.Table,
    item_ids: pa.Array,
    item_terms: np.ndarray,
    item_bounds: np.ndarray,
    width: int,
    slop: int,
) -> pa.Table:
    """Find the matches in one segment. ``item_terms`` holds the concatenated term IDs of all benchmark items."""
    documents = segment.filter(pc.is_null(segment["number"])).sort_by("row")
    doc_bounds = np.append(
        0, pc.list_element(documents["positions"], 1).to_numpy()
    ).astype(np.int64)
    term_rows = segment.filter(pc.is_valid(segment["number"])).sort_by("number")
    frequency = np.zeros(len(item_terms), np.int64)
    frequency[term_rows["number"].to_numpy()] = pc.list_value_length(
        term_rows["positions"]
    ).to_numpy()
    postings = (
        np.repeat(np.arange(len(frequency)), frequency) << 32
        | pc.list_flatten(term_rows["positions"]).to_numpy()
    )
    postings = np.append(postings, np.iinfo(np.int64).max)

    # Pad a short item's single window by repeating its last word and offset.
    lengths = np.diff(item_bounds)
    items, window_starts = expand_group_indices(
        np.where(lengths > 0, np.maximum(lengths - width, 0) + 1, 0)
    )
    offsets = np.minimum(
        np.arange(width, dtype=np.int32), lengths[items, None].astype(np.int32) - 1
    )
    terms = item_terms[(item_bounds[items] + window_starts)[:, None] + offsets]
    has_all_terms = (frequency > 0)[terms].all(axis=1)
    items, offsets, terms = (
        items[has_all_terms],
        offsets[has_all_terms],
        terms[has_all_terms],
    )
    rarest_first = np.argsort(frequency[terms], axis=1)
    offsets, terms = (
        np.take_along_axis(array, rarest_first, 1).astype(np.int64)
        for array in (offsets, terms)
    )

    # Pack the item index and exact flag into the high bits, so spans only merge within an item and match type.
    spans = [(np.empty(0, np.int64),) * 2]
    for chunk in split_by_weight(frequency[terms[:, 0]], _MAX_CANDIDATES):
        window, first, last, exact = _intersect_postings(
            postings, doc_bounds, terms[chunk], offsets[chunk], slop
        )
        item_prefix = 2 * items[chunk][window] << 32
        spans.append(merge_spans(item_prefix + first, item_prefix + last + 1))
        spans.append(
            merge_spans(
                (item_prefix + first)[exact] + 2**32,
                (item_prefix + last + 1)[exact] + 2**32,
            )
        )
    starts, ends = merge_spans(*map(np.concatenate, zip(*spans)))

    doc_indices = np.searchsorted(doc_bounds, starts & 0xFFFFFFFF, "right") - 1
    return pa.table(
        {
            "row": documents["row"].take(doc_indices),
            "doc_id": documents["doc_id"].take(doc_indices),
            "item_id": item_ids.take(starts >> 33).cast(pa.string()),
            "exact": (starts >> 32 & 1).astype(bool),
            "start": (starts & 0xFFFFFFFF) - doc_bounds[doc_indices],
            "end": (ends & 0xFFFFFFFF) - doc_bounds[doc_indices],
        }
    )


def _intersect_postings(
    postings: np.ndarray,
    doc_bounds: np.ndarray,
    terms: np.ndarray,
    offsets: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the window index, first and last positions, and exact flag of every match.

    Candidate start positions are the postings of a window's rarest term minus its offset. They are then
    filtered against each remaining term's offset-adjusted postings. Matches never cross document boundaries.
    """
    list_starts = np.searchsorted(postings, terms[:, 0] << 32)
    window, candidate = expand_group_indices(
        (np.searchsorted(postings, terms[:, 0] + 1 << 32) - list_starts) * (slop + 1)
    )
    anchor = postings[list_starts[window] + candidate // (slop + 1)] & 0xFFFFFFFF
    start = anchor - offsets[window, 0] - candidate % (slop + 1)
    doc = np.searchsorted(doc_bounds, anchor, "right") - 1
    first = doc_bounds[doc + 1]
    last = doc_bounds[doc]
    exact = np.ones(len(window), bool)
    for rank in [*range(1, terms.shape[1]), 0]:
        term_prefix = terms[window, rank] << 32
        expected = start + offsets[window, rank]
        actual = (
            postings[
                np.searchsorted(
                    postings, term_prefix + np.maximum(expected, doc_bounds[doc])
                )
            ]
            - term_prefix
        )
        in_range = actual <= np.minimum(expected + slop, doc_bounds[doc + 1] - 1)
        state = (
            window,
            start,
            doc,
            np.minimum(first, actual),
            np.maximum(last, actual),
            exact & (actual == expected),
        )
        window, start, doc, first, last, exact = (column[in_range] for column in state)
    return window, first, last, exact
