"""Find and remove repeated spans using relative Lempel-Ziv parsing.

The corpus is split into blocks and used as its own reference. An index of window fingerprints routes each candidate
span to a reference block where a long factor can start, which avoids parsing it against every other block.
The span is then factorized greedily: each factor is the longest match in that block's suffix array. Blocks that
contain the same window form a ring in which each references the next, so a very common span does not skew the
load towards any one block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.llm.arrays import (
    sizes_to_offsets,
    build_struct_lists,
    merge_spans,
    mix64,
    factorize_hashes,
    run_bounds,
    build_suffix_array,
)
from skytally.llm.blocks import BLOCK_BYTES, TextBlocks, get_block_id
from skytally.llm.documents import stored
from skytally.llm.tallies import decode_responses, aggregate_across_blocks
from skytally.llm.words import NON_SPACE, Words, strings_from_buffer, iter_text_slices

_CANDIDATE_SPANS_SCHEMA = "block bigint, origin bigint, place bigint, doc_id bigint, first_word bigint, text string"
_FACTORS_SCHEMA = """block bigint, place bigint, doc_id bigint, first_word bigint, n_words bigint, source_id bigint,
    source_word bigint"""
_CLEANED_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>,
    text string"""

_NO_BLOCK = -1


def find_repeated_spans(
    docs: DataFrame, min_words: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id, first_word, n_words, source_id, source_word``: each repeated span and one other occurrence.

    Together, the spans cover exactly the words that ``remove_repeated_spans`` removes. Each is the longest match
    for its candidate span within the source block. Word positions are zero-based.
    """
    return _factorize_blocks(TextBlocks.store(docs, block_bytes), min_words).drop(
        "block", "place"
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs elsewhere, in the same document or another.

    Returns ``doc_id, n_words, n_removed, spans, text`` for every row. ``spans`` holds the removed word ranges
    (zero-based, end-exclusive), and ``text`` is the remaining text with its formatting preserved. Words are split
    on ASCII whitespace and matched exactly. All occurrences are removed, so no copy of a duplicated text is retained.
    Null text is treated as empty, texts shorter than ``min_words`` are unchanged, and long texts are not truncated.
    Null ids get no special handling. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    returns no rows.
    """
    blocks = TextBlocks.store(docs, block_bytes)
    return blocks.receive(
        _factorize_blocks(blocks, min_words).select("block", "place", "n_words"),
        _remove_spans,
        _CLEANED_SCHEMA,
    )


def _factorize_blocks(blocks: TextBlocks, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("A repeated passage has at least one word.")

    def get_distinct_fingerprints(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sorted_fingerprints = np.sort(_split_words(block["text"]).windows(width)[1])
        distinct = sorted_fingerprints[run_bounds(sorted_fingerprints)[:-1]]
        return distinct, np.zeros(len(distinct), np.uint64)

    references = aggregate_across_blocks(
        blocks, get_distinct_fingerprints, _next_block_in_ring, key_bytes=6
    )
    candidate_spans = blocks.receive(
        references, partial(_find_candidate_spans, width=width), _CANDIDATE_SPANS_SCHEMA
    )
    return stored(
        blocks.receive(
            candidate_spans, partial(_factorize_spans, width=width), _FACTORS_SCHEMA
        ),
        "factors",
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(texts, NON_SPACE, lower=False)


def _next_block_in_ring(
    values: np.ndarray, senders: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the next block in the ring of blocks sharing a fingerprint, encoded as an offset from ``_NO_BLOCK``."""
    next_blocks = np.roll(senders, -1)
    next_blocks[bounds[1:] - 1] = senders[bounds[:-1]]
    return np.where(next_blocks == senders, _NO_BLOCK, next_blocks) - _NO_BLOCK


def _find_candidate_spans(
    block: pa.Table, references: pa.Table, width: int
) -> pa.Table:
    """Group consecutive windows that recur in the same block into spans routed to it, preferring the current block."""
    words = _split_words(block["text"])
    window_starts, fingerprints = words.windows(width)
    _, codes = factorize_hashes(fingerprints)
    target_blocks = np.where(
        np.bincount(codes) > 1,
        get_block_id(block),
        decode_responses(references) + _NO_BLOCK,
    )[codes]

    window_starts = window_starts[target_blocks != _NO_BLOCK]
    target_blocks = target_blocks[target_blocks != _NO_BLOCK]
    doc_indices = words.owners()[window_starts]
    runs = run_bounds(
        target_blocks, doc_indices, window_starts - np.arange(len(window_starts))
    )
    first_words = window_starts[runs[:-1]]
    last_words = window_starts[runs[1:] - 1] + width - 1
    doc_indices = doc_indices[runs[:-1]]
    texts = [
        words.data[start:end]
        for start, end in zip(
            words.starts[first_words].tolist(), words.ends[last_words].tolist()
        )
    ]
    return pa.table(
        {
            "block": target_blocks[runs[:-1]],
            "origin": np.full(len(first_words), get_block_id(block)),
            "place": first_words,
            "doc_id": block["doc_id"].take(doc_indices),
            "first_word": first_words - words.bounds[doc_indices],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


class _ReferenceIndex:
    """A block's words and a suffix array over its sequence of window fingerprints."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.words = _split_words(texts)
        self.width = width
        self.strings, self.owners = self.words.strings(), self.words.owners()
        window_starts, fingerprints = self.words.windows(width)
        # End each text with a unique sentinel so that matches cannot cross document boundaries.
        ends = np.searchsorted(window_starts, self.words.bounds[1:])
        self.firsts = np.insert(window_starts, ends, _NO_BLOCK)
        self.sequence = np.insert(
            fingerprints, ends, mix64(np.arange(len(ends), dtype=np.uint64))
        )
        self.suffixes = build_suffix_array(self.sequence)
        self.heads = self.sequence[self.suffixes]

    def factors(
        self, texts: pa.Array, self_positions: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Greedily parse each text and yield ``(text index, first word, length, source)`` for each factor.

        Fingerprint matches are verified against the actual words. For a text extracted from this block,
        ``self_positions`` gives its position, which is excluded to prevent a self-match. A repeat can overlap
        the end of a factor, so parsing resumes at the first window that crosses that boundary.
        """
        words = _split_words(texts)
        strings, (window_starts, fingerprints) = words.strings(), words.windows(
            self.width
        )
        for text_index, (start, end) in enumerate(
            pairwise(np.searchsorted(window_starts, words.bounds).tolist())
        ):
            cursor = start
            while cursor < end:
                excluded_position = (
                    _NO_BLOCK
                    if self_positions[text_index] == _NO_BLOCK
                    else self_positions[text_index] + cursor - start
                )
                n_matched, source = self._longest_match(
                    fingerprints[cursor:end], excluded_position
                )
                length = n_matched + self.width - 1
                if n_matched and strings.slice(window_starts[cursor], length).equals(
                    self.strings.slice(source, length)
                ):
                    yield text_index, cursor - start, length, source
                    cursor += n_matched
                else:
                    cursor += 1

    def _longest_match(
        self, query: np.ndarray, excluded_position: int
    ) -> tuple[int, int]:
        """Return the window count and first word position of the longest prefix match for ``query``.

        A match at ``excluded_position`` is skipped. The best suffix is adjacent to the insertion point of
        ``query``, so a binary search visits it.
        """
        low = self.heads.searchsorted(query[0])
        high = self.heads.searchsorted(query[0], "right")
        best = 0, _NO_BLOCK
        while low < high and best[0] < len(query):
            middle = (low + high) // 2
            if self.firsts[self.suffixes[middle]] == excluded_position:
                if middle == low:
                    break
                middle -= 1
            suffix = self.suffixes[middle]
            n_matched = _common_prefix_length(query, self.sequence[suffix:])
            best = max(best, (n_matched, self.firsts[suffix]))
            if (
                n_matched < len(query)
                and self.sequence[suffix + n_matched] < query[n_matched]
            ):
                low = middle + 1
            else:
                high = middle
        return best


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        end = min(limit, 2 * start + 256)
        mismatches = np.flatnonzero(left[start:end] != right[start:end])
        if len(mismatches):
            return start + int(mismatches[0])
        start = end
    return limit


def _factorize_spans(block: pa.Table, stretches: pa.Table, width: int) -> pa.Table:
    reference = _ReferenceIndex(block["text"], width)
    positions = stretches["place"].to_numpy()
    self_positions = np.where(
        stretches["origin"].to_numpy() == get_block_id(block), positions, _NO_BLOCK
    )
    factors = (
        (batch_slice.start + text_index, *factor)
        for batch_slice in iter_text_slices(stretches["text"])
        for text_index, *factor in reference.factors(
            stretches["text"][batch_slice], self_positions[batch_slice]
        )
    )
    span_indices, offsets, lengths, source_positions = np.fromiter(
        factors, (np.int64, 4)
    ).T
    source_doc_indices = reference.owners[source_positions]
    return pa.table(
        {
            "block": stretches["origin"].take(span_indices),
            "place": positions[span_indices] + offsets,
            "doc_id": stretches["doc_id"].take(span_indices),
            "first_word": stretches["first_word"].to_numpy()[span_indices] + offsets,
            "n_words": lengths,
            "source_id": block["doc_id"].take(source_doc_indices),
            "source_word": source_positions
            - reference.words.bounds[source_doc_indices],
        }
    )


def _remove_spans(block: pa.Table, factors: pa.Table) -> pa.Table:
    """Remove the words covered by the factors, along with their trailing whitespace."""
    words = _split_words(block["text"])
    positions = factors["place"].to_numpy()
    starts, ends = merge_spans(positions, positions + factors["n_words"].to_numpy())
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[doc_indices + 1]
    )
    retained_bytes = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_ends.tolist()], [*byte_starts.tolist(), None])
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
    offsets = words.offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
    doc_starts = words.bounds[doc_indices]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "spans": build_struct_lists(
                doc_indices,
                len(block),
                start=starts - doc_starts,
                end=ends - doc_starts,
            ),
            "text": strings_from_buffer(retained_bytes, offsets).cast(pa.string()),
        }
    )
