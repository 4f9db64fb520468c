"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    iter_cache_sized_slices,
    expand_group_indices,
    mix64,
    split_by_weight,
)

# Lookup tables marking word bytes. All non-ASCII bytes count as word bytes, so UTF-8 needs no decoding.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 2**21

_ROW_OVERHEAD_BYTES = 16
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def strings_from_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a UTF-8 buffer and its ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def strings_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, indexed sequentially across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` covers bytes ``offsets[t]:offsets[t + 1]``
    and words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes, lower: bool = True) -> "Words":
        """Split each text into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII letters only."""
        data, offsets = strings_to_buffer(texts)
        in_word = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(
            data.lower() if lower else data,
            offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        return strings_from_buffer(
            np.frombuffer(self.data, np.uint8)[self.inside],
            sizes_to_offsets(self.ends - self.starts),
        )

    def heads(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most 8) of each word, packed into a uint64."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = np.empty(len(self), np.uint64)
        for chunk in iter_cache_sized_slices(len(self)):
            hashes[chunk] = self._hash(
                self.starts[chunk], self.ends[chunk] - self.starts[chunk]
            )
        return hashes

    def windows(
        self, width: int, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every n-gram of ``width`` words within a single text."""
        hashes = self.hashes() if hashes is None else hashes
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            current_width += step
        ngram_starts = np.flatnonzero(
            np.repeat(self.bounds[1:], self.counts)
            >= np.arange(width, len(self) + width)
        )
        return ngram_starts, hashes[ngram_starts]

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = (
            mix64(self._read(starts, lengths)) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, block_indices = expand_group_indices(
            (lengths[long_word_indices] - 1) >> 3
        )
        word_indices = long_word_indices[word_indices]
        block_offsets = 8 * (block_indices + 1)
        block_hashes = mix64(
            self._read(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
        )
        np.add.at(
            hashes, word_indices, mix64(block_hashes + block_offsets.view(np.uint64))
        )
        return hashes

    def _read(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes[byte_offsets] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        """A strided view of the zero-padded data with one little-endian uint64 at every byte offset."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
