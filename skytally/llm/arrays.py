"""Numpy idioms for the flat arrays that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = np.empty_like(values)
    for part in iter_cache_sized_slices(len(values)):
        some = np.bitwise_xor(
            values[part], values[part] >> np.uint64(30), out=mixed[part]
        )
        some *= _MIX_MULTIPLIERS[0]
        some ^= some >> np.uint64(27)
        some *= _MIX_MULTIPLIERS[1]
        some ^= some >> np.uint64(31)
    return mixed


def iter_cache_sized_slices(length: int) -> Iterator[slice]:
    """Slices so short that a chain of operations on one stays in the processor's cache."""
    return (slice(start, start + 2**14) for start in range(0, length, 2**14))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes: its group, and its place in that group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive groups that make up ``values``. An empty group sums to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all columns keep their value."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(edge)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of unsigned 64-bit hashes, and the bounds of the runs of equal ones in that order.

    Sorting values is far faster than sorting indices, so each hash carries its index in its low bits. Only if
    two hashes agree in all the other bits is there anything left to put right.
    """
    index_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_bits
    order = packed.view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    return order, run_bounds(ordered)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash occurs first, in ascending order of the hashes, and every hash's number in that list."""
    order, bounds = group_hashes(hashes)
    numbers = np.empty(len(hashes), np.int64)
    numbers[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return order[bounds[:-1]], numbers


def build_suffix_array(hashes: np.ndarray) -> np.ndarray:
    """Where the suffixes of a sequence of hashes start, in their ascending order.

    Each pass doubles the length that is compared, and sorts only the suffixes that are still tied.
    """
    order, bounds = group_hashes(hashes)
    ranks = np.zeros(len(hashes) + 1, np.int64)
    slots = np.arange(len(hashes))
    compared = 1
    while len(slots):
        sizes = np.diff(bounds)
        ranks[order[slots]] = np.repeat(slots[bounds[:-1]] + 1, sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        tied = order[slots]
        keys = ranks[tied] << 32 | ranks[tied + compared]
        by_key = np.argsort(keys, kind="stable")
        order[slots], bounds, compared = (
            tied[by_key],
            run_bounds(keys[by_key]),
            2 * compared,
        )
    return order


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that only touch stay apart."""
    order = np.argsort(starts)
    starts = starts[order]
    reached = np.maximum.accumulate(ends[order])
    edge = np.ones(len(starts) + 1, bool)
    edge[1:-1] = starts[1:] >= reached[:-1]
    return starts[edge[:-1]], reached[edge[1:]]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``. A heavier element gets a slice of its own."""
    reached, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(reached, reached[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def build_struct_lists(
    owners: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list of structs for each of ``count`` owners. The entries must be ordered by owner."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
