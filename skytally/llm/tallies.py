"""Aggregate hashed keys across the corpus and return to each block the results for its own keys.

This is a ``groupBy(key)`` followed by a join back, operating on arrays instead of individual rows. Each block
pre-aggregates its keys and sends one row to each hash range, so even a hot key contributes only one entry per
block. Responses preserve request order, so they do not need to repeat the keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.llm.arrays import group_hashes, run_bounds, segment_sums
from skytally.llm.blocks import TextBlocks, get_block_id
from skytally.llm.words import strings_to_buffer

# Takes a block and its messages, if any. Returns the block's distinct keys in ascending order and a value for each.
MapFunction = Callable[..., tuple[np.ndarray, np.ndarray]]

# Takes the values and their source block ids, sorted by key and block, and the boundaries of each key's group.
# Returns one result per input value.
ReduceFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Each value is stored in the narrowest type that fits. Every narrower type stores its maximum as an overflow marker.
_VALUE_DTYPES = {"small": np.uint8, "medium": np.uint16, "large": np.uint64}

_VALUES_SCHEMA = ", ".join(f"{name} binary" for name in _VALUE_DTYPES)
_REQUEST_SCHEMA = f"shard bigint, block bigint, keys binary, {_VALUES_SCHEMA}"
_RESPONSE_SCHEMA = f"shard bigint, block bigint, shard_keys bigint, shard_total bigint, {_VALUES_SCHEMA}"


def totals(values: np.ndarray, senders: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each key's sum across all blocks, repeated once per input value."""
    return np.repeat(segment_sums(values, bounds), np.diff(bounds))


def aggregate_across_blocks(
    blocks: TextBlocks,
    map_fn: MapFunction,
    reduce_fn: ReduceFunction = totals,
    key_bytes: int = 8,
    messages: DataFrame | None = None,
    pass_index: int = 0,
    n_passes: int = 1,
) -> DataFrame:
    """Aggregate values by key and return per-block responses to be read with ``decode_responses``.

    Keys, values and results are unsigned 64-bit integers. Only the lowest ``key_bytes`` bytes of a key are shuffled.
    They only need to be unique within a shard, which holds as many keys as one block regardless of corpus size.
    Each row also includes the number of keys in its shard with a nonzero value (``shard_keys``) and the sum of all
    values in the shard (``shard_total``).

    The shards can be split over ``n_passes`` passes. Each rereads the blocks but needs disk only for its own shards.
    """
    n_shards = np.uint64(blocks.count)

    def map_block(block: pa.Table, *block_messages: pa.Table) -> pa.Table:
        keys, values = map_fn(block, *block_messages)
        shard_ids = ((keys >> np.uint64(32)) * n_shards >> np.uint64(32)).view(np.int64)
        bounds = run_bounds(shard_ids)
        return pa.table(
            {
                "shard": shard_ids[bounds[:-1]],
                "block": np.full(len(bounds) - 1, get_block_id(block)),
                "keys": _to_binary_array(
                    keys.view(np.uint8).reshape(-1, 8)[:, :key_bytes],
                    bounds * key_bytes,
                ),
                **_pack_values(values, bounds),
            }
        )

    def reduce_shard(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        data, offsets = strings_to_buffer(requests["keys"])
        values = _unpack_values(requests)
        row_bounds = offsets // key_bytes
        keys = np.ndarray(
            len(values), "<u8", data + bytes(8), strides=key_bytes
        ) << np.uint64(64 - 8 * key_bytes)
        order, bounds = group_hashes(keys)
        values = values[order]
        senders = np.repeat(requests["block"].to_numpy(), np.diff(row_bounds))[order]
        results = np.empty(len(values), np.uint64)
        results[order] = reduce_fn(values, senders, bounds)
        return pa.table(
            {
                "shard": requests["shard"],
                "block": requests["block"],
                "shard_keys": np.full(
                    len(requests), np.count_nonzero(segment_sums(values, bounds))
                ),
                "shard_total": np.full(len(requests), values.view(np.int64).sum()),
                **_pack_values(results, row_bounds),
            }
        )

    requests_df = (
        blocks.map(map_block, _REQUEST_SCHEMA)
        if messages is None
        else blocks.receive(messages, map_block, _REQUEST_SCHEMA)
    )
    return (
        requests_df.filter(col("shard") % n_passes == pass_index)
        .groupBy("shard")
        .applyInArrow(reduce_shard, _RESPONSE_SCHEMA)
    )


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode one block's responses from a single aggregation, in the order of the block's keys."""
    return _unpack_values(responses.sort_by("shard")).view(np.int64)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    values = values.astype(np.uint64, copy=False)
    columns = {}
    for name, dtype in _VALUE_DTYPES.items():
        columns[name] = _to_binary_array(
            np.minimum(values, np.iinfo(dtype).max).astype(dtype),
            bounds * dtype().itemsize,
        )
        overflow_indices = np.flatnonzero(values >= np.iinfo(dtype).max)
        values = values[overflow_indices]
        bounds = np.searchsorted(overflow_indices, bounds)
    return columns


def _unpack_values(table: pa.Table) -> np.ndarray:
    decoded = None
    for name, dtype in reversed(_VALUE_DTYPES.items()):
        values = np.frombuffer(strings_to_buffer(table[name])[0], dtype).astype(
            np.uint64
        )
        if decoded is not None:
            values[np.flatnonzero(values == np.iinfo(dtype).max)] = decoded
        decoded = values
    return decoded
