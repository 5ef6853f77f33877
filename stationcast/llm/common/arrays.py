"""NumPy helpers for ragged arrays, stored as flat values and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a run of consecutive equal `keys`."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal `keys`."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~is_run_start(keys[order]))
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions - 1]] = True
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges `left[i]`-`right[i]`."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit word starting at each byte of `data`, in the given byte order. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Return the bytes of each row of `matrix` as a binary array."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())
