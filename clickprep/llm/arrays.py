"""Executor-side Arrow and NumPy helpers for size-bounded batches and flattened ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Added to each row's text size so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return (
        pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Batches:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text``."""
    for batch in batches:
        yield from _split_batch(
            batch, lengths_to_offsets(estimate_row_bytes(batch))[:-1] // target_bytes
        )


def runs(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Yield one batch per run of consecutive rows with the same numeric value in ``column``."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_batch(batch, batch[column].to_numpy())
    )
    for _, run in groupby(chunks, lambda chunk: chunk[column][0].as_py()):
        yield pa.concat_batches(list(run))


def rebatch_by_group(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Rebatch rows sorted by ``column`` so no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(combined[column], combined[column][-1]).as_py()
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def slice_by_cost(costs: np.ndarray, target_cost: int) -> Iterator[slice]:
    """Return slices of consecutive whole items, each with a total cost of about ``target_cost``."""
    offsets = run_bounds(lengths_to_offsets(costs)[:-1] // target_cost)
    return map(slice, offsets, offsets[1:])


def _split_batch(batch: pa.RecordBatch, group_ids: np.ndarray) -> Batches:
    return (batch[start:end] for start, end in pairwise(run_bounds(group_ids)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def locate_in_lists(
    indices: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map flat array indices to their parent list indices and positions within those lists."""
    offsets = lengths_to_offsets(lengths)
    parent_indices = np.searchsorted(offsets, indices, "right") - 1
    return parent_indices, indices - offsets[parent_indices]


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in a sorted array and a mask of the values found."""
    indices = np.searchsorted(sorted_array, values)
    return indices, sorted_array.take(indices, mode="clip") == values


def build_struct_lists(
    fields: dict, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a list-of-structs column from flat field arrays and their ascending ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def to_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive ``offsets`` into one binary value each (zero-copy)."""
    buffers = [
        None,
        pa.py_buffer(np.int32(offsets * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and per-row lengths. It must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
