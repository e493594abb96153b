"""Vectorised helpers for processing text batches within a Spark task.

Variable-length sequences are stored as one flat array plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Temporary arrays use tens of times as much memory.
BATCH_BYTES = 4 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with ``ufunc``. Booleans count as 0 and 1; empty segments yield 0."""
    results = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    results[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=results.dtype
    )
    return results


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment."""
    return reduce_segments(np.add, values, offsets)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode segments as an Arrow binary array with one segment per row."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into flat values and offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def deal(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition ``hashes`` by shard, returning the sort order, non-empty shard ids and offsets."""
    shard_ids = (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    sorted_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    return order, sorted_ids[starts], np.append(starts, len(order))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` exceeding ``chunk_bytes`` by at most their last row."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes)), len(texts)
        )
        yield slice(start, stop)
        start = stop
        # Workers are reused across tasks, and Arrow would otherwise retain the chunk's memory.
        pa.default_memory_pool().release_unused()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def read_uint64_le(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes of ``data`` at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    sliding_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def build_translation_table(separators: bytes) -> bytes:
    """Build a table for ``word_hashes`` that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def word_hashes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in ``texts``, and the offsets of each text's words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    data, text_offsets = from_binary_array(padded, np.uint8)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    hashes = mix64(mix64(read_uint64_le(data, starts, sizes)) + sizes.view(np.uint64))

    long_words = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    tail_offsets = 8 * ranges(1, n_tail_blocks)
    tails = read_uint64_le(
        data, starts[word_idx] + tail_offsets, sizes[word_idx] - tail_offsets
    )
    hashes[long_words] += sum_segments(
        mix64(mix64(tails) - tail_offsets.view(np.uint64)),
        sizes_to_offsets(n_tail_blocks),
    )
    return hashes, np.searchsorted(starts, text_offsets)
