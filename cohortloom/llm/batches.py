"""Helpers for processing Arrow batches with NumPy and summing arrays across partitions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# Bytes of text a task processes at a time, to bound memory. A longer text is processed whole.
SLICE_BYTES = 1 << 21
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES
CHUNK_CELLS = 1 << 14

# Words longer than this are hashed individually instead of on the vectorized path.
LONG_WORD_BYTES = 64

# SplitMix64 multipliers.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to wide rows, setting a small session batch size if none is configured.

    Every running task holds several copies of a batch, off-heap and in the Python worker.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices that each hold about `target_bytes` of `column`."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = lengths_to_offsets(lengths + 1)[:-1] // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the `lengths` of consecutive runs to start offsets, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range `i` has `lengths[i]` values from `starts[i]`, `step` apart."""
    offsets = lengths_to_offsets(lengths) * step
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(0, offsets[-1], step)
    return indices


def unpack_binary_column(
    column: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as `dtype`, and its row offsets. Assumes no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the `values` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to 64-bit `values`."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in zip(_HASH_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> shift
    return mixed


def hash_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in `texts`, and each text's offset into the hashes.

    `is_separator` returns a mask of the bytes that delimit words, which must include the space.
    """
    empty, padding = (pa.scalar(value, texts.type) for value in ("", " " * 8))
    data, offsets = unpack_binary_column(
        pc.binary_join_element_wise(texts, empty, padding)
    )
    boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = mix_hash64(
        uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    hashes += lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        block = uint64_windows[starts[pending] + byte_offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, offsets)


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[Batches, np.ndarray], None],
    shape: tuple,
    dtype,
) -> np.ndarray:
    """Run `accumulate` on each partition of `df` with a zeroed array, then sum those arrays.

    The partial arrays are reduced by chunk on the executors, so the driver collects only one array.
    """
    spark = df.sparkSession
    schema = "chunk long, cells binary"

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
        return pa.record_batch(
            {"chunk": pa.array(list(chunks), pa.int64()), "cells": cells}
        )

    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        accumulate(batches, total)
        starts = range(0, total.size, CHUNK_CELLS)
        chunks = {start: total.ravel()[start : start + CHUNK_CELLS] for start in starts}
        yield to_record_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        chunks = {}
        for batch in batches:
            for start, cells in zip(batch["chunk"].to_pylist(), batch["cells"]):
                chunks[start] = chunks.get(start, 0) + np.frombuffer(
                    cells.as_buffer(), dtype
                )
        yield to_record_batch(chunks)

    # Each task emits a whole array regardless of input size, so fewer, larger partitions are cheaper.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions // 4)
    partial_sums_df = map_batches(
        df.coalesce(num_partitions), compute_partial_sums, schema
    )
    total = np.zeros(shape, dtype)
    for start, cells in (
        partial_sums_df.repartition("chunk")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        total.ravel()[start : start + CHUNK_CELLS] = np.frombuffer(cells, dtype)
    return total
