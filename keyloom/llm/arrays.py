"""Vectorized NumPy and Arrow helpers for tasks that process batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-batch limits within a task. The byte limit is approximate; the row limit is a hard cap.
MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 2048


class EncodedWords:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and text i spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: np.ndarray = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = lengths_to_offsets(
            is_word.to_numpy(zero_copy_only=False)
        )[token_lists.offsets.to_numpy()]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        digests = map(xxhash.xxh3_64_intdigest, map(str.encode, self.vocabulary))
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position in ``codes`` of every ``width``-word window that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given positions in ``codes``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that task memory usage does not depend on the session's batch size."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            size // MAX_BATCH_ROWS,
        )
        split_points = [
            *find_run_starts(lengths_to_offsets(row_sizes)[:-1] // size),
            batch.num_rows,
        ]
        for start, end in pairwise(split_points):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain memory that the JVM needs.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. Each key must have few rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_group_offsets(batch[key])[-2]
        if last_group_start or buffered and buffered[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def find_group_offsets(keys: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.concatenate(
        [[0], np.flatnonzero(pc.not_equal(keys[1:], keys[:-1])) + 1, [len(keys)]]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash for each sliding window of ``width`` hashes."""
    return sliding_reduce(hashes, width, lambda left, right: mix64(left) + right)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into values and offsets. The inverse of ``pack_binary``."""
    column = column.cast(pa.binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(memoryview(data)[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
