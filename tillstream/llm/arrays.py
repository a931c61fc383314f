"""Vectorized text operations on flat Arrow and NumPy arrays, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SLICE_BYTES = 4 * 2**20


def slice_batch(
    batch: pa.RecordBatch, sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose row ``sizes`` sum to about ``target_size``."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1
    for start, end in pairwise(np.unique([0, *split_points, len(batch)]).tolist()):
        yield batch.slice(start, end - start)
    # An idle worker would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes of ``text`` to bound a task's memory usage."""
    for batch in batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]), _SLICE_BYTES)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of :func:`flat_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def stack_to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build a list array with one row per input array."""
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true at each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize on ASCII ``separators``, returning the words and each text's offsets into them."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = ~byte_mask(separators)[data]
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    words = to_binary_array(data[is_word_byte], word_offsets).dictionary_encode()
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
