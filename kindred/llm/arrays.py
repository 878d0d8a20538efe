"""Helpers for vectorised processing of text batches, represented as flat arrays with offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Tasks process about this much text at a time, plus one document, which bounds their memory usage.
SLICE_BYTES = 512 * 1024

# The multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_size` bytes, or list elements, in `column`."""
    for batch in batches:
        if batch.num_rows:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch[column].type)
                else pc.binary_length
            )
            starts = lengths_to_offsets(length_fn(batch[column]).to_numpy())[:-1]
            split_points = np.flatnonzero(np.diff(starts // target_size)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *split_points, batch.num_rows])
            )
    # The worker is reused for other tasks, whose NumPy arrays cannot use memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array with one element per segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(segments: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. Inverse of `as_binary`."""
    offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy())
    itemsize = np.dtype(dtype).itemsize
    if not offsets[-1]:
        return np.empty(0, dtype), offsets
    segments = segments.cast(pa.binary())
    _, offsets_buffer, data_buffer = segments.buffers()
    start_byte = np.frombuffer(offsets_buffer, np.int32)[segments.offset]
    return (
        np.frombuffer(data_buffer, dtype, offsets[-1] // itemsize, start_byte),
        offsets // itemsize,
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the offset of each text's first word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    return words.dictionary_encode(), offsets


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash for every word. Each distinct word is hashed once."""
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[words.indices.to_numpy()]


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * HASH_MULTIPLIERS[0] + second
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS[1:]):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))
