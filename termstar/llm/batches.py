"""Shared executor-side helpers for splitting Arrow batches by size and hashing word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers of the SplitMix64 generator. They also serve as bases of polynomial hashes.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def byte_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield item index ranges of about ``limit`` bytes, exceeding it by at most one item."""
    if len(sizes):
        yield from pairwise(
            [*run_starts(offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
        )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text``, which must not be null."""
    for batch in batches:
        for start, end in byte_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    run_offsets = offsets(sizes)
    return np.arange(run_offsets[-1]) - np.repeat(run_offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def as_binaries(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array with one entry per consecutive run of ``values``."""
    offset_buf = pa.array(offsets(sizes) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offset_buf, pa.py_buffer(values)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return tokens.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash in place of each word."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], word_counts


def window_starts(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets of sliding windows that fit within one text, and the count per text."""
    n_windows = np.maximum(counts - width + 1, 0)
    return (
        np.repeat(offsets(counts)[:-1], n_windows) + positions_in_runs(n_windows),
        n_windows,
    )


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    width: int,
    base: np.uint64 = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute Rabin-Karp hashes, modulo 2^64, of the windows of ``width`` values at ``starts``.

    Each window's polynomial is the difference of two prefix sums, rescaled to the window's start,
    so the cost is independent of the width.
    """
    base_inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base_inverse)), out=prefix_sums[1:]
    )
    scale = np.cumprod(np.full(len(values), base))[starts + width - 1]
    return (prefix_sums[starts + width] - prefix_sums[starts]) * scale


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
