"""Compute Order MinHash sketches and shared k-mer counts for batches of texts.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
The k-mers of all texts are concatenated into flat arrays, and ``counts`` holds the number per text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termstar.llm.batches import (
    HASH_MULTIPLIERS,
    hash_words,
    offsets,
    positions_in_runs,
    rolling_hashes,
    run_starts,
    mix64,
    window_starts,
)

_LOW_HALF = np.uint64(0xFFFFFFFF)
_MAX_CELLS_PER_CHUNK = 1 << 22


def word_kmers(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of lowercased word k-mers and their count per text. Short texts are padded."""
    word_hashes, word_counts = hash_words(pc.utf8_lower(texts))
    padded = np.insert(
        word_hashes,
        np.repeat(offsets(word_counts)[1:], np.maximum(k - word_counts, 0)),
        0,
    )
    starts, kmer_counts = window_starts(np.maximum(word_counts, k), k)
    return mix64(rolling_hashes(padded, starts, k)), kmer_counts


def label_occurrences(kmers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its zero-based occurrence index within its text."""
    salted_kmers = kmers + np.repeat(
        mix64(np.arange(len(counts), dtype=np.uint64)), counts
    )
    order = np.argsort(salted_kmers, kind="stable")
    occurrence_indices = np.empty_like(kmers)
    occurrence_indices[order] = positions_in_runs(
        np.diff(run_starts(salted_kmers[order]), append=len(kmers))
    )
    return mix64(kmers + occurrence_indices * HASH_MULTIPLIERS[0])


def compute_sketches(
    labelled: np.ndarray, counts: np.ndarray, sketches: int, picks: int
) -> np.ndarray:
    """Return one row of sketch keys per text.

    Each key hashes the ``picks`` lowest-ranked k-mers under one permutation, in text order. A
    k-mer's rank is packed into the high 32 bits and its position into the low 32 bits, so a single
    minimum finds both.
    """
    salts = mix64(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    high_bits = labelled & ~_LOW_HALF
    positions = np.arange(len(labelled), dtype=np.uint64)
    text_starts = offsets(counts)[:-1]
    ranks = np.empty_like(labelled)
    selected_positions = np.empty((len(counts), sketches, picks), np.int64)
    for sketch_index, salt in enumerate(salts):
        np.multiply(high_bits, salt, out=ranks)
        ranks |= positions
        for pick in range(picks):
            min_positions = np.minimum.reduceat(ranks, text_starts) & _LOW_HALF
            ranks[min_positions] |= ~_LOW_HALF
            selected_positions[:, sketch_index, pick] = min_positions
    selected_positions.sort(axis=2)
    keys = salts
    for pick in range(picks):
        keys = mix64(keys + labelled[selected_positions[:, :, pick]])
    return keys


def count_shared_kmers(
    row_kmers: Sequence[np.ndarray], column_kmers: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of shared k-mer counts, including repeats, between two lists of texts."""
    sequences = [*row_kmers, *column_kmers]
    counts = np.array([len(kmers) for kmers in sequences])
    labelled = label_occurrences(np.concatenate(sequences).astype(np.uint64), counts)
    text_ids = np.repeat(np.arange(len(sequences)), counts)
    shared_kmers = np.intersect1d(
        labelled[text_ids < len(row_kmers)], labelled[text_ids >= len(row_kmers)]
    )
    shared_counts = np.zeros((len(row_kmers), len(column_kmers)))
    chunk_size = max(_MAX_CELLS_PER_CHUNK // len(sequences), 1)
    for start in range(0, len(shared_kmers), chunk_size):
        chunk = shared_kmers[start : start + chunk_size]
        indices = np.searchsorted(chunk, labelled) % len(chunk)
        in_chunk = chunk[indices] == labelled
        incidence = np.zeros((len(sequences), len(chunk)), np.float32)
        incidence[text_ids[in_chunk], indices[in_chunk]] = 1
        shared_counts += incidence[: len(row_kmers)] @ incidence[len(row_kmers) :].T
    return shared_counts
