"""Deduplicate substrings across documents using Rabin-Karp hashes of sliding word windows.

Window hashes are shuffled into buckets, and each bucket finds the lowest ``doc_id`` per hash.
Later occurrences are regrouped by document and merged into maximal intervals. Both shuffles use
packed binary blocks (``parcels``) of window locations (``places``) instead of one row per window.

The windows take several times the space of the compressed text, and the overhead grows with more
buckets and smaller blocks. They are therefore hash-partitioned into sequential passes, indexed by
``share``. Each pass scans the text once and leaves only its duplicate occurrences on disk.

Each task resolves local duplicates before the shuffle, so a very common passage reaches its bucket
only once per batch. Buckets are assigned by a second hash and their number scales with the corpus,
which keeps the false positive probability near 10^-13 per window at any corpus size.

Edge cases: null text has no words, and text shorter than a window is kept in full. Duplicates
within a document, or across rows with the same ``doc_id``, are not removed. Rows with a null
``doc_id`` cannot be ordered, so they are kept in full and never cause removals. Empty input returns
no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from termstar.llm.batches import (
    HASH_MULTIPLIERS,
    as_binaries,
    as_lists,
    rebatch_by_bytes,
    hash_words,
    offsets,
    positions_in_runs,
    rolling_hashes,
    run_starts,
    mix64,
    window_starts,
)
from termstar.llm.corpus import (
    Workspace,
    broadcast_if_small,
    coalesce_empty,
    unpack_struct,
    words,
)
from termstar.operators.joins import lookup_join
from termstar.session import get_shuffle_partitions

WINDOW_WORDS = 13

# Target bytes of input text per hashing batch and per shuffle bucket.
_BATCH_BYTES = 3 << 20
_BUCKET_BYTES = 4 << 20

# Identical windows hash to the same pass, and only one pass's windows are on disk at a time.
_NUM_HASH_PASSES = 3

# Number of windows a task buffers before packing, and the target number of duplicates per bucket.
_GATHERED_WINDOWS = 1 << 19

# A window's location. The variant distinguishes different texts with the same ID, otherwise 0.
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4")])

_PACKED_BLOCK_SCHEMA = "bucket long, places binary"
_OCCURRENCE_SCHEMA = "doc_id long, variant int, start int"
_INTERVALS_SCHEMA = "doc_id long, variant int, starts array<int>, ends array<int>"
_REMOVED_TYPE = "array<struct<start: int, end: int>>"

# Replaces the hash of a window already identified as a duplicate.
_RESOLVED_SENTINEL = np.uint64(0)


def remove_duplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``removed``, ``n_removed`` and ``kept_text``.

    A word is removed if any window containing it also occurs in a document with a smaller ID.
    ``removed`` lists the maximal word intervals (``start`` zero-based, ``end`` exclusive), and
    ``kept_text`` contains the remaining words, joined by single spaces.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    workspace = Workspace(documents.sparkSession)
    keyed = _with_variants(documents, workspace)
    with Workspace(documents.sparkSession) as temp_workspace:
        duplicates = _find_duplicate_windows(
            keyed.filter("doc_id IS NOT NULL"), window, temp_workspace
        )
        intervals = broadcast_if_small(
            workspace.keep(_removal_intervals(duplicates, window))
        )
    retained_spans_sql = """zip_with(concat(array(0), removed.end), concat(removed.start, array(size(words))),
        (start, end) -> slice(words, start + 1, end - start))"""
    deduplicated = (
        lookup_join(keyed, intervals, ["doc_id", "variant"])
        .select(
            "document",
            words("document.text").alias("words"),
            expr("coalesce(arrays_zip(starts, ends), array())")
            .cast(_REMOVED_TYPE)
            .alias("removed"),
        )
        .selectExpr(
            "document",
            "bigint(size(words)) AS n_words",
            "removed",
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            f"concat_ws(' ', flatten({retained_spans_sql})) AS kept_text",
        )
    )
    return unpack_struct(
        deduplicated, "document", "n_words", "removed", "n_removed", "kept_text"
    )


def _with_variants(documents: DataFrame, workspace: Workspace) -> DataFrame:
    hashed = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS text_hash", "struct(*) AS document"
    )
    conflict_flags = hashed.groupBy("doc_id").agg(
        expr("min(text_hash) != max(text_hash) AS clashes")
    )
    conflicting_ids = broadcast_if_small(
        workspace.keep(conflict_flags.filter("clashes"))
    )
    return lookup_join(hashed, conflicting_ids, ["doc_id"]).selectExpr(
        "doc_id", "if(clashes, text_hash, 0) AS variant", "document"
    )


def _find_duplicate_windows(
    keyed: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Materialize the locations of windows that also occur in a document with a smaller ID."""
    texts = keyed.select(
        "doc_id", "variant", coalesce_empty("document.text").alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // _NUM_HASH_PASSES // _BUCKET_BYTES,
        2 * get_shuffle_partitions(keyed.sparkSession),
    )

    def run_pass(share: int) -> DataFrame:
        hash_windows = partial(
            _hash_windows, window=window, share=share, buckets=buckets
        )
        grouped_blocks = texts.mapInArrow(
            hash_windows, f"{_PACKED_BLOCK_SCHEMA}, hashes binary"
        ).groupBy("bucket")
        return workspace.keep(
            grouped_blocks.applyInArrow(_find_later_occurrences, _OCCURRENCE_SCHEMA)
        )

    return reduce(DataFrame.union, map(run_pass, range(_NUM_HASH_PASSES)))


def _removal_intervals(duplicates: DataFrame, window: int) -> DataFrame:
    min_buckets = 2 * get_shuffle_partitions(duplicates.sparkSession)
    buckets = max(duplicates.count() // _GATHERED_WINDOWS, min_buckets)
    return (
        duplicates.mapInArrow(
            partial(_pack_by_document, buckets=buckets), _PACKED_BLOCK_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _merge_into_intervals(parcels, window), _INTERVALS_SCHEMA
        )
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, share: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash the windows for one pass and yield packed blocks, bucketed by hash."""
    chunks = (
        _windows_for_pass(batch, window, share)
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES)
    )
    for locations, hashes, partition_keys in _coalesce_chunks(chunks):
        hashes[hashes == _RESOLVED_SENTINEL] += np.uint64(1)
        is_duplicate = _occurs_in_earlier_document(hashes, locations["doc_id"])
        hashes[is_duplicate] = _RESOLVED_SENTINEL
        partition_keys[is_duplicate] = locations["doc_id"][is_duplicate].astype(
            np.uint64
        )
        yield pa.record_batch(
            _pack_blocks(partition_keys, buckets, locations, hashes=hashes)
        )


def _windows_for_pass(
    batch: pa.RecordBatch, window: int, share: int
) -> tuple[np.ndarray, ...]:
    """Return one pass's window locations, hashes and partition keys for a batch's distinct rows."""
    ids = np.column_stack([batch["doc_id"], batch["variant"]])
    ids, row_indices = np.unique(ids, axis=0, return_index=True)
    word_hashes, word_counts = hash_words(batch["text"].take(row_indices))
    starts, window_counts = window_starts(word_counts, window)
    partition_keys = rolling_hashes(word_hashes, starts, window, HASH_MULTIPLIERS[1])
    selected = np.flatnonzero(partition_keys % np.uint64(_NUM_HASH_PASSES) == share)
    starts = starts[selected]
    doc_indices = np.repeat(np.arange(len(ids)), window_counts)[selected]
    locations = _build_locations(
        *ids[doc_indices].T, starts - offsets(word_counts)[doc_indices]
    )
    return (
        locations,
        rolling_hashes(word_hashes, starts, window, HASH_MULTIPLIERS[0]),
        partition_keys[selected],
    )


def _find_later_occurrences(parcels: pa.Table) -> pa.Table:
    """Return the windows in a bucket that also occur in a document with a smaller ID."""
    locations = _unpack_locations(parcels)
    hashes = np.frombuffer(_concat_binaries(parcels["hashes"]), np.uint64)
    duplicates = locations[
        (hashes == _RESOLVED_SENTINEL)
        | _occurs_in_earlier_document(hashes, locations["doc_id"])
    ]
    return pa.table({name: duplicates[name] for name in _LOCATION_DTYPE.names})


def _pack_by_document(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack duplicate window locations into blocks, bucketed by document ID."""
    chunks = (
        tuple(batch[name].to_numpy() for name in _LOCATION_DTYPE.names)
        for batch in batches
    )
    for doc_ids, variants, starts in _coalesce_chunks(chunks):
        locations = _build_locations(doc_ids, variants, starts)
        yield pa.record_batch(
            _pack_blocks(doc_ids.astype(np.uint64), buckets, locations)
        )


def _merge_into_intervals(parcels: pa.Table, window: int) -> pa.Table:
    """Merge overlapping or adjacent windows into intervals for each text in a bucket."""
    locations = _unpack_locations(parcels)
    locations = locations[
        np.lexsort([locations[name] for name in reversed(_LOCATION_DTYPE.names)])
    ]
    cumulative_gaps = np.cumsum(np.diff(locations["start"], prepend=0) > window)
    interval_offsets = run_starts(
        locations["doc_id"], locations["variant"], cumulative_gaps
    )
    intervals = locations[interval_offsets]
    ends = np.maximum.reduceat(locations["start"], interval_offsets) + window
    doc_offsets = run_starts(intervals["doc_id"], intervals["variant"])
    doc_keys = {name: intervals[name][doc_offsets] for name in ("doc_id", "variant")}
    interval_counts = np.diff(doc_offsets, append=len(intervals))
    bounds = {
        "starts": as_lists(intervals["start"], interval_counts),
        "ends": as_lists(ends, interval_counts),
    }
    return pa.table({**doc_keys, **bounds})


def _occurs_in_earlier_document(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller ID."""
    order = np.argsort(hashes)
    ids = doc_ids[order]
    group_starts = run_starts(hashes[order])
    min_ids = np.repeat(
        np.minimum.reduceat(ids, group_starts), np.diff(group_starts, append=len(ids))
    )
    is_duplicate = np.empty(len(ids), bool)
    is_duplicate[order] = ids > min_ids
    return is_duplicate


def _build_locations(
    doc_ids: np.ndarray, variants: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    locations = np.empty(len(starts), _LOCATION_DTYPE)
    locations["doc_id"], locations["variant"], locations["start"] = (
        doc_ids,
        variants,
        starts,
    )
    return locations


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks column by column until there are enough windows to pack."""
    buffered, count = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        count += len(chunk[0])
        if count >= _GATHERED_WINDOWS:
            columns = list(map(np.concatenate, zip(*buffered)))
            buffered = []
            count = 0
            yield columns
    if count:
        yield list(map(np.concatenate, zip(*buffered)))


def _pack_blocks(
    partition_keys: np.ndarray,
    buckets: int,
    places: np.ndarray,
    **extra_columns: np.ndarray,
) -> dict:
    """Bucket windows by ``partition_keys`` and return columns with one block per non-empty bucket.

    Each block stores its locations as byte planes: all first bytes, then all second bytes, and so
    on. Most planes are constant, so shuffle compression reduces a location from 16 bytes to about 3.
    """
    partition_keys = (mix64(partition_keys) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(partition_keys, kind="stable")
    bucket_ids, sizes = np.unique(partition_keys, return_counts=True)
    record_bytes = places[order].view(np.uint8)
    planes = np.empty(places.nbytes, np.uint8)
    for byte, indices in enumerate(_byte_plane_indices(sizes)):
        planes[indices] = record_bytes[byte :: _LOCATION_DTYPE.itemsize]
    return {
        "bucket": bucket_ids.astype(np.int64),
        "places": as_binaries(planes, sizes * _LOCATION_DTYPE.itemsize),
        **{
            name: as_binaries(values[order], sizes)
            for name, values in extra_columns.items()
        },
    }


def _unpack_locations(parcels: pa.Table) -> np.ndarray:
    planes = np.frombuffer(_concat_binaries(parcels["places"]), np.uint8)
    sizes = pc.binary_length(parcels["places"]).to_numpy() // _LOCATION_DTYPE.itemsize
    record_bytes = np.empty_like(planes)
    for byte, indices in enumerate(_byte_plane_indices(sizes)):
        record_bytes[byte :: _LOCATION_DTYPE.itemsize] = planes[indices]
    return record_bytes.view(_LOCATION_DTYPE)


def _concat_binaries(binaries: pa.ChunkedArray) -> bytes:
    return b"".join(binaries.to_numpy())


def _byte_plane_indices(sizes: np.ndarray) -> Iterator[np.ndarray]:
    indices = np.repeat(
        offsets(sizes)[:-1] * _LOCATION_DTYPE.itemsize, sizes
    ) + positions_in_runs(sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(_LOCATION_DTYPE.itemsize):
        yield indices
        indices += strides
