"""Bit-parallel banded edit distance, storing each column of the band as an integer bit vector.

Uses the recurrence from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
distances" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 64
_MAX_CELLS_PER_CHUNK = 1 << 20


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Near duplicates align close to the diagonal, so the band starts narrow. It widens until it
    covers every alignment within the limit, so a negative result is also exact.
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    max_margin = (limit - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while _banded_distance(shorter, longer, margin, limit) > limit:
        if margin == max_margin:
            return False
        margin = min(16 * margin, max_margin)
    return True


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        min_length = min(len(left), len(right))
        mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
        prefix_length = mismatches[0] if len(mismatches) else min_length
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _banded_distance(
    shorter: np.ndarray, longer: np.ndarray, margin: int, limit: int
) -> int:
    """Return the minimum alignment cost within ``margin`` of the start and end diagonals.

    The cost never decreases along the end diagonal, so the scan exits once it exceeds ``limit``.
    Bit vectors follow the paper's notation: ``vp`` and ``vn`` mark positive and negative vertical
    deltas, ``hp`` positive horizontal deltas and ``d0`` zero diagonal deltas.
    """
    cost = len(longer) - len(shorter)
    width = cost + 2 * margin + 1
    band_mask = (1 << width) - 1
    diagonal_bit = 1 << (margin + cost)
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for match_mask in _iter_match_bitmasks(shorter, longer, margin, width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & diagonal_bit:
            cost += 1
            if cost > limit:
                break
        hp = vn | (band_mask ^ (d0 | vp))
        d0_shifted = d0 >> 1
        vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
    return cost


def _iter_match_bitmasks(
    shorter: np.ndarray, longer: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """For each element of ``shorter``, yield a bitmask of the matching rows in its band column."""
    if not len(shorter):
        return
    padded = np.full(len(longer) + 2 * margin, -1, np.int64)
    padded[margin : margin + len(longer)] = longer
    columns = sliding_window_view(padded, width)
    step = max(_MAX_CELLS_PER_CHUNK // width, 1)
    for start in range(0, len(shorter), step):
        mask = columns[start : start + step] == shorter[
            start : start + step, None
        ].astype(np.int64)
        packed = np.packbits(mask, axis=1, bitorder="little")
        data = packed.tobytes()
        bytes_per_mask = packed.shape[1]
        for offset in range(0, len(data), bytes_per_mask):
            yield int.from_bytes(data[offset : offset + bytes_per_mask], "little")
