"""Bounded edit distance check using banded sequence alignment."""

import numpy as np


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Uses Ukkonen's (1985) banded alignment. For each edit count, it tracks the furthest position in
    ``left`` on every diagonal that can still reach the final cell within the limit. For near
    duplicates, the cost is the sequence length plus the square of the edit distance.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    # Diagonal ``d`` aligns ``left[i]`` with ``right[i + d]``; its index is ``d + max_edits + 1``.
    furthest = np.full(2 * max_edits + 3, -max_edits - 2)
    furthest[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = max(-edits, target_diagonal - remaining_edits, -len(left))
        high = min(edits, target_diagonal + remaining_edits, len(right))
        diagonals = np.arange(low, high + 1)
        slots = diagonals + max_edits + 1
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.maximum(
            np.maximum(furthest[slots], furthest[slots + 1]) + 1, furthest[slots - 1]
        )
        furthest[slots] = _extend_diagonals(
            left, right, np.minimum(rows, ends), diagonals, ends
        )
        if furthest[target_diagonal + max_edits + 1] == len(left):
            return True
    return False


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance ``rows`` in place along their diagonals while the sequences match."""
    active = np.flatnonzero(rows < ends)
    positions = rows[active]
    for index in active[
        left[positions] == right[positions + diagonals[active]]
    ].tolist():
        row = int(rows[index])
        shift = int(diagonals[index])
        end = int(ends[index])
        stride = 128
        while row < end:
            stop = min(row + stride, end)
            mismatches = left[row:stop] != right[row + shift : stop + shift]
            first_mismatch = int(mismatches.argmax())
            if mismatches[first_mismatch]:
                row += first_mismatch
                break
            row, stride = stop, 2 * stride
        rows[index] = row
    return rows
