"""Simple-8b encoding (Anh and Moffat, 2010) of 32-bit ids, with escapes and block offsets.

The top four bits of each 64-bit word are a selector giving the count and bit width of the ids
packed into the other 60 bits, least significant first. An all-ones slot is an escape marker: its
id is the next entry in a separate array, so one outlier does not widen the adjacent slots. Words
never span blocks, and each block's word and escape offsets are stored, so any range of ids can be
decoded independently.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets, ranges

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
_SELECTOR_SHIFT = np.uint64(60)


class PackedIds(NamedTuple):
    """Encoded ids. Row ``b`` of ``offsets`` holds the word and escape offsets of block ``b``."""

    n_ids: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ``ids``, zero-padding the last block."""
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_IDS)).reshape(
        -1, BLOCK_IDS
    )
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
    best_selectors = _choose_selectors(blocks, 8 * escape_dtype.itemsize).ravel()

    # Each word's start depends on the previous word, so advance all blocks one word at a time.
    is_word_start = np.zeros(blocks.size, bool)
    cursors = np.arange(0, blocks.size, BLOCK_IDS)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _COUNTS[best_selectors[cursors]]
        cursors = cursors[cursors % BLOCK_IDS > 0]
    word_starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[word_starts]
    shifts, slot_masks = _get_slot_layout(selectors)
    is_escaped = (blocks.ravel() >= slot_masks) & (slot_masks > 0)
    words = np.bitwise_or.reduceat(
        np.minimum(blocks.ravel(), slot_masks) << shifts, word_starts
    )
    words |= selectors.astype(np.uint64) << _SELECTOR_SHIFT
    offsets = [
        sizes_to_offsets(flags.reshape(blocks.shape).sum(1))
        for flags in (is_word_start, is_escaped)
    ]
    escapes = blocks.ravel()[is_escaped].astype(escape_dtype)
    return PackedIds(len(ids), np.column_stack(offsets), words, escapes)


def unpack(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    stop = packed.n_ids if stop is None else min(stop, packed.n_ids)
    word_start, escape_start = packed.offsets[start // BLOCK_IDS]
    word_stop, escape_stop = packed.offsets[-(-stop // BLOCK_IDS)]
    words = packed.words[word_start:word_stop]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    shifts, slot_masks = _get_slot_layout(selectors)
    ids = np.repeat(words, _COUNTS[selectors]) >> shifts & slot_masks
    ids[(ids == slot_masks) & (slot_masks > 0)] = packed.escapes[
        escape_start:escape_stop
    ]
    return ids[start % BLOCK_IDS :][: stop - start].astype("<u4")


def _choose_selectors(blocks: np.ndarray, escape_bits: int) -> np.ndarray:
    """Choose the selector that minimizes bits per id for a word starting at each position."""
    # Each cost is bits per id in fixed point, with the selector packed into the low four bits.
    min_costs = np.full(blocks.shape, np.iinfo(np.uint32).max, np.uint32)
    cum_escapes = np.zeros((len(blocks), BLOCK_IDS + 1), np.uint8)
    for selector, (count, width) in enumerate(zip(_COUNTS.tolist(), _WIDTHS.tolist())):
        # The uint8 cumulative sum can overflow, but differences over fewer than 256 ids are exact.
        np.cumsum(
            blocks >= max((1 << width) - 1, 1),
            axis=1,
            dtype=np.uint8,
            out=cum_escapes[:, 1:],
        )
        escape_cost = (escape_bits << 10) // count if width else 1 << 17
        cost = (cum_escapes[:, count:] - cum_escapes[:, :-count]) * np.uint32(
            escape_cost << 4
        )
        cost += (64 << 10) // count << 4 | selector
        in_bounds_costs = min_costs[:, : BLOCK_IDS + 1 - count]
        np.minimum(in_bounds_costs, cost, out=in_bounds_costs)
    return (min_costs & 15).astype(np.uint8)


def _get_slot_layout(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and all-ones mask of each slot in words with the given ``selectors``."""
    counts = _COUNTS[selectors]
    widths = _WIDTHS[selectors]
    shifts = ranges(0, counts).astype(np.uint8) * np.repeat(widths, counts)
    return shifts, np.repeat((np.uint64(1) << widths) - np.uint64(1), counts)
