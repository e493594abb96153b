"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and candidate verification.

A text is represented as a sequence of shingles, each labelled with its occurrence index. A sketch
holds the few shingles with the smallest hashes, in text order. Two texts share a sketch only if
those shingles, their occurrence indices and their order match, so collisions track edit similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays
from tallyhouse.llm.alignment import within_edit_distance

# Every non-alphanumeric ASCII character is a word separator.
_TRANSLATION_TABLE = arrays.build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum number of hashes computed at once for a single text.
_HASH_BATCH_SIZE = 1 << 21
# Lets a similarity exactly at the threshold pass despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if both the Jaccard similarity of their shingle sets and their
    edit similarity (1 - word edit distance / longer length) reach ``threshold``. A text shorter
    than ``shingle_words`` is treated as a single shingle.

    Texts that share a fraction ``s`` of their labelled shingles, in the same order, match on a
    given sketch with probability about ``s ** minima``. With the defaults, the false negative rate
    for pairs exactly at the threshold is 3 in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 4
    sketches: int = 24

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each shingle, in order. ``words`` must not be empty."""
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for start in range(width):
            hashes += words[start : start + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def shingle_set(self, words: np.ndarray) -> np.ndarray:
        """Return the distinct shingle hashes, sorted."""
        sorted_hashes = np.sort(self.shingles(words))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Return one hash per sketch, or an empty array if the text has no words."""
        if not len(words):
            return np.empty(0, np.int64)
        labelled_shingles = _hash_occurrences(self.shingles(words))
        n_minima = min(self.minima, len(labelled_shingles))
        multipliers = arrays.mix64(np.arange(1, self.sketches + 1)) | np.uint64(1)
        batch_size = max(_HASH_BATCH_SIZE // len(labelled_shingles), 1)
        min_positions = [
            np.sort(
                np.outer(batch, labelled_shingles).argpartition(n_minima - 1)[
                    :, :n_minima
                ]
            )
            for batch in np.split(
                multipliers, range(batch_size, self.sketches, batch_size)
            )
        ]
        hashes = multipliers
        for shingle in labelled_shingles[np.concatenate(min_positions)].T:
            hashes = (hashes ^ shingle) * _HASH_MULTIPLIER
        return hashes.view(np.int64)

    def links(
        self, texts: Sequence[np.ndarray], groups: np.ndarray, n_probes: int
    ) -> Iterator[tuple[int, int]]:
        """Yield enough index pairs to connect the first ``n_probes`` texts to their near duplicates.

        Texts already in the same group, or connected by earlier pairs, are not compared. A thousand
        near duplicates therefore need about a thousand alignments rather than half a million.
        """
        groups = groups.copy()
        sizes, bitmaps = _build_shared_shingle_bitmaps(
            [self.shingle_set(words) for words in texts]
        )
        n_shared = np.bitwise_count(bitmaps).sum(axis=1)
        for probe in range(min(n_probes, len(texts) - 1)):
            candidates = (
                probe + 1 + np.flatnonzero(groups[probe + 1 :] != groups[probe])
            )
            min_overlap = (
                (sizes[candidates] + sizes[probe])
                * self.threshold
                / (1 + self.threshold)
            )
            can_match = (
                np.minimum(n_shared[candidates], n_shared[probe]) + _ROUNDING_TOLERANCE
                >= min_overlap
            )
            candidates = candidates[can_match]
            min_overlap = min_overlap[can_match]
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[probe]).sum(axis=1)
            for other in candidates[
                overlap + _ROUNDING_TOLERANCE >= min_overlap
            ].tolist():
                if groups[other] != groups[probe] and self._align(
                    texts[probe], texts[other]
                ):
                    groups[groups == groups[other]] = groups[probe]
                    yield probe, other

    def _align(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_distance = int(
            (1 - self.threshold) * max(len(left), len(right)) + _ROUNDING_TOLERANCE
        )
        return within_edit_distance(left, right, max_distance)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each word, ignoring ASCII case, and the per-text offsets."""
    hashes, offsets = arrays.word_hashes(texts, _TRANSLATION_TABLE)
    return hashes.astype(np.uint32), offsets


def _hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index."""
    order = np.argsort(shingles, kind="stable")
    sorted_hashes = shingles[order]
    positions = np.arange(len(shingles), dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        positions * np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    )
    occurrence_index = np.empty_like(positions)
    occurrence_index[order] = positions - run_starts
    return arrays.mix64(shingles + occurrence_index)


def _build_shared_shingle_bitmaps(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and its membership bitmap over the shingles found in multiple sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    is_shared_entry = is_shared[shingle_ids]
    word_index, bit_index = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids[is_shared_entry]], 64
    )
    set_index = np.repeat(np.arange(len(sets)), sizes)[is_shared_entry]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_index, word_index), np.uint64(1) << bit_index.view(np.uint64)
    )
    return sizes, bitmaps
