"""Character and word counts over batches of texts, used to build classifier features."""

import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, sum_segments


class CharClass(IntEnum):
    """Character classes. Code points above U+FFFF, mostly emoji, are classified as ``OTHER``."""

    LOWER, UPPER, DIGIT, SPACE, PAUSE, EXCLAMATION, QUESTION, SYMBOL, OTHER = range(9)


def _classify_char(char: str) -> CharClass:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return CharClass.UPPER if category in ("Lu", "Lt") else CharClass.LOWER
    if char.isspace():
        return CharClass.SPACE
    if char in "!?":
        return CharClass.EXCLAMATION if char == "!" else CharClass.QUESTION
    if char in ".,;:'\"" or category in ("Pd", "Pi", "Pf"):
        return CharClass.PAUSE
    return {"N": CharClass.DIGIT, "P": CharClass.SYMBOL, "S": CharClass.SYMBOL}.get(
        category[0], CharClass.OTHER
    )


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)


def character_counts(texts: pa.Array) -> np.ndarray:
    """Count characters by class, with one row per ``CharClass`` and one column per text."""
    counts = np.empty((len(CharClass), len(texts)))
    for index, text in enumerate(texts.to_numpy(zero_copy_only=False)):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        counts[:, index] = np.bincount(
            _CHAR_CLASS_TABLE.take(code_points, mode="clip"), minlength=len(counts)
        )
    return counts


@dataclass(frozen=True)
class EncodedTextParts:
    """Dictionary-encoded words or lines of a batch of texts; ``numbers`` indexes ``distinct``.

    This lets a property be computed once per distinct value instead of once per occurrence.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split ``texts`` into whitespace-delimited words."""
        word_lists = pc.utf8_split_whitespace(texts)
        return cls._of(word_lists.flatten(), word_lists)

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Split ``texts`` into trimmed, non-blank lines."""
        line_lists = pc.split_pattern(texts, "\n")
        return cls._of(pc.utf8_trim_whitespace(line_lists.flatten()), line_lists)

    @classmethod
    def _of(cls, parts: pa.Array, part_lists: pa.ListArray) -> Self:
        encoded = parts.dictionary_encode()
        is_nonempty = pc.binary_length(parts).to_numpy() > 0
        sizes = sum_segments(is_nonempty, part_lists.offsets.to_numpy())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_nonempty],
            sizes_to_offsets(sizes),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.bounds)

    def each(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand ``values`` from one per distinct part to one per occurrence."""
        return np.asarray(values)[self.numbers]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-occurrence ``values`` within each text, returning 0 if it has no parts."""
        return safe_ratio(sum_segments(values, self.bounds), self.sizes)

    def tally(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count each distinct 32-bit key per text; return the counts and per-text offsets."""
        pairs, counts = np.unique(
            offsets_to_segment_ids(self.bounds) << 32 | keys, return_counts=True
        )
        return counts, np.searchsorted(pairs >> 32, np.arange(len(self.bounds)))


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide two arrays of counts, returning 0 where both are 0."""
    return numerator / np.maximum(denominator, 1)
