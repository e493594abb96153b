"""Text quality classification using boosted trees over document-level statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, ranges, reduce_segments, sum_segments
from tallyhouse.llm.boosting import BoostingParams, Forest, sigmoid
from tallyhouse.llm.classifiers import (
    sample_labelled_docs,
    apply_text_udf,
    collect_training_data,
)
from tallyhouse.llm.runtime import Workspace
from tallyhouse.llm.text_profile import (
    CharClass,
    EncodedTextParts,
    character_counts,
    safe_ratio,
)

_LONG_WORD_LENGTH = 25
_SHORT_LINE_LENGTH = 30


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is labelled good.

    The score depends only on the text, so identical texts get the same score. Null text is scored
    as empty text, whose statistics are all 0.
    """

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        params: BoostingParams = BoostingParams(depth=4),
    ) -> Self:
        """Train on at most ``max_examples`` documents with a ``label`` (1 = good) in ``labels``.

        Features are computed on the executors, so the text is never collected to the driver. With
        single-class labels all texts get the same score, and with no labels they score 0.5.
        """
        with Workspace(docs.sparkSession) as work:
            examples = sample_labelled_docs(docs, labels, max_examples, work).select(
                F.xxhash64("text").alias("example"),
                "label",
                apply_text_udf(_extract_features, "text", "array<double>").alias(
                    "features"
                ),
            )
            features, metadata = collect_training_data(
                examples, len(document_statistics(pa.array([""])))
            )
        return cls(Forest.fit(features, metadata["label"].to_numpy(), params))

    def score(self, text: Column | str = "text") -> Column:
        """Return the quality score of ``text``, computed on the executors without a shuffle."""
        forest = self.forest
        return apply_text_udf(
            lambda texts: sigmoid(forest.margins(_extract_features(texts))), text
        )


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent length, composition and repetition statistics for each text."""
    char_counts = character_counts(texts)
    n_characters = char_counts.sum(axis=0)
    words = EncodedTextParts.words(texts)
    lines = EncodedTextParts.lines(texts)
    word_length = words.each(pc.utf8_length(words.distinct))
    line_length = lines.each(pc.utf8_length(lines.distinct))
    word_counts, vocab_offsets = words.tally(words.numbers)
    mean_log_count = safe_ratio(
        sum_segments(word_counts * np.log(word_counts), vocab_offsets), words.sizes
    )
    is_first_word = ranges(0, words.sizes) == 0
    prev_ids = np.where(is_first_word, -1, np.roll(words.numbers, 1)).astype(np.int64)
    bigram_ids = (
        pa.array(mix64(prev_ids << 32 | words.numbers))
        .dictionary_encode()
        .indices.to_numpy()
    )

    def match_ratio(parts: EncodedTextParts, pattern: str) -> np.ndarray:
        return parts.mean(parts.each(pc.match_substring_regex(parts.distinct, pattern)))

    def duplicate_ratio(
        parts: EncodedTextParts, distinct_offsets: np.ndarray
    ) -> np.ndarray:
        return safe_ratio(parts.sizes - np.diff(distinct_offsets), parts.sizes)

    return {
        "characters": n_characters,
        **{
            f"{kind.name.lower()}_share": safe_ratio(char_counts[kind], n_characters)
            for kind in CharClass
        },
        "words": words.sizes,
        "mean_word_length": words.mean(word_length),
        "long_word_share": words.mean(word_length > _LONG_WORD_LENGTH),
        "lettered_word_share": match_ratio(words, r"\pL"),
        "repeated_word_share": duplicate_ratio(words, vocab_offsets),
        "repeated_pair_share": duplicate_ratio(words, words.tally(bigram_ids)[1]),
        "stutter_share": words.mean(prev_ids == words.numbers),
        "top_word_share": safe_ratio(
            reduce_segments(np.maximum, word_counts, vocab_offsets), words.sizes
        ),
        "word_entropy": np.log(np.maximum(words.sizes, 1)) - mean_log_count,
        "lines": lines.sizes,
        "words_per_line": safe_ratio(words.sizes, lines.sizes),
        "short_line_share": lines.mean(line_length < _SHORT_LINE_LENGTH),
        "closed_line_share": match_ratio(lines, r"[.!?\"”。]$"),
        "repeated_line_share": duplicate_ratio(lines, lines.tally(lines.numbers)[1]),
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))
