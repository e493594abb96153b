"""Toxicity scoring with calibrated boosted trees over dense document-level features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_to_segment_ids, split_text_batches
from tallyhouse.llm.boosting import BoostingParams, Forest, IsotonicCalibrator, sigmoid
from tallyhouse.llm.classifiers import (
    sample_labelled_docs,
    apply_text_udf,
    collect_training_data,
)
from tallyhouse.llm.lexicon import (
    GRADE_THRESHOLDS,
    TERM_LENGTHS,
    Lexicon,
    learn_lexicons,
    normalize_words,
)
from tallyhouse.llm.runtime import Workspace
from tallyhouse.llm.text_profile import (
    CharClass,
    EncodedTextParts,
    character_counts,
    safe_ratio,
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine euch euer "
    "tu toi te ton ta tes vous votre "
    "tú ti tus usted ustedes vosotros"
).split()
# A lexicon match targets the reader if it is within this many words of a second-person pronoun.
_PROXIMITY_WINDOW = 5
_FOLDS = 8
# Calibration maps many margins to the same probability. Blend in the raw score to break ties.
_TIE_BREAK_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that predicts the calibrated probability that a text is toxic.

    Scores depend only on the text, so identical texts get identical scores. Null text is treated
    as empty, with all features equal to 0.
    """

    lexicon: Lexicon
    forest: Forest
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        params: BoostingParams = BoostingParams(depth=2, feature_share=0.35),
    ) -> Self:
        """Train on up to ``max_examples`` documents with a ``label`` (1 = toxic) in ``labels``.

        Both the lexicon and the forest overfit their training data, so lexicon features and
        calibration margins are computed out of fold. If the labels contain only one class, all
        scores are close to that label. With no labels, all scores are close to 0.
        """
        with Workspace(docs.sparkSession) as workspace:
            examples = (
                sample_labelled_docs(docs, labels, max_examples, workspace)
                .withColumn("example", F.xxhash64("text"))
                .withColumn("fold", F.pmod("example", F.lit(_FOLDS)))
            )
            lexicons = learn_lexicons(examples, _FOLDS)
            features, metadata = collect_training_data(
                examples.mapInArrow(
                    partial(_extract_out_of_fold_features, lexicons),
                    "example long, fold long, label int, features array<double>",
                ),
                len(extract_toxicity_features(lexicons[-1], pa.array([""]))),
            )
        targets = metadata["label"].to_numpy()
        folds = metadata["fold"].to_numpy()
        margins = np.zeros(len(targets))
        for held_out in (folds == fold for fold in np.unique(folds)):
            margins[held_out] = Forest.fit(
                features[~held_out], targets[~held_out], params
            ).margins(features[held_out])
        return cls(
            lexicons[-1],
            Forest.fit(features, targets, params),
            IsotonicCalibrator.fit(margins, targets),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the toxicity score of ``text``, computed without a shuffle."""
        return apply_text_udf(
            partial(_predict_scores, self.lexicon, self.forest, self.calibration), text
        )


def filter_toxic_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Train a model on ``labels`` and keep the documents that score below ``threshold``."""
    return docs.where(ToxicityModel.fit(docs, labels).score() < threshold)


def extract_toxicity_features(
    lexicon: Lexicon, texts: pa.Array
) -> dict[str, np.ndarray]:
    """Extract lexicon, second-person, capitalization, punctuation and obfuscation features."""
    words = EncodedTextParts.words(texts)
    normalized, is_obfuscated = normalize_words(words.distinct)
    grades_by_length = [
        lexicon.grade(normalized, term_length) for term_length in TERM_LENGTHS
    ]
    max_grade = np.max(grades_by_length, axis=0)
    text_ids = offsets_to_segment_ids(words.bounds)
    matches = np.flatnonzero(words.each(max_grade))

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    features = {"words": words.sizes}
    for name, grades in (("word", grades_by_length[0]), ("stem", max_grade)):
        for grade in range(1, len(GRADE_THRESHOLDS) + 1):
            hits = matches[grades[words.numbers[matches]] >= grade]
            n_distinct_hits = count_per_text(
                np.unique(text_ids[hits] << 32 | words.numbers[hits]) >> 32
            )
            features[f"{name}_density_{grade}"] = safe_ratio(
                count_per_text(text_ids[hits]), words.sizes
            )
            features[f"{name}_variety_{grade}"] = n_distinct_hits

    # Offset word positions per text so that proximity windows never cross text boundaries.
    pronouns = np.flatnonzero(
        words.each(pc.is_in(normalized, pa.array(_SECOND_PERSON_PRONOUNS)))
    )
    pronoun_pos, match_pos = (
        pos + _PROXIMITY_WINDOW * text_ids[pos] for pos in (pronouns, matches)
    )
    window_start, window_end = np.searchsorted(
        pronoun_pos, [match_pos - _PROXIMITY_WINDOW, match_pos + _PROXIMITY_WINDOW + 1]
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.distinct), pc.greater(pc.binary_length(normalized), 1)
    )
    char_counts = character_counts(texts)
    n_chars = char_counts.sum(axis=0)
    return features | {
        "second_person_rate": safe_ratio(
            count_per_text(text_ids[pronouns]), words.sizes
        ),
        "aimed_share": safe_ratio(
            count_per_text(text_ids[matches[window_end > window_start]]),
            count_per_text(text_ids[matches]),
        ),
        "capital_rate": safe_ratio(
            char_counts[CharClass.UPPER],
            char_counts[[CharClass.LOWER, CharClass.UPPER]].sum(0),
        ),
        "shouted_word_rate": words.mean(words.each(is_all_caps)),
        "exclamation_rate": safe_ratio(char_counts[CharClass.EXCLAMATION], n_chars),
        "question_rate": safe_ratio(char_counts[CharClass.QUESTION], n_chars),
        "symbol_rate": safe_ratio(char_counts[CharClass.SYMBOL], n_chars),
        "disguised_word_rate": words.mean(words.each(is_obfuscated)),
        "disguised_hit_rate": words.mean(
            words.each(np.asarray(is_obfuscated) & (max_grade > 0))
        ),
    }


def _build_feature_matrix(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_toxicity_features(lexicon, texts).values()))


def _predict_scores(
    lexicon: Lexicon, forest: Forest, calibration: IsotonicCalibrator, texts: pa.Array
) -> np.ndarray:
    margins = forest.margins(_build_feature_matrix(lexicon, texts))
    return (1 - _TIE_BREAK_WEIGHT) * calibration(margins) + _TIE_BREAK_WEIGHT * sigmoid(
        margins
    )


def _extract_out_of_fold_features(
    lexicons: Sequence[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each example's features using the lexicon trained with its fold held out."""
    for batch in split_text_batches(batches):
        for fold in batch["fold"].unique().to_pylist():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = pa.array(
                list(_build_feature_matrix(lexicons[fold], fold_batch["text"]))
            )
            yield fold_batch.select(["example", "fold", "label"]).append_column(
                "features", features
            )
