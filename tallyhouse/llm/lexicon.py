"""Learn lexicons of words and word prefixes that indicate toxic text in any language."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_to_segment_ids, split_text_batches
from tallyhouse.llm.text_profile import EncodedTextParts

# Term prefix lengths in characters. 0 means the whole word; prefixes match inflected forms.
TERM_LENGTHS = (0, 3, 5, 7)
# A term's grade is the number of threshold pairs it meets. Each pair is a minimum share of its
# occurrences in toxic documents and a minimum log-likelihood ratio against the base rate.
GRADE_THRESHOLDS = ((0.7, 10.0), (0.97, 5.0))
# Maximum number of terms per lexicon. Those with the highest log-likelihood ratio are kept.
MAX_TERMS = 20_000

_LEADING_PUNCTUATION = "\"'([{<*_#-“‘«¿¡"
_TRAILING_PUNCTUATION = string.punctuation + "”’»…"
# Matches digits and symbols that replace letters ("1d10t") or separate them ("i.d.i.o.t").
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL{3}"
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._")


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and their grades, keyed by each prefix length in ``TERM_LENGTHS``."""

    terms: dict[int, pa.Array]
    grades: dict[int, np.ndarray]

    def grade(self, normalized_words: pa.Array, length: int) -> np.ndarray:
        """Return the grade of each word's term at this prefix ``length``, or 0 if not found."""
        indices = pc.index_in(
            _extract_terms(normalized_words, length), self.terms[length]
        ).fill_null(-1)
        return np.append(self.grades[length], np.int8(0))[indices.to_numpy()]


def normalize_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase ``words``, strip surrounding punctuation and undo obfuscation.

    Returns the normalized words and a boolean mask of those that were obfuscated.
    """
    stripped = pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(words), _LEADING_PUNCTUATION), _TRAILING_PUNCTUATION
    )
    is_obfuscated = pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
    deobfuscated = [
        word.translate(_DEOBFUSCATION_TABLE)
        for word in stripped.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            stripped, is_obfuscated, pa.array(deobfuscated, stripped.type)
        ),
        is_obfuscated,
    )


def learn_lexicons(examples: DataFrame, n_folds: int) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one trained on all folds.

    ``examples`` must have ``text``, ``label`` and ``fold`` columns.
    """
    toxic, total = F.col("toxic"), F.col("total")
    doc_counts = _compute_out_of_fold_counts(
        examples.withColumn("uses", F.lit(1)), [], n_folds
    )
    base_rates = doc_counts.select(
        "lexicon", ((toxic + 0.5) / (total + 1)).alias("rate")
    )
    term_counts = examples.mapInArrow(
        _count_terms, "length long, term string, fold long, label long, uses long"
    )
    toxic_rate = F.try_divide(toxic, total)
    base_rate = F.col("rate")
    llr = _log_likelihood_term(toxic, toxic_rate, base_rate) + _log_likelihood_term(
        total - toxic, 1 - toxic_rate, 1 - base_rate
    )
    grade = sum(
        (
            (toxic_rate >= min_toxic_rate) & (toxic_rate > base_rate) & (llr >= min_llr)
        ).cast("int")
        for min_toxic_rate, min_llr in GRADE_THRESHOLDS
    )
    ranked_terms = (
        _compute_out_of_fold_counts(term_counts, ["length", "term"], n_folds)
        .where(toxic >= 2)
        .join(F.broadcast(base_rates), "lexicon")
        .withColumns({"grade": grade.cast("byte"), "evidence": llr})
        .where(F.col("grade") > 0)
        .orderBy(F.desc("evidence"), "length", "term", "lexicon")
        .limit((n_folds + 1) * MAX_TERMS)
        .toArrow()
    )

    def build_lexicon(lexicon_id: int) -> Lexicon:
        top_terms = ranked_terms.filter(pc.field("lexicon") == lexicon_id)[:MAX_TERMS]
        by_length = {
            length: top_terms.filter(pc.field("length") == length)
            for length in TERM_LENGTHS
        }
        return Lexicon(
            {
                length: table["term"].combine_chunks()
                for length, table in by_length.items()
            },
            {length: table["grade"].to_numpy() for length, table in by_length.items()},
        )

    return [build_lexicon(lexicon_id) for lexicon_id in range(n_folds + 1)]


def _extract_terms(normalized_words: pa.Array, length: int) -> pa.Array:
    return (
        pc.utf8_slice_codeunits(normalized_words, 0, length)
        if length
        else normalized_words
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by batch, fold and label. Each distinct word counts once per document."""
    for batch in split_text_batches(batches):
        words = EncodedTextParts.words(batch["text"])
        normalized = normalize_words(words.distinct)[0].dictionary_encode()
        doc_word_keys = np.sort(
            offsets_to_segment_ids(words.bounds) << 32 | words.each(normalized.indices)
        )
        doc_indices, word_ids = np.divmod(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0], 1 << 32
        )
        group_ids = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
            doc_indices
        ]
        for length in TERM_LENGTHS:
            terms = _extract_terms(normalized.dictionary, length).dictionary_encode()
            term_ids = terms.indices.to_numpy()[word_ids]
            group_term_keys, counts = np.unique(
                group_ids << 32 | term_ids, return_counts=True
            )
            fold, label = np.divmod(group_term_keys >> 32, 2)
            yield pa.record_batch(
                {
                    "length": np.full(len(group_term_keys), length),
                    "term": terms.dictionary.take(group_term_keys % (1 << 32)),
                    "fold": fold,
                    "label": label,
                    "uses": counts,
                }
            )


def _compute_out_of_fold_counts(
    counts: DataFrame, key_columns: list[str], n_folds: int
) -> DataFrame:
    """Sum ``toxic`` and ``total`` counts per key and ``lexicon``, excluding its held-out fold."""

    def sum_excluding_fold(held_out_fold: int) -> Column:
        count = F.when(F.col("fold") != held_out_fold, F.col("uses")).otherwise(0)
        return F.struct(
            F.lit(held_out_fold).alias("lexicon"),
            F.sum(count * F.col("label")).alias("toxic"),
            F.sum(count).alias("total"),
        )

    by_lexicon = F.array(*map(sum_excluding_fold, range(n_folds + 1))).alias(
        "by_lexicon"
    )
    return (
        counts.groupBy(*key_columns)
        .agg(by_lexicon)
        .select(*key_columns, F.inline("by_lexicon"))
    )


def _log_likelihood_term(
    count: Column, observed_rate: Column, expected_rate: Column
) -> Column:
    return F.when(count > 0, count * F.log(observed_rate / expected_rate)).otherwise(0)
