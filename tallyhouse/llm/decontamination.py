"""Detect benchmark contamination in documents by winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every ``k``-gram and selects the minimum
hash in each winnowing window of ``t`` words. Two texts that share ``t`` consecutive words select
the same hash at the same offset in that passage, so there are no false negatives. Matching
fingerprints are extended to full benchmark windows and compared word for word, so there are no
false positives either.

Documents are scanned once. Only the context around a candidate match is shuffled, not the full text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import (
    Workspace,
    broadcast_if_small,
    doc_join_condition,
    bit_mask,
)
from tallyhouse.llm.strings import ascii_lower

# Matches runs of non-alphanumeric ASCII characters. Assumes A-Z has already been lowercased.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A packed fingerprint (the "mark" column) is a long with the hash in the high bits and the word
# position in the low bits, so the minimum over a winnowing window is its leftmost minimum hash.
# No Spark string can hold 2**30 words.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Maximum size of the broadcast bitmap prefilter in 64-bit words, regardless of benchmark size.
_PREFILTER_WORDS = 1 << 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The result has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by
    any matching window), ``spans`` (the matched ranges, with zero-based ``start`` and exclusive
    ``stop``), the sorted matching ``item_ids``, and ``contaminated`` (true if at least one word,
    and at least ``percent`` percent of all words, matched).

    A null text has no words, and an item without words matches nothing. An item with a null id
    counts toward matches but is omitted from ``item_ids``. Rows with the same ``doc_id`` (including
    null) and text are deduplicated.
    """
    windows = Workspace(docs.sparkSession).keep(
        _build_benchmark_windows(benchmark, window_words)
    )
    winnow_sizes = [
        row.stretch for row in windows.select("stretch").distinct().collect()
    ]
    candidates = _find_candidate_fingerprints(
        docs, windows, sorted(winnow_sizes) or [window_words], window_words
    )
    window_offsets = windows.select("fingerprint", "offset", "length").distinct()

    # Rows without a candidate only carry the document's word count. Their join keys match nothing
    # and vary by document to avoid skew.
    start = F.col("position") - F.col("offset")
    context_offset = start - F.col("context_start")
    window_tokens = F.when(
        start >= 0, F.slice("context", context_offset + 1, F.col("length"))
    )
    window = F.array_join(window_tokens, " ")
    # Aggregate repeats of a window within a document so that it is joined to its items only once.
    doc_keys = ("doc_id", "text_hash", "n_words")
    matches = (
        candidates.withColumn("fingerprint", F.coalesce("fingerprint", "text_hash"))
        .join(window_offsets, "fingerprint", "left")
        .groupBy(
            *doc_keys,
            F.coalesce(window, F.concat(F.lit("#"), "text_hash")).alias("window"),
        )
        .agg(
            F.collect_set(F.array(start, start + F.size(window_tokens) - 1)).alias(
                "places"
            )
        )
        .join(windows.select("window", "item_ids"), "window", "left")
    )
    occurrences = F.when(F.col("item_ids").isNotNull(), F.col("places"))
    hit_positions = F.flatten(
        F.transform("occurrences", lambda bounds: F.sequence(bounds[0], bounds[1]))
    )
    n_hit = F.size("hit").cast("long")
    return (
        matches.groupBy(*doc_keys)
        .agg(
            F.flatten(F.collect_list(occurrences)).alias("occurrences"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("hit", F.sort_array(F.array_distinct(hit_positions)))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            _positions_to_spans(F.col("hit")).alias("spans"),
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    contamination = find_contamination(docs, benchmark, window_words, percent)
    flags = contamination.select("doc_id", "text_hash", "contaminated")
    contaminated = Workspace(docs.sparkSession).keep(flags).where("contaminated")
    return docs.join(
        broadcast_if_small(contaminated),
        doc_join_condition(docs, contaminated),
        "left_anti",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its ``item_ids``, selected ``fingerprint`` and ``offset``.

    Matching a short item requires a winnowing window size (``stretch``) no longer than the item.
    Rounding down to a power of two limits the number of distinct sizes.
    """
    words, length = F.col("words"), F.col("length")
    sliding_windows = _tabulate_array(
        F.greatest(F.size(words) - window_words + 1, F.lit(1)),
        lambda start: F.slice(words, start + 1, window_words),
    )
    rounded_length = F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int")
    return (
        benchmark.select("item_id", _tokenize(F.col("text")).alias("words"))
        .select("item_id", F.explode_outer(sliding_windows).alias("words"))
        .withColumn("length", F.size(words))
        .where(length > 0)
        .withColumn(
            "stretch", F.when(length == window_words, length).otherwise(rounded_length)
        )
        .withColumn("mark", F.array_min(_fingerprint_ngrams(words, F.col("stretch"))))
        .select(
            "item_id",
            F.array_join(words, " ").alias("window"),
            "length",
            "stretch",
            F.shiftright("mark", _POSITION_BITS).alias("fingerprint"),
            _extract_position(F.col("mark")).alias("offset"),
        )
        .groupBy("window", "length", "stretch", "fingerprint", "offset")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _find_candidate_fingerprints(
    docs: DataFrame, windows: DataFrame, winnow_sizes: list[int], window_words: int
) -> DataFrame:
    """Return document fingerprints that may match a benchmark item, with their context words.

    Every document yields at least one row. Rows that fail the prefilter have a null
    ``fingerprint``, ``position`` and ``context``.
    """
    fingerprint = F.col("fingerprint")
    slot = F.pmod(F.shiftright(fingerprint, 6), F.lit(_PREFILTER_WORDS)).alias("slot")
    bit = bit_mask(fingerprint)
    prefilter = windows.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    is_candidate = F.col("bits").bitwiseAND(bit) != 0

    ngram_columns = {
        f"grams_{size}": _fingerprint_ngrams(F.col("words"), F.lit(size))
        for size in winnow_sizes
    }
    winnowed = F.concat(
        *(_winnow(F.col(f"grams_{size}"), F.lit(size)) for size in winnow_sizes)
    )
    position = _extract_position(F.col("mark"))
    context_start = F.greatest(position - window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words - 1)
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _tokenize(F.col("text")).alias("words"),
        )
        .withColumns(ngram_columns)
        .select("doc_id", "text_hash", "words", winnowed.alias("marks"))
        .select(
            "doc_id",
            "text_hash",
            "words",
            F.posexplode_outer("marks").alias("rank", "mark"),
        )
        .withColumn("fingerprint", F.shiftright("mark", _POSITION_BITS))
        .withColumn("slot", slot)
        .join(F.broadcast(prefilter), "slot", "left")
        .where(is_candidate | (F.coalesce("rank", F.lit(0)) == 0))
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_candidate, fingerprint).alias("fingerprint"),
            F.when(is_candidate, position).alias("position"),
            F.when(is_candidate, context).alias("context"),
            context_start.alias("context_start"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(
        F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS), ""
    )


def _ngram_length(winnow_size: Column) -> Column:
    """Choose n large enough that common phrases rarely match, small enough to drop most hashes."""
    return F.shiftright(winnow_size, 1) + 1


def _fingerprint_ngrams(words: Column, winnow_size: Column) -> Column:
    """Return the packed fingerprint (hash and position) of every n-gram in ``words``."""
    ngram_length = _ngram_length(winnow_size)

    def pack_fingerprint(start: Column) -> Column:
        ngram_hash = F.xxhash64(F.slice(words, start + 1, ngram_length))
        return F.shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start.cast("long"))

    return _tabulate_array(F.size(words) - ngram_length + 1, pack_fingerprint)


def _winnow(fingerprints: Column, winnow_size: Column) -> Column:
    """Select the minimum packed fingerprint in each winnowing window and deduplicate the result."""
    width = winnow_size - _ngram_length(winnow_size) + 1
    minima = _tabulate_array(
        F.size(fingerprints) - width + 1,
        lambda start: F.array_min(F.slice(fingerprints, start + 1, width)),
    )
    return F.array_distinct(minima)


def _tabulate_array(count: Column, value_at) -> Column:
    """Build the array ``[value_at(0), ..., value_at(count - 1)]``, empty if ``count`` < 1."""
    return F.transform(F.array_repeat(F.lit(True), count), lambda _, i: value_at(i))


def _extract_position(packed_fingerprint: Column) -> Column:
    return packed_fingerprint.bitwiseAND(_POSITION_MASK).cast("int")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct ``positions`` into contiguous half-open spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )
