"""Map-side token counting with a two-tier cache in front of the tokenizer.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to a per-worker cache and then to the tokenizer. Pre-tokens are never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    from_binary_array,
    mix64,
    iter_chunk_slices,
    read_uint64_le,
    sum_segments,
    split_text_batches,
)
from tallyhouse.llm.pretokens import PieceEncoder
from tallyhouse.llm.runtime import configure_spark, sanitize_text

# Slots store the full pre-token (15 bytes plus a length byte), so lookups have no false positives.
_KEY_BYTES = 15
_SLOT_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u8"), ("n_tokens", "u1")])
_MAX_PROBES = 3
# The broadcast table covers frequent pre-tokens, so workers need only a small cache and chunk size.
_CACHE_BYTES = 40 << 20
_CHUNK_BYTES = 2 << 20


def build_token_counter(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 1 << 18,
    sample_docs: int = 8192,
) -> Callable[[Column | str], Column]:
    """Build a column function whose token counts exactly match the tokenizer's encoding.

    No special tokens, truncation or padding are applied. Null text is treated as empty, and each
    row is counted independently.

    The lookup table holds the ``table_entries`` most frequent pre-tokens in a sample of about
    ``sample_docs`` documents, at 34 bytes per entry. Both parameters affect only performance.
    """
    spark = configure_spark(docs.sparkSession)
    encoder = PieceEncoder.load(spark, tokenizer_path, _CACHE_BYTES)
    find_frequent = partial(_find_frequent_pieces, encoder, table_entries)
    # The sample size does not grow with the corpus, so a single partition is enough.
    frequent_pieces = (
        docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
        .select(sanitize_text("text").alias("text"))
        .repartition(1)
        .mapInArrow(find_frequent, "piece string, n_tokens long")
        .toArrow()
    )
    broadcast_table = spark.sparkContext.broadcast(_build_hash_table(frequent_pieces))

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            pieces, offsets = encoder.split(texts[chunk])
            n_tokens = _lookup_token_counts(broadcast_table.value, pieces)
            misses = np.flatnonzero(n_tokens < 0)
            n_tokens[misses] = np.diff(encoder.encode(pieces.take(misses))[1])
            totals[chunk] = sum_segments(n_tokens, offsets)
        return pa.array(totals)

    return lambda text: count_tokens(sanitize_text(text))


def _find_frequent_pieces(
    encoder: PieceEncoder, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``most`` pre-tokens that fit a slot, with token counts, most frequent first."""
    top_counts = pa.table(
        {"values": pa.array([], pa.string()), "counts": pa.array([], pa.int64())}
    )
    for batch in split_text_batches(batches):
        batch_counts = pa.Table.from_struct_array(
            encoder.split(batch["text"])[0].value_counts()
        )
        candidates = batch_counts.filter(
            pc.less_equal(pc.binary_length(batch_counts["values"]), _KEY_BYTES)
        )
        grouped = pa.concat_tables([top_counts, candidates]).group_by(
            "values", use_threads=False
        )
        top_counts = grouped.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )
        top_counts = top_counts.sort_by([("counts", "descending")])[: 2 * most]
    pieces = top_counts["values"][:most].combine_chunks()
    yield pa.record_batch(
        {"piece": pieces, "n_tokens": np.diff(encoder.encode(pieces)[1])}
    )


def _build_hash_table(frequent_pieces: pa.Table) -> np.ndarray:
    """Build a linear-probing table at load factor 0.5, dropping entries past the probe limit."""
    table = np.zeros(2 * len(frequent_pieces) + _MAX_PROBES, _SLOT_DTYPE)
    entries = np.zeros(len(frequent_pieces), _SLOT_DTYPE)
    entries["head"], entries["tail"], slots = _compute_keys_and_slots(
        frequent_pieces["piece"], len(table)
    )
    entries["n_tokens"] = frequent_pieces["n_tokens"].to_numpy()
    for _ in range(_MAX_PROBES):
        target_slots, first_indices = np.unique(slots, return_index=True)
        to_insert = first_indices[table["tail"][target_slots] == 0]
        table[slots[to_insert]] = entries[to_insert]
        entries = np.delete(entries, to_insert)
        slots = np.delete(slots, to_insert) + 1
    return table


def _lookup_token_counts(table: np.ndarray, pieces: pa.Array) -> np.ndarray:
    """Look up each pre-token's token count in ``table``, returning -1 on a miss."""
    head, tail, slots = _compute_keys_and_slots(pieces, len(table))
    n_tokens = np.full(len(pieces), -1)
    pending = np.arange(len(pieces))
    for _ in range(_MAX_PROBES):
        is_hit = (table["head"][slots] == head) & (table["tail"][slots] == tail)
        n_tokens[pending[is_hit]] = table["n_tokens"][slots[is_hit]]
        misses = np.flatnonzero(~is_hit)
        pending = pending[misses]
        head = head[misses]
        tail = tail[misses]
        slots = slots[misses] + 1
    return n_tokens


def _compute_keys_and_slots(
    pieces: pa.Array, table_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two 64-bit halves of each pre-token's key and its initial probe slot."""
    data, offsets = from_binary_array(pieces, np.uint8)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    head = read_uint64_le(data, starts, sizes)
    tail = read_uint64_le(data, starts + 8, sizes - 8) << np.uint64(8) | sizes.view(
        np.uint64
    )
    slots = mix64(mix64(head) + tail) % np.uint64(table_size - _MAX_PROBES + 1)
    return head, tail, slots.view(np.int64)
