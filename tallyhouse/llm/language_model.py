"""Score documents with a distributed, corpus-wide n-gram model that need not fit on one machine.

Documents are packed into blocks of a few megabytes. Each block sends its distinct n-grams, with
their training counts, to the shard that owns each n-gram, and the shard responds with the sum over
all blocks. From the responses, each block builds the part of the backoff automaton reachable from
its own text and uses it to score that text. Nothing is pruned or broadcast.

A block emits each n-gram once, regardless of frequency. Blocks are grouped into regions of bounded
size. With multiple regions, relays pre-aggregate and forward each region's requests. This limits
skew: even an n-gram that occurs in every block reaches its shard only once per region.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.automaton import (
    END_TOKEN,
    NGramAutomaton,
    Smoothing,
    extract_ngrams,
)
from tallyhouse.llm.runtime import Workspace, select_texts
from tallyhouse.llm.strings import WHITESPACE
from tallyhouse.sources.frames import union_all

_TRANSLATION_TABLE = arrays.build_translation_table(WHITESPACE.encode())
# Counts are encoded as one byte. This sentinel means "read the next value from the overflow list".
_COUNT_OVERFLOW_SENTINEL = 255
# Relayed requests are shuffled twice, so relays process half of the shards per pass.
_RELAY_PASSES = 2

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, trains array<boolean>, vocabulary binary, tokens binary, "
    "n_tokens long, train_tokens long"
)
_REQUEST_SCHEMA = (
    "block long, shard long, fingerprints binary, small binary, large binary"
)
_RESPONSE_SCHEMA = "block long, shard long, small binary, large binary, n_seen long"
_SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = 500_000,
    region_blocks: int = 10_000,
) -> DataFrame:
    """Score every row of ``docs`` with a model trained on the rows where ``is_training`` is true.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. N-grams are
    identified by 64-bit fingerprints, with one shard per ``shard_tokens`` tokens. The result has
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), the text's
    log10 probability under the unigram model (``base_score``) and using n-grams of up to ``order``
    words (``score``), and the corpus-wide ``train_tokens`` count. Neither ``shard_tokens`` nor
    ``region_blocks`` (the number of blocks whose requests one task aggregates) affects the result.

    A null text is treated as empty, and a null ``is_training`` as false. Every row is counted and
    scored independently, regardless of its id. Without training rows, every token is unknown and
    all scores are 0.
    """
    result_workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        texts = select_texts(
            docs, F.coalesce(is_training, F.lit(False)).alias("trains")
        )
        blocks = workspace.keep(texts.mapInArrow(_to_blocks, _BLOCK_SCHEMA))
        sizes = blocks.agg(
            F.count("*"), F.sum("n_tokens"), F.sum("train_tokens")
        ).first()
        n_blocks, n_tokens, train_tokens = (size or 0 for size in sizes)
        regions = 1 + n_blocks // region_blocks
        shards = 1 + n_tokens // (regions * shard_tokens)
        n_passes = _RELAY_PASSES if regions > 1 else 1

        # Run one pass of one n-gram length at a time, so only that pass's requests are on disk.
        responses = {}
        for length in range(order, 0, -1):
            requests = blocks.mapInArrow(
                partial(_request_counts, length, shards), _REQUEST_SCHEMA
            )
            requests_by_pass = (
                requests.where(F.col("shard") % n_passes == i) for i in range(n_passes)
            )
            totals = union_all(
                workspace.keep(_resolve_count_requests(df, shards, regions))
                for df in requests_by_pass
            )
            responses[length] = totals.withColumn("length", F.lit(length))
        vocab_size = responses[1].agg(F.sum("n_seen")).first()[0] or 0

        def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _score_block(
                block, block_responses, shards, smoothing, train_tokens, vocab_size
            )

        scores = (
            blocks.groupBy("block")
            .cogroup(union_all(responses.values()).groupBy("block"))
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )
        return result_workspace.keep(scores).withColumn(
            "train_tokens", F.lit(train_tokens).cast("long")
        )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of texts into one row of word hashes and dictionary-encoded tokens."""
    for batch_index, batch in enumerate(arrays.split_text_batches(batches)):
        hashes, offsets = arrays.word_hashes(batch["text"], _TRANSLATION_TABLE)
        # The end token's hash, 0, comes first, so its dictionary index is ``END_TOKEN``.
        encoded = pa.array(np.insert(hashes, offsets, 0)).dictionary_encode()
        # Frequent words get low indices, so the high bytes compress well when stored together.
        byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
        token_counts = np.diff(offsets) + 1
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | batch_index],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
                "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
                "n_tokens": [token_counts.sum()],
                "train_tokens": [token_counts[np.asarray(batch["trains"])].sum()],
            }
        )


def _read_block(blocks: pa.Table | pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
    """Decode a block's word hashes, tokens and text offsets. Offsets skip the leading end token."""
    byte_planes = np.frombuffer(
        zstandard.decompress(blocks["tokens"][row].as_py()), np.uint8
    )
    tokens = byte_planes.reshape(4, -1).T.ravel().view(np.int32).astype(np.int64)
    vocabulary = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)
    return vocabulary, tokens, np.flatnonzero(tokens == END_TOKEN)


def _request_counts(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct ``length``-grams and their training counts, grouped by shard."""
    for blocks in batches:
        for row in range(len(blocks)):
            vocabulary, tokens, offsets = _read_block(blocks, row)
            ngrams = extract_ngrams(vocabulary, tokens, length)[-1]
            train_mask = np.repeat(
                np.asarray(blocks["trains"][row].values), np.diff(offsets)
            )
            train_ngram_ids = ngrams.ending_at[1:][train_mask]
            counts = np.bincount(
                train_ngram_ids[train_ngram_ids >= 0], minlength=len(ngrams.word)
            )
            yield _build_shard_requests(
                blocks["block"][row], ngrams.fingerprint, counts, shards
            )


def _build_shard_requests(
    sender_id: pa.Scalar, fingerprints: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition the sender's distinct n-grams into one request row per non-empty shard."""
    order, shard_ids, offsets = arrays.deal(fingerprints, shards)
    return pa.record_batch(
        {
            "block": pa.repeat(sender_id, len(shard_ids)),
            "shard": shard_ids,
            "fingerprints": arrays.to_binary_array(fingerprints[order], offsets),
            **_encode_counts(counts[order], offsets),
        }
    )


def _resolve_count_requests(
    requests: DataFrame, shards: int, regions: int
) -> DataFrame:
    """Return the global counts for each request, pre-aggregating in relays if ``regions`` > 1.

    Each relay handles one shard of one region. It sends requests to the ``shards * regions``
    global shards in the same way as a block.
    """
    if regions == 1:
        return requests.groupBy("shard").applyInArrow(_sum_counts, _RESPONSE_SCHEMA)
    global_shards = shards * regions

    def merge_requests(relay_requests: pa.Table) -> pa.Table:
        fingerprints, ngram_ids, _ = _deduplicate_ngrams(relay_requests)
        counts = np.bincount(ngram_ids, _decode_counts(relay_requests)).astype(np.int64)
        return pa.table(
            _build_shard_requests(
                relay_requests["relay"][0], fingerprints, counts, global_shards
            )
        )

    def route_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints, ngram_ids, offsets = _deduplicate_ngrams(relay_requests)
        totals = _extract_response_counts(fingerprints, responses, global_shards)
        return _build_responses(
            relay_requests,
            totals[ngram_ids],
            offsets,
            pc.sum(responses["n_seen"]).as_py(),
        )

    relay_id = F.pmod(F.xxhash64("block"), F.lit(regions)) * shards + F.col("shard")
    relays = requests.withColumn("relay", relay_id).groupBy("relay")
    totals = _resolve_count_requests(
        relays.applyInArrow(merge_requests, _REQUEST_SCHEMA), global_shards, regions=1
    )
    return relays.cogroup(totals.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _sum_counts(requests: pa.Table) -> pa.Table:
    """Sum the n-gram counts for one shard and return a response for each request."""
    _, ngram_ids, offsets = _deduplicate_ngrams(requests)
    totals = np.bincount(ngram_ids, _decode_counts(requests)).astype(np.int64)
    return _build_responses(
        requests, totals[ngram_ids], offsets, np.count_nonzero(totals)
    )


def _deduplicate_ngrams(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct fingerprints, their inverse indices, and each request's offsets."""
    fingerprints, offsets = arrays.from_binary_array(
        requests["fingerprints"], np.uint64
    )
    encoded = pa.array(fingerprints).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray, n_seen: int
) -> pa.Table:
    """Encode ``totals`` as responses in request order. Only the first row carries ``n_seen``."""
    seen_counts = np.zeros(len(requests), np.int64)
    seen_counts[0] = n_seen
    request_keys = {name: requests[name] for name in ("block", "shard")}
    return pa.table(
        {**request_keys, **_encode_counts(totals, offsets), "n_seen": seen_counts}
    )


def _extract_response_counts(
    fingerprints: np.ndarray, responses: pa.Table, shards: int
) -> np.ndarray:
    """Decode one sender's ``responses`` into counts aligned with its ``fingerprints``."""
    counts = np.empty(len(fingerprints), np.int64)
    counts[arrays.deal(fingerprints, shards)[0]] = _decode_counts(
        responses.sort_by("shard")
    )
    return counts


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    shards: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    vocabulary, tokens, offsets = _read_block(block, 0)
    levels = extract_ngrams(vocabulary, tokens, pc.max(responses["length"]).as_py())
    counts = [
        _extract_response_counts(
            ngrams.fingerprint,
            responses.filter(pc.equal(responses["length"], n)),
            shards,
        )
        for n, ngrams in enumerate(levels, start=1)
    ]

    word_probabilities = smoothing.word_probabilities(
        counts[0], train_tokens, vocab_size
    )
    automaton = NGramAutomaton.build(levels, counts, word_probabilities, smoothing)
    text_tokens = tokens[1:]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained_on": block["trains"][0].values,
            "n_tokens": np.diff(offsets),
            "n_known": arrays.sum_segments((counts[0] > 0)[text_tokens], offsets),
            "base_score": arrays.sum_segments(
                np.log10(word_probabilities)[text_tokens], offsets
            ),
            "score": arrays.sum_segments(automaton.traverse(text_tokens), offsets),
        }
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_SENTINEL)
    return {
        "small": arrays.to_binary_array(
            np.minimum(counts, _COUNT_OVERFLOW_SENTINEL).astype(np.uint8), offsets
        ),
        "large": arrays.to_binary_array(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = arrays.from_binary_array(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_SENTINEL] = arrays.from_binary_array(
        rows["large"], np.int64
    )[0]
    return counts
