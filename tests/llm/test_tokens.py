"""Tests for token counts and token shards against the tokenizer's output on unsplit texts."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.errors import WriteConflictError
from tallyhouse.llm import queries
from tallyhouse.llm.pretokens import get_tokenizer_path
from tallyhouse.llm.simple8b import BLOCK_IDS, pack, unpack
from tallyhouse.llm.token_counts import build_token_counter
from tallyhouse.llm.token_shards import (
    decode_segment,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)


def whole(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def generate_edge_case_texts():
    """Generate synthetic texts from characters that could cause incorrect split boundaries."""
    rng = random.Random(3)
    parts = [*"ab'st1.|<= \n\t\r \u0085 　éßΣ̸́", " ", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 100_000)]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]
)
@pytest.mark.parametrize("table_entries", [0, 500])
def test_counts_match_tokenizer_regardless_of_lookup_table_size(
    spark, name, table_entries
):
    texts = generate_edge_case_texts()
    docs = documents(spark, [(None, text) for text in texts])
    count_tokens = build_token_counter(docs, get_tokenizer_path(name), table_entries)
    actual = Counter(map(tuple, docs.select("text", count_tokens("text")).collect()))
    assert actual == Counter(
        zip(texts, map(len, whole(get_tokenizer_path(name), texts)))
    )


def test_unsupported_pre_tokenizer_falls_back_to_unsplit_texts(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(queries.TRAINING_TOKENIZER)).read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    counts_df = docs.select(
        "doc_id", build_token_counter(docs, str(path))("text")
    ).sort("doc_id")
    assert [row[1] for row in counts_df.collect()] == list(
        map(len, whole(str(path), EDGE_CASE_TEXTS))
    )


def test_count_query_needs_no_shuffle(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    token_counts = map(
        len, whole(get_tokenizer_path(queries.COUNTING_TOKENIZER), docs["text"])
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in zip(docs["doc_id"], docs["text"], token_counts)
    ]
    counts_df = queries.token_counts(spark, sample)
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.floats(0, 1),
    st.floats(0, 1),
)
def test_packed_ids_round_trip_for_any_range(runs, fraction_a, fraction_b):
    rng = np.random.default_rng(len(runs))
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, size) for bits, size in runs)]
    )
    packed = pack(ids.astype(np.uint32))
    start, stop = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    assert np.array_equal(unpack(packed), ids)
    assert np.array_equal(unpack(packed, start, stop), ids[start:stop])


def test_rare_large_id_is_escaped_without_increasing_bit_width():
    ids = np.full(BLOCK_IDS, 2, np.uint32)
    ids[100::200] = 50_000
    packed = pack(ids)
    assert packed.escapes.tolist() == [50_000] * 5
    assert len(packed.words) == -(-BLOCK_IDS // 30)


def test_shards_store_documents_in_order(spark, tmp_path):
    path = get_tokenizer_path(queries.TRAINING_TOKENIZER)
    rows = [
        (7 * i % 4001 - 50, text) for i, text in enumerate(generate_edge_case_texts())
    ]
    rows += [(5000, "b"), (5000, "a"), (5000, "a")]
    folder = tmp_path / "token shards"
    write_token_shards(
        documents(spark, [*rows, (None, "no id")]), str(folder), path, 70_000, 5
    )

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    expected = [[*ids, 70_000] for ids in whole(path, [text for _, text in rows])]
    actual = read_token_shards(spark, str(folder)).sort("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        np.cumsum(list(map(len, expected)))
    )

    shards = [
        decode_segment(file.read_bytes()) for file in sorted(folder.glob("*.s8b"))
    ]
    assert len(shards) == 5
    stream = np.concatenate([unpack(packed) for _, _, packed in shards])
    assert np.array_equal(stream, np.concatenate(expected))
    with pytest.raises(WriteConflictError):
        write_token_shards(documents(spark, rows), str(folder), path)


def test_shard_query_matches_tokenizer_output(spark, large_sample):
    docs = (
        pq.read_table(f"{large_sample}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected, start = [], 0
    encoded = whole(get_tokenizer_path(queries.TRAINING_TOKENIZER), docs["text"])
    for doc_id, ids in zip(docs["doc_id"], encoded):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(map(tuple, queries.token_shards(spark, large_sample).collect()))
        == expected
    )


def test_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    path = get_tokenizer_path(queries.TRAINING_TOKENIZER)
    assert docs.select(build_token_counter(docs, path)("text")).collect() == []
    write_token_shards(docs, str(tmp_path), path)
    assert read_token_shards(spark, str(tmp_path)).collect() == []
