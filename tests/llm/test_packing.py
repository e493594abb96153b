"""Tests for best-fit packing against a brute-force search, and its constraints on skewed input."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.packing import best_fit, pack_documents
from tallyhouse.sources.frames import create_small_dataframe

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
marks = st.none() | st.integers(0, 3)


def check_bins(pieces, capacity, max_per_source):
    """Assert that every bin satisfies the constraints and return the mean bin utilization."""
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(other.n_tokens for other in bins[piece.bin_id])
        assert piece.bin_offset + piece.n_tokens <= capacity
        bins[piece.bin_id].append(piece)
    for column, limit in (("source", max_per_source), ("cluster", 1)):
        counts_per_bin = Counter(
            (row.bin_id, row[column]) for row in pieces if row[column] is not None
        )
        assert max(counts_per_bin.values(), default=0) <= limit
    return sum(piece.n_tokens for piece in pieces) / capacity / len(bins)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 10), marks, marks), min_size=1), st.integers(1, 3)
)
def test_assigns_each_piece_to_fullest_compatible_bin(pieces, max_per_source):
    bins = []
    for (size, source, cluster), placement in zip(
        pieces, best_fit(*zip(*pieces), 10, max_per_source)
    ):
        candidates = [
            (bin_id, used)
            for bin_id, bin_pieces in enumerate(bins)
            if (used := sum(piece[0] for piece in bin_pieces)) + size <= 10
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < max_per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        ]
        assert placement == max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins += [] if candidates else [[]]
        bins[placement[0]].append((size, source, cluster))


def test_packs_all_edge_case_rows_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.randrange(130),
            rng.choice(["hot", "hot", "a", "b", None]),
            max(n % 900, 300),
        )
        for n in range(1000)
    ]
    rows += [(None, 5, None, None)] * 700 + [
        (-1, None, "a", 1),
        (-2, -7, "a", 1),
        (-3, 0, "a", 1),
    ]
    rows += [(-4, 100, "a", None), (-5, 101, "a", None), (-6, 30_000, "hot", 2)]
    lengths_df = create_small_dataframe(spark, rows, LENGTHS_SCHEMA).withColumns(
        dict.fromkeys(["piece", "pool", "copies", "bin_id"], F.lit("extra"))
    )

    pieces, repartitioned_pieces = (
        pack_documents(
            lengths_df.repartition(partitions), 100, 2, pool_size=300
        ).collect()
        for partitions in (1, 5)
    )

    assert Counter(pieces) == Counter(repartitioned_pieces)
    check_bins(pieces, 100, 2)
    assert Counter(
        (row.doc_id, row.piece, row.token_start, row.n_tokens) for row in pieces
    ) == (
        Counter(
            (doc_id, start // 100, start, min(max(size or 0, 0) - start, 100))
            for doc_id, size, _, _ in rows
            for start in range(0, max(size or 0, 1), 100)
        )
    )
    num_pools = 1 + len(pieces) // 300
    assert max(Counter(row.bin_id % num_pools for row in pieces).values()) < 400


def test_query_packs_all_tokens_with_high_utilization(spark, sample):
    pieces = queries.sequence_packing(spark, sample).collect()
    assert check_bins(pieces, 2048, 2) > 0.98
    tokens_per_doc = Counter()
    for piece in pieces:
        tokens_per_doc[piece.doc_id] += piece.n_tokens
    shards_df = queries.token_shards(spark, sample)
    assert tokens_per_doc == dict(shards_df.select("doc_id", "n_tokens").collect())


def test_empty_table(spark):
    assert (
        pack_documents(create_small_dataframe(spark, [], LENGTHS_SCHEMA)).collect()
        == []
    )
