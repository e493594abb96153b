"""Tests for the backoff automaton against a recursive reference n-gram model."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import deal
from tallyhouse.llm.automaton import Smoothing
from tallyhouse.llm.language_model import score_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words

END_TOKEN = None


class ReferenceNgramModel:
    """Reference implementation of the language model, using dictionaries of n-gram counts."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.followed = Counter()
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[*history[start:], word] += 1
                    self.followed[history[start:]] += 1
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def events(self, text):
        tokens = [
            END_TOKEN,
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            END_TOKEN,
        ]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i]

    def probability(self, history, word):
        ngram_count = self.counts[*history, word]
        history_count = self.followed[history]
        if not history:
            return (ngram_count + 0.5) / (
                history_count + 0.5 * (len(self.vocabulary) + 1)
            )
        backoff_prob = self.probability(history[1:], word)
        prior = Smoothing.strength * history_count**Smoothing.growth
        return (
            (ngram_count + prior * backoff_prob) / (history_count + prior)
            if history_count
            else backoff_prob
        )

    def figures(self, text):
        events = list(self.events(text))
        return (
            len(events),
            sum(self.counts[word,] > 0 for _, word in events),
            self.followed[()],
            pytest.approx(
                sum(math.log10(self.probability((), word)) for _, word in events), 1e-9
            ),
            pytest.approx(
                sum(math.log10(self.probability(*event)) for event in events), 1e-9
            ),
        )


def figures(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score


def test_probabilities_sum_to_one_after_any_history():
    model = ReferenceNgramModel(["a b a b c", "b c a", ""], 3)
    for history in [
        (),
        (END_TOKEN,),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"c", b"c"),
        (b"new", b"new"),
    ]:
        total = sum(
            model.probability(history, word) for word in [*model.vocabulary, b"unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    texts = [" ".join(words(rng, rng.randrange(300), 6)) for _ in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "W1 w2 NEVER seen w1 w2",
        " ".join(words(rng, 60_000, 90)),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[0])]
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id and doc_id % 5], order
    )

    scores = score_documents(
        documents(spark, rows), F.col("doc_id") % 5 != 0, order, shard_tokens=3000
    ).collect()

    assert len(scores) == len(rows)
    for row in scores:
        assert figures(row) == model.figures(texts[row.doc_id or 0])


def test_query_fits_on_training_split_and_scores_all_documents(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3
    )

    scores = queries.language_model_scores(spark, sample).collect()

    assert len(scores) == len(texts)
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    for row in scores:
        assert figures(row) == model.figures(texts[row.doc_id])
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        documents(spark, [(1, "two words")]), F.lit(False)
    ).collect()
    assert figures(row) == (3, 0, 0, 0, 0)
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_scores_are_independent_of_region_size(spark, sample, stored_plans):
    docs_df = queries.read_table(spark, sample, "documents").repartition(12, "doc_id")
    direct_df, relayed_df = (
        score_documents(
            docs_df, F.col("doc_id") % 5 != 1, shard_tokens=20_000, region_blocks=size
        )
        for size in (10_000, 4)
    )
    # Three n-gram orders, with two passes each.
    assert sum("relay" in plan for plan in stored_plans) == 6
    assert sorted(relayed_df.collect()) == sorted(direct_df.collect())


def test_sharding_has_no_overhead_for_empty_shards():
    order, used_shards, offsets = deal(
        np.array([10**12 + 7, 5, 7, 10**12 - 1], np.uint64), 10**12
    )
    assert (order.tolist(), offsets.tolist()) == ([1, 0, 2, 3], [0, 1, 3, 4])
    assert used_shards.tolist() == [5, 7, 10**12 - 1]
    assert [part.tolist() for part in deal(np.empty(0, np.uint64), 3)] == [[], [], [0]]
