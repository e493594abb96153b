"""Tests for the boosted trees, and for the toxicity and quality models on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import BoostingParams, Forest, IsotonicCalibrator
from tallyhouse.llm.classifiers import sample_labelled_docs
from tallyhouse.llm.lexicon import TERM_LENGTHS, Lexicon
from tallyhouse.llm.quality import QualityModel, document_statistics
from tallyhouse.llm.runtime import Workspace
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    filter_toxic_documents,
    extract_toxicity_features,
)
from tallyhouse.sources.frames import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"
# Insults made up for the tests.
TOXIC_TERMS = ["zorblat", "quixnard", "whopsel"]
LEXICON = Lexicon(
    {
        length: pa.array([] if length else TOXIC_TERMS, pa.string())
        for length in TERM_LENGTHS
    },
    {length: np.array([] if length else [2, 2, 1], np.int8) for length in TERM_LENGTHS},
)


def test_forest_learns_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(int)
    forest = Forest.fit(features[:2000], labels[:2000], BoostingParams(trees=40))
    assert np.mean((forest.margins(features[2000:]) > 0) == labels[2000:]) > 0.97

    def traverse(tree, row, node=0):
        if node >= forest.feature.shape[1]:
            return forest.leaf_value[tree, node - forest.feature.shape[1]]
        go_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse(tree, row, 2 * node + 1 + go_right)

    expected = [
        forest.bias + sum(traverse(tree, row) for tree in range(40))
        for row in features[:20]
    ]
    assert forest.margins(features[:20]) == pytest.approx(expected)


def test_isotonic_calibration_pools_adjacent_violators():
    calibrate = IsotonicCalibrator.fit(
        np.array([0, 1, 2, 2, 3, 4.0]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrate(np.array([-9, 1, 2, 2.5, 9])) == pytest.approx(
        [0, 1 / 3, 1 / 3, 2 / 3, 1]
    )


def test_toxicity_features():
    texts = [
        "You ZORBLAT!! a b c d e f z0rbl@t whopsel",
        "thank you",
        "(q.u.i.x.n.a.r.d)",
        "",
    ]
    features = extract_toxicity_features(LEXICON, pa.array(texts))
    assert features["word_density_1"] == pytest.approx([0.3, 0, 1, 0])
    assert features["word_density_2"] == pytest.approx([0.2, 0, 1, 0])
    assert features["aimed_share"] == pytest.approx([1 / 3, 0, 0, 0])
    assert features["disguised_hit_rate"] == pytest.approx([0.1, 0, 1, 0])
    assert features["shouted_word_rate"] == pytest.approx([0.1, 0, 0, 0])
    assert features["exclamation_rate"][0] == pytest.approx(2 / len(texts[0]))


def test_quality_statistics():
    statistics = document_statistics(pa.array(["go go go\n\n go go go\nStop 12.", ""]))
    assert not any(values[1] for values in statistics.values())
    expected = {
        "words": 8,
        "top_word_share": 6 / 8,
        "stutter_share": 5 / 8,
        "repeated_pair_share": 4 / 8,
        "lettered_word_share": 7 / 8,
        "repeated_line_share": 1 / 3,
        "closed_line_share": 1 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    "features",
    [document_statistics, lambda texts: extract_toxicity_features(LEXICON, texts)],
)
def test_features_are_independent_of_batching(features):
    texts = pa.array([*EDGE_CASE_TEXTS[1:], "x you", "zorblat you", "you"])
    batched = features(texts)
    for index in range(len(texts)):
        unbatched = features(texts[index : index + 1])
        assert all(unbatched[name][0] == batched[name][index] for name in batched)


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, large_sample, query, label):
    scores = query(spark, large_sample)
    assert "Exchange" not in get_physical_plan(scores)
    scores = scores.toPandas()
    assert len(scores) == pq.read_metadata(f"{large_sample}/documents.parquet").num_rows
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    labels = pq.read_table(f"{large_sample}/labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.groupby(held_out[label]).mean().min() > 0.9
    # Some low-quality documents are labelled toxic despite containing no toxic words, so the
    # stricter toxicity threshold applies only to high-quality documents.
    has_reliable_label = (held_out.quality == 1) | (label == "quality")
    assert is_correct[has_reliable_label].groupby(held_out[label]).mean().min() > 0.95


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample, tmp_path, query
):
    scores = query(spark, sample).sort("doc_id").toPandas()
    labels = pq.read_table(f"{sample}/labels.parquet").to_pandas()
    labels.loc[
        labels.doc_id.isin(scores.doc_id[scores.held_out]), ["quality", "toxic"]
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).sort("doc_id").toPandas().equals(scores)


def test_training_sample_respects_limit_and_skips_unusable_rows(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "d"), (None, "e")]
    )
    labels = [(1, 0), (2, 1), (2, 0), (3, 0), (4, None), (None, 1), (9, 1)]
    labels = create_small_dataframe(spark, labels, LABELS_SCHEMA)
    with Workspace(spark) as workspace:
        assert sorted(
            sample_labelled_docs(docs_df, labels, 3, workspace).collect()
        ) == [("", 0), ("a", 1)]
        assert sample_labelled_docs(docs_df, labels, 1, workspace).count() == 1


def test_filter_drops_toxic_rows_and_keeps_edge_cases(spark):
    rng = random.Random(6)

    def make_text(is_toxic):
        insults = rng.choices(TOXIC_TERMS, k=3 * is_toxic)
        return " ".join(
            [generate_text(rng, 30), *insults, generate_text(rng, rng.randint(10, 90))]
        )

    rows = [(n, make_text(n % 5 == 0)) for n in range(400)]
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    edge_case_rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 900_000)]
    ]
    docs_df = documents(
        spark, [*rows, *edge_case_rows, (None, make_text(True).replace("o", "0", 40))]
    )

    filtered_df = filter_toxic_documents(docs_df, labels_df)

    assert filtered_df.columns == docs_df.columns
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert ids.count(None) == len(edge_case_rows)
    assert set(ids) - {None} == {n for n in range(400) if n % 5}


@pytest.mark.parametrize(
    "model, without_labels", [(ToxicityModel, 0), (QualityModel, 0.5)]
)
def test_single_class_or_empty_training_set_gives_constant_score(
    spark, model, without_labels
):
    docs_df = documents(spark, enumerate([*EDGE_CASE_TEXTS, "long text " * 500_000]))
    positive_labels_df = docs_df.select("doc_id", F.lit(1).alias("label"))
    for train_df, expected in [(docs_df, 1), (docs_df.limit(0), without_labels)]:
        score_col = model.fit(train_df, positive_labels_df).score()
        scores = [row[0] for row in docs_df.select(score_col).collect()]
        assert scores == pytest.approx(
            [expected] * (len(EDGE_CASE_TEXTS) + 1), abs=0.02
        )
    assert docs_df.limit(0).select(score_col).collect() == []
