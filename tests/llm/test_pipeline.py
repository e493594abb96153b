"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text

FOOTER = "Every page of this made-up site ends with this very line."
TOXIC_DOC_IDS = set(range(0, 300, 6))
EXACT_COPY = 301
NEAR_COPY = 302
QUOTING = 303
REPEATED = 304
NULL_TEXT, EMPTY_TEXT = 400, 401


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(9)
    texts = {n: generate_text(rng, rng.randint(60, 200)) for n in range(305)}
    benchmark_text = generate_text(rng, 30)
    # Nonsense words stand in for toxic terms.
    texts |= {n: f"{texts[n]} zorblat quixnard zorblat" for n in TOXIC_DOC_IDS}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(20, 31)}
    texts |= {EXACT_COPY: texts[1], NEAR_COPY: f"New {texts[2]}"}
    texts[QUOTING] = f"{texts[3][:90]} {benchmark_text}"
    rows = [
        *texts.items(),
        (REPEATED, texts[REPEATED]),
        *enumerate(EDGE_CASE_TEXTS, start=NULL_TEXT),
    ]
    rows += [(None, generate_text(rng, 50)), (500, generate_text(rng, 50_000))]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": rng.choice(["a", "b", None]),
        }
        | {"n_chars": len(text or "")}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        for doc_id, text in rows
    ]
    return {
        "documents": pa.Table.from_pylist(documents),
        "labels": pa.table(
            {
                "doc_id": range(250),
                "toxic": [int(n in TOXIC_DOC_IDS) for n in range(250)],
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
    }


def write(tables, folder):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tables, tmp_path):
    folder = write(tables, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_docs.dtypes
        removed_df = input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_ids[name] = {row.doc_id for row in removed_df.collect()}

    assert removed_ids == {
        "toxicity": TOXIC_DOC_IDS,
        "line_dedup": set(),
        "near_dedup": {EXACT_COPY, NEAR_COPY, REPEATED, EMPTY_TEXT},
        "decontamination": {QUOTING},
    }
    retained_texts = {row.doc_id: row.text for row in docs.collect()}
    assert [
        doc_id for doc_id, text in retained_texts.items() if FOOTER in (text or "")
    ] == [29]
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        retained_texts
    )


def test_empty_tables(spark, tables, tmp_path):
    folder = write({name: table[:0] for name, table in tables.items()}, tmp_path)
    assert corpus_pipeline.run(spark, folder).collect() == []
