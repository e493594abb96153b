"""Shared text classifier helpers for sampling training data and running inference as UDFs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import iter_chunk_slices
from tallyhouse.llm.runtime import Workspace, sanitize_text

TextFunction = Callable[[pa.Array], np.ndarray]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash and return their ``text`` and ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Rows with any other label or no matching
    document are ignored. Identical texts are deduplicated, with label 1 if any copy has it.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return workspace.keep(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def apply_text_udf(
    func: TextFunction, text: Column | str, return_type: str = "double"
) -> Column:
    """Apply ``func`` to text batches as an Arrow UDF. It must return a scalar or vector per row."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = np.concatenate(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        return pa.array(results if results.ndim == 1 else list(results))

    return apply(sanitize_text(text))


def collect_training_data(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, pa.Table]:
    """Collect a bounded sample as a ``features`` matrix and a table of the remaining columns.

    Rows are sorted by ``example`` so that the trained model does not depend on partitioning.
    """
    table = examples.toArrow().sort_by("example")
    features = table["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(len(table), n_features), table.drop_columns("features")
