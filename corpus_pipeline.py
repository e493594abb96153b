"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last return documents with their input schema. Null text is treated as empty, and
empty input produces empty output. See each operator for its handling of null and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_shared_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.runtime import Workspace
from tallyhouse.llm.toxicity import filter_toxic_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the ``labels`` table."""
    return filter_toxic_documents(
        docs, queries.read_toxicity_labels(spark, sf_dir), queries.DECISION_THRESHOLD
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the last."""
    return drop_shared_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(queries.build_packing_input(docs), queries.CONTEXT_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized in the shared checkpoint directory, so executor loss never
    recomputes an earlier stage. Each checkpoint is deleted once the next one has been written.
    """

    def run_stages(stages: list, workspace: Workspace) -> DataFrame:
        if not stages:
            return queries.read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with Workspace(spark) as upstream_workspace:
            return workspace.keep(
                stage(spark, run_stages(upstream_stages, upstream_workspace), sf_dir)
            )

    return run_stages(STAGES, Workspace(spark))
