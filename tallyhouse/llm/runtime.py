"""Shared Spark utilities for corpus operators: configuration, materialization and join helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import BATCH_BYTES
from tallyhouse.operators.identity import connected_components
from tallyhouse.session import configure, preferring
from tallyhouse.sources.scratch import ScratchDir

# Row limit for broadcasting a DataFrame with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be several megabytes, so check page sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def configure_spark(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and cap the size of Arrow batches sent to Python workers."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    return configure(spark)


class Workspace(ScratchDir):
    """Scratch directory for multi-step jobs. Materializing a DataFrame frees its shuffle files."""

    def __init__(self, spark: SparkSession):
        super().__init__(configure_spark(spark))

    def keep(self, df: DataFrame) -> DataFrame:
        path = self.new_path("rows")
        with preferring(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def sanitize_text(text: Column | str) -> Column:
    """Repair invalid UTF-8 and replace nulls with empty strings, as Python workers expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, followed by ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text"), *extra_cols
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows. Expects materialized, fixed-width ``keys``."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def doc_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a join condition on ``doc_id`` and text hash that handles null and duplicate ids."""
    text_hash_matches = F.xxhash64(docs["text"]) == results["text_hash"]
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & text_hash_matches


def bit_mask(bit_index: Column) -> Column:
    """Return a long with only bit ``bit_index`` (modulo 64) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def least_reachable(edges: DataFrame, work: Workspace) -> DataFrame:
    """Map each node in (``node``, ``neighbor``) edges to its connected component's minimum node."""
    components = connected_components(edges, work)
    min_nodes = work.keep(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return components.join(min_nodes, "component").select(
        "node", F.col("least").alias("component")
    )
