"""Shared Structured Streaming helpers for sources, checkpoints and idempotent commits."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.errors import IntegrityError
from tallyhouse.jobs.compaction import compact
from tallyhouse.session import configure, is_local, preferring
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Mark, TableRows, Warehouse

_CHECKPOINT_DIR = "_streams"

STREAM_SETTINGS = {
    # Months of per-user state do not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on the watermark, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# A query copies the session config on startup, so the config must not change until it has started.
_start_lock = Lock()

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one trigger. Any output derived from them must be committed with ``marks``."""

    warehouse: Warehouse
    stream: str
    number: int
    rows: DataFrame

    @property
    def marks(self) -> dict[str, Mark]:
        """The progress marker that records this batch as committed."""
        return {progress_marker_name(self.stream): self.number}

    def upsert(
        self, table: Table, updates_df: DataFrame, also_append: TableRows | None = None
    ) -> None:
        """Upsert into a live table by appending row versions; cost scales with the update count."""
        versioned_df = updates_df.withColumn("batch_no", F.lit(self.number))
        self.warehouse.commit(
            append={table: versioned_df, **(also_append or {})}, marks=self.marks
        )
        compact(
            self.warehouse, table, condense=lambda df: get_latest_records(df, table)
        )
        for appended_table in also_append or {}:
            compact(self.warehouse, appended_table)

    def count_into(self, table: Table, total_col: str, new_rows_df: DataFrame) -> None:
        """Increment a live table's ``total_col`` by the per-key row count of ``new_rows_df``."""
        key_cols = list(table.key)
        with ScratchDir(self.warehouse.spark) as scratch:
            counts_df = scratch.keep(new_rows_df.groupBy(*key_cols).count())
            existing_df = get_latest_records(
                self.warehouse.read(table).join(counts_df, key_cols, "left_semi"), table
            )
            new_total = F.zeroifnull(total_col) + F.col("count")
            self.upsert(
                table,
                counts_df.join(existing_df, key_cols, "left").withColumn(
                    total_col, new_total
                ),
            )


def is_news(condition: Column) -> Column:
    """Return an aggregate that is true if a group first matched ``condition`` in this micro-batch.

    The input must come from :func:`with_batch_time`. Unlike ``dropDuplicates``, this is partially
    aggregated before the shuffle, so even a hot key with a third of the batch shuffles only one
    row per task.
    """
    return F.min(F.when(condition, F.col("batch_time"))).eqNullSafe(F.max("batch_time"))


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_time``, which is stable across batch retries."""
    return df.withColumn("batch_time", F.current_timestamp())


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, reading at most ``max_files`` per micro-batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        configure(spark)
        .readStream.schema(schema)
        .options(**options)
        .parquet(str(input_dir))
    )


def start_stream(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` once for each micro-batch of ``df``.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running; otherwise it
    stops after processing all available data. Spark retries any batch whose completion it did not
    checkpoint, but the batch ID is committed with the data, so committed batches are skipped.
    """
    has_run = warehouse.reload().mark(progress_marker_name(name)) is not None
    if has_run and not warehouse.root.exists(f"{_CHECKPOINT_DIR}/{name}"):
        # Batch IDs would restart at zero, and new batches would be skipped as already committed.
        raise IntegrityError(
            f"the stream {name} has run here before, but its checkpoint is gone"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.reload().mark(progress_marker_name(name))
        if last_committed_id is None or batch_id > last_committed_id:
            process_batch(MicroBatch(warehouse, name, batch_id, batch_df))
        else:
            # Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location(warehouse, name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch_once)
    )
    spark = df.sparkSession
    settings = dict(STREAM_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default would open 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock, preferring(spark, settings):
        return writer.start()


def await_stream(query: StreamingQuery, poll_seconds: int = 5) -> int:
    """Await termination, warn about late rows dropped by the watermark and return their count."""
    total_dropped = 0
    last_reported_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped and progress.batchId > last_reported_id:
                _log.warning(
                    "batch %d: %d rows came too late to count",
                    progress.batchId,
                    dropped,
                )
                total_dropped = total_dropped + dropped
                last_reported_id = progress.batchId
    return total_dropped


def start_upsert_stream(
    table: Table, agg_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that upserts changed rows of a streaming aggregation into ``table``."""
    return start_stream(
        table.name,
        agg_df,
        warehouse,
        lambda batch: batch.upsert(table, batch.rows),
        trigger_interval,
    )


def read_live_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the current snapshot of a live table."""
    return get_latest_records(warehouse.read(table), table).drop("batch_no")


def get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the record with the highest ``batch_no`` for each key of a live table."""
    latest_values = [
        F.max_by(name, "batch_no").alias(name)
        for name in table.columns
        if name not in table.key
    ]
    return df.groupBy(*table.key).agg(*latest_values)


def checkpoint_location(warehouse: Warehouse, stream_name: str) -> str:
    """Return a stream's checkpoint path, colocated with its tables so that they stay in sync."""
    return warehouse.root / f"{_CHECKPOINT_DIR}/{stream_name}"


def progress_marker_name(stream_name: str) -> str:
    """Return the name of the progress marker that stores a stream's last committed batch ID."""
    return f"stream.{stream_name}"
