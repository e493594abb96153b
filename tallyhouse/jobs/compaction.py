"""Compact the small files produced by frequent writes to keep reads fast."""

import math
from collections.abc import Callable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import IntegrityError, WriteConflictError
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.quality import fingerprint
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.tables import EVENTS, Table
from tallyhouse.sources.warehouse import TableRows, Warehouse

MAX_LOADS = 24
TARGET_FILE_BYTES = 128 << 20


def compact(
    warehouse: Warehouse,
    table: Table,
    max_loads: int = MAX_LOADS,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Compact partitions with more than ``max_loads`` folders and return the merged folder count.

    A folder larger than all smaller ones combined is skipped. A row is therefore rewritten only
    when its folder at least doubles in size, which keeps write amplification logarithmic in a
    long-running stream. ``condense`` can aggregate the merged rows before they are written.
    """
    folders_to_merge = []
    for folders in warehouse.partitions(table).values():
        if len(folders) > max_loads:
            sizes = {folder: warehouse.size(folder) for folder in folders}
            while sizes and 2 * max(sizes.values()) > sum(sizes.values()):
                del sizes[max(sizes, key=sizes.get)]
            folders_to_merge += sizes
    if not folders_to_merge:
        return 0
    df = condense(warehouse.read(table, folders_to_merge))
    df = df if table.partitioning else df.hint("rebalance")
    try:
        warehouse.commit(drop={table: folders_to_merge}, append={table: df})
    except WriteConflictError:
        # A concurrent job already rewrote these folders, which should not fail the stream.
        return 0
    return len(folders_to_merge)


def compact_events(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact each hot month that has more files than its size requires, and return those months.

    Each month's new files are range-partitioned by tenant and time. They are committed only if
    their row count and checksum match the originals. Concurrently appended events are unaffected.
    """
    target_file_counts = {
        month: target_count
        for month, file_count, size_bytes in sorted(
            get_event_file_stats(warehouse).collect()
        )
        if file_count > (target_count := math.ceil(size_bytes / target_bytes))
    }
    if not target_file_counts:
        return []
    compacted_df = union_all(_repartition_for_compaction(warehouse, target_file_counts))
    folders = warehouse.folders_of(EVENTS, target_file_counts)

    def verify_fingerprints(written: TableRows) -> None:
        expected, actual = (
            set(
                df.groupBy(truncate_to_month("event_time"))
                .agg(*fingerprint(EVENTS))
                .collect()
            )
            for df in (warehouse.read(EVENTS, folders), written[EVENTS])
        )
        if expected != actual:
            raise IntegrityError(
                "the merged files differ from the old ones, which stay in use"
            )

    warehouse.commit(
        drop={EVENTS: folders},
        append={EVENTS: compacted_df},
        check=verify_fingerprints,
        arranged=True,
    )
    return list(target_file_counts)


def get_event_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) per ``event_month``."""
    return (
        warehouse.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(warehouse.locations(EVENTS))
        .groupBy(
            F.regexp_extract("path", ".*/event_month=([^/]+)/", 1).try_cast("date")
        )
        .agg(F.count("*"), F.sum("length"))
        .toDF("event_month", "files", "bytes")
    )


def _repartition_for_compaction(
    warehouse: Warehouse, file_counts: Mapping[date, int]
) -> Iterator[DataFrame]:
    """Yield the given months' events with one sorted Spark partition per output file."""

    def read_months(months: list[date]) -> DataFrame:
        return warehouse.read(EVENTS, warehouse.folders_of(EVENTS, months))

    sort_key = F.expr(EVENTS.partitioning.order)
    # Spark runs a union of single partitions as one task, so distribute these months in one shuffle.
    if single_file_months := [
        month for month, count in file_counts.items() if count == 1
    ]:
        partition_id = (
            F.array_position(F.lit(single_file_months), truncate_to_month("event_time"))
            - 1
        ).cast("int")
        yield read_months(single_file_months).repartitionById(
            len(single_file_months), partition_id
        ).sortWithinPartitions(sort_key)
    for month, count in file_counts.items():
        if count > 1:
            partitioned_df = read_months([month]).repartitionByRange(
                count, sort_key, *EVENTS.key
            )
            yield partitioned_df.sortWithinPartitions(sort_key)
