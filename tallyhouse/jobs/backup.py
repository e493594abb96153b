"""Warehouse backup and restore using verified, compressed snapshots."""

import json
from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession

from tallyhouse.errors import IntegrityError, MissingTableError, WriteConflictError
from tallyhouse.functions.dates import as_utc
from tallyhouse.jobs.integrity import verify_integrity
from tallyhouse.jobs.rollups import refresh
from tallyhouse.operators.quality import fingerprint
from tallyhouse.session import run_concurrently, configure
from tallyhouse.sources.files import Folder
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.parquet import COMPRESSION
from tallyhouse.sources.tables import (
    BATCH_RECEIPTS,
    CORE_TABLES,
    QUARANTINE_TABLES,
    UNSYNCED_ACTIVITY,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

MANIFEST = "manifest.json"

# Tables that cannot be derived from others. Rollups are excluded because they can be rebuilt.
_BACKUP_TABLES = (*CORE_TABLES, UNSYNCED_ACTIVITY, BATCH_RECEIPTS, *QUARANTINE_TABLES)
_RESTORED_FROM_KEY = "restore.snapshot"
_SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


class Snapshot:
    """A completed backup. The manifest is written last, so a partial backup cannot be opened."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, location)
        if not self.folder.exists(MANIFEST):
            raise MissingTableError(f"{location} is not a finished snapshot")
        self._entries = json.loads(self.folder.read_text(MANIFEST))["tables"]
        self.tables = [table for table in _BACKUP_TABLES if table.name in self._entries]

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` from the snapshot using the schema recorded in the manifest."""
        if not self.folder.exists(_file_name(table)):
            raise IntegrityError(f"the snapshot has lost its copy of {table.name}")
        reader = self.spark.read.schema(self._entries[table.name]["schema"])
        return reader.parquet(self.folder / _file_name(table))

    def report(self) -> DataFrame:
        """Return each table's ``row_count`` and ``checksum``, as computed from its backup files."""
        rows = [
            (name, e["row_count"], e["checksum"]) for name, e in self._entries.items()
        ]
        return create_small_dataframe(
            self.spark, rows, "table_name string, row_count bigint, checksum string"
        )

    def verify(self, table_dfs: Mapping[Table, DataFrame] | None = None) -> None:
        """Raise unless ``table_dfs`` (default: the snapshot's own tables) match the manifest."""
        table_dfs = table_dfs or {table: self.read(table) for table in self.tables}
        for table, actual in _compute_fingerprints(self.spark, table_dfs).items():
            if not actual.items() <= self._entries[table.name].items():
                raise IntegrityError(
                    f"{table.name} does not match the snapshot's manifest"
                )


def take_snapshot(warehouse: Warehouse, backup_dir: str, as_of: datetime) -> Snapshot:
    """Back up one version of ``warehouse`` to a new subdirectory of ``backup_dir`` and verify it."""
    spark = warehouse.spark
    folder = Folder(
        spark, f"{backup_dir}/snapshot-{as_utc(as_of):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    )

    def back_up_table(table: Table) -> dict:
        df = warehouse.read(table)
        path = folder / _file_name(table)
        # Fingerprint the source during the write, so only the backup has to be read back.
        source_metrics = Observation()
        df.observe(source_metrics, *fingerprint(table)).write.parquet(
            path, compression=COMPRESSION
        )
        backup_metrics = _compute_fingerprint(
            table, spark.read.schema(table.schema).parquet(path)
        )
        if backup_metrics != source_metrics.get:
            raise IntegrityError(f"the copy of {table.name} differs from the table")
        return {"schema": table.schema, **backup_metrics}

    tables = [
        table
        for table in _BACKUP_TABLES
        if table in CORE_TABLES or warehouse.has(table)
    ]
    entries = {
        table.name: entry
        for table, entry in run_concurrently(spark, back_up_table, tables).items()
    }
    manifest = {"taken_at": as_utc(as_of).isoformat(), "tables": entries}
    folder.publish_text(MANIFEST, json.dumps(manifest, indent=1))
    return Snapshot(spark, folder.location)


def restore_snapshot(snapshot: Snapshot, target_dir: str) -> Warehouse:
    """Restore into a new warehouse at ``target_dir``, rebuild rollups and verify integrity.

    The restored files are validated against the manifest before the commit, so a corrupt snapshot
    never produces a warehouse. To verify without restoring, use :meth:`Snapshot.verify`.
    """
    warehouse = Warehouse(snapshot.spark, target_dir)
    if warehouse.is_new:
        try:
            warehouse.commit(
                replace={table: snapshot.read(table) for table in snapshot.tables},
                marks={_RESTORED_FROM_KEY: snapshot.folder.location},
                check=snapshot.verify,
            )
        except _SPARK_EXCEPTIONS:
            # If a corrupt table caused the failure, raise an error that identifies it.
            snapshot.verify()
            raise
    elif warehouse.mark(_RESTORED_FROM_KEY) != snapshot.folder.location:
        raise WriteConflictError(
            f"{target_dir} already holds a warehouse; restore into a new folder"
        )
    refresh(warehouse)
    verify_integrity(warehouse).require_pass()
    return warehouse


def _file_name(table: Table) -> str:
    return f"{table.name}.parquet"


def _compute_fingerprints(
    spark: SparkSession, table_dfs: Mapping[Table, DataFrame]
) -> dict[Table, dict]:
    return run_concurrently(
        spark, lambda table: _compute_fingerprint(table, table_dfs[table]), table_dfs
    )


def _compute_fingerprint(table: Table, df: DataFrame) -> dict:
    try:
        return df.agg(*fingerprint(table)).first().asDict()
    except _SPARK_EXCEPTIONS as error:
        raise IntegrityError(f"{table.name} cannot be read back") from error
