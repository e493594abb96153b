"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot replace a table while it is being read, or update several tables atomically.
Each change is therefore written to new directories, and a small manifest lists the active ones::

    _versions/00000007.json
    tenant_users/load=v7-5c1e09ab/
    events_hot/event_month=2026-06-01/load=v1-90f2d7c4/
    events_hot/event_month=2026-06-01/load=v7-5c1e09ab/

A job that stops before publishing its manifest leaves the tables unchanged.
"""

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError, WriteConflictError
from tallyhouse.operators.profiles import sync_user_activity
from tallyhouse.session import run_concurrently, configure
from tallyhouse.sources.files import Folder
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.parquet import read_partitioned, read_unpartitioned, write_table
from tallyhouse.sources.tables import TENANTS, UNSYNCED_ACTIVITY, USERS, Table

Mark = int | str
TableRows = Mapping[Table, DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseVersion:
    """A snapshot of the warehouse after a commit.

    ``folders`` lists each table's directories relative to the warehouse root. A full URI is a
    read-only link to external Parquet data. ``marks`` holds progress markers for rerunnable jobs.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Mark] = field(default_factory=dict)

    def of(self, table: Table) -> list[str]:
        """Return the directories of ``table`` in this version."""
        return self.folders.get(table.name, [])


class Warehouse:
    """The tables under ``location``, as of the version last opened, reloaded or committed."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.root = Folder(spark, location)
        self.version = self._newest_version()
        self._written_here: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open the warehouse at ``location``, which must already exist."""
        warehouse = cls(spark, location)
        if warehouse.is_new:
            raise MissingTableError(f"there is no warehouse at {location}")
        return warehouse

    @property
    def is_new(self) -> bool:
        """Whether the warehouse has no commits yet."""
        return self.version.number == 0

    def reload(self) -> Self:
        """Load the latest version, including any commits from other jobs."""
        self.version = self._newest_version()
        return self

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written, even if it is empty."""
        return table.name in self.version.folders

    def mark(self, name: str) -> Mark | None:
        """Return the last committed value of the progress marker ``name``."""
        return self.version.marks.get(name)

    def read(self, table: Table, folders: Collection[str] | None = None) -> DataFrame:
        """Read ``table``, optionally restricted to ``folders``.

        A full read of the users table merges in pending activity, as ingestion does not rewrite it.
        """
        return self.scan(table, folders).select(*table.columns)

    def read_added(self, table: Table, since: WarehouseVersion) -> DataFrame:
        """Read the rows of ``table`` written or rewritten after the version ``since``."""
        return self.read(
            table, sorted(set(self.version.of(table)) - set(since.of(table)))
        )

    def scan(self, table: Table, folders: Collection[str] | None = None) -> DataFrame:
        """Read like :meth:`read`, but include the partition column to allow partition pruning."""
        if folders is None:
            if table.derived and not self.has(table):
                raise MissingTableError(f"{table.name} has never been built")
            if table == USERS and self.version.of(UNSYNCED_ACTIVITY):
                return self._current_users()
            folders = self.version.of(table)
        by_base: dict[str, list[str]] = {}
        for name in folders:
            by_base.setdefault(self._partition(table, name)[0], []).append(
                self._location(name)
            )
        unpartitioned_paths = by_base.pop("", [])
        dfs = [
            read_partitioned(self.spark, table, paths, base)
            for base, paths in by_base.items()
        ]
        if unpartitioned_paths or not dfs:
            dfs.append(read_unpartitioned(self.spark, table, unpartitioned_paths))
        return union_all(dfs)

    def locations(self, table: Table) -> list[str]:
        """Return the Parquet paths of ``table``, for external readers."""
        return list(map(self._location, self.version.of(table)))

    def size(self, folder: str) -> int:
        """Return the size of a table directory in bytes."""
        return Folder(self.spark, self._location(folder)).size(".")

    def is_divided(self, table: Table) -> bool:
        """Return whether ``table`` is partitioned and all its data is in partition directories."""
        values = (self._partition(table, name)[1] for name in self.version.of(table))
        return bool(table.partitioning) and all(values)

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Map each partition value of ``table``, as a string, to its directories.

        Unpartitioned directories are listed under ``""``, or omitted if they are external.
        """
        by_value: dict[str, list[str]] = {}
        for name in self.version.of(table):
            if (value := self._partition(table, name)[1]) or not _is_external_path(
                name
            ):
                by_value.setdefault(value, []).append(name)
        return by_value

    def folders_of(self, table: Table, partition_values: Iterable[object]) -> list[str]:
        """Return the directories that contain exactly the rows of the given partitions."""
        if not self.is_divided(table):
            raise MissingTableError(f"{table.name} is not divided into partitions here")
        partitions = self.partitions(table)
        return [
            name
            for value in partition_values
            for name in partitions.get(str(value), [])
        ]

    def commit(
        self,
        *,
        append: TableRows | None = None,
        replace: TableRows | None = None,
        drop: Mapping[Table, Collection[str]] | None = None,
        link: Mapping[Table, list[str]] | None = None,
        marks: Mapping[str, Mark] | None = None,
        check: Callable[[TableRows], object] | None = None,
        arranged: bool = False,
    ) -> None:
        """Write several tables concurrently and publish them atomically as one new version.

        ``drop`` lists directories to remove from a table, and ``link`` external URIs to add.
        ``check`` receives the written data, read back from storage, and can raise to abort the
        commit. Concurrent commits are allowed unless they changed the replaced tables, dropped
        directories or given ``marks``. ``arranged`` means the data is already partitioned and
        sorted for writing.
        """
        replace = replace or {}
        drop = drop or {}
        link = link or {}
        marks = marks or {}
        table_dfs = {**(append or {}), **replace}
        if USERS in replace and (synced_folders := self.version.of(UNSYNCED_ACTIVITY)):
            drop = {UNSYNCED_ACTIVITY: synced_folders, **drop}
        load_dir = f"load=v{self.version.number + 1}-{uuid4().hex[:8]}"
        written = run_concurrently(
            self.spark,
            lambda table: self._write(table, table_dfs[table], load_dir, arranged),
            table_dfs,
        )
        if check:
            check(
                {table: self.read(table, folders) for table, folders in written.items()}
            )

        latest = self._newest_version()
        for name in marks:
            if latest.marks.get(name) != self.mark(name):
                raise WriteConflictError(
                    f"{name} was moved on by another job; run again"
                )
        folders = dict(latest.folders)
        for table in (*table_dfs, *drop, *link):
            existing = latest.of(table)
            removed = set(
                self.version.of(table) if table in replace else drop.get(table, ())
            )
            retained = [name for name in existing if name not in removed]
            if not removed.issubset(existing) or (retained and table in replace):
                raise WriteConflictError(
                    f"{table.name} was changed by another job; run again"
                )
            folders[table.name] = (
                retained + link.get(table, []) + written.get(table, [])
            )
        version = WarehouseVersion(
            latest.number + 1, folders, {**latest.marks, **marks}
        )
        self.root.publish_text(
            _version_file(version.number), json.dumps(asdict(version), indent=1)
        )
        self.version = version
        _log.info("committed version %d of %s", version.number, self.root.location)

    def retired_folders(self) -> list[str]:
        """Return the directories on disk that the latest version does not reference.

        These were replaced, dropped, orphaned by a stopped job, or are still being written.
        """
        in_use = {
            name for names in self._newest_version().folders.values() for name in names
        }
        on_disk = self.root.glob("*/load=v*") + self.root.glob("*/*=*/load=v*")
        return [name for name in on_disk if name not in in_use]

    def reclaim(self) -> list[str]:
        """Delete unreferenced directories this instance wrote, and return the paths of the rest.

        Files from earlier runs are never deleted. That is left to the storage operator, who
        knows when all readers have finished with them.
        """
        unreferenced = self.retired_folders()
        for name in self._written_here.intersection(unreferenced):
            self.root.remove(name)
        return [
            self.root / name for name in unreferenced if name not in self._written_here
        ]

    def _location(self, folder: str) -> str:
        return folder if _is_external_path(folder) else self.root / folder

    def _partition(self, table: Table, folder: str) -> tuple[str, str]:
        """Return the base path and partition value of ``folder``, both empty if unpartitioned."""
        spec = table.partitioning
        location = self._location(folder)
        match = spec and re.fullmatch(
            rf"(.*)/{spec.column}=([^/]+)/load=[^/]+", location
        )
        return match.groups() if match else ("", "")

    def _current_users(self) -> DataFrame:
        # Ingestion may race with a tenant deletion, and must not recreate that tenant's users.
        activity = self.read(UNSYNCED_ACTIVITY).join(
            self.read(TENANTS), "tenant_id", "left_semi"
        )
        return sync_user_activity(self.read(USERS, self.version.of(USERS)), activity)

    def _write(
        self, table: Table, df: DataFrame, load_dir: str, arranged: bool
    ) -> list[str]:
        # Stage each write separately: Spark jobs sharing a path can clobber each other's files.
        staging_dir = f"{table.name}/{load_dir}"
        typed_df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in table.columns.items())
        )
        write_table(typed_df, table, self.root / staging_dir, arranged)
        folders = [staging_dir]
        if table.partitioning:
            partitions = [
                name.rpartition("/")[2] for name in self.root.glob(f"{staging_dir}/*=*")
            ]
            folders = [
                f"{table.name}/{partition}/{load_dir}" for partition in partitions
            ]
            for partition, folder in zip(partitions, folders, strict=True):
                self.root.move(f"{staging_dir}/{partition}", folder)
            self.root.remove(staging_dir)
        self._written_here.update(folders)
        return folders

    def _newest_version(self) -> WarehouseVersion:
        def is_unused(number: int) -> bool:
            return not self.root.exists(_version_file(number))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_unused)
        if latest == 0:
            return WarehouseVersion()
        return WarehouseVersion(
            **json.loads(self.root.read_text(_version_file(latest)))
        )


def _is_external_path(folder: str) -> bool:
    return ":/" in folder


def _version_file(number: int) -> str:
    return f"_versions/{number:08d}.json"
