"""Read-only Parquet datasets and writable working copies for jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import read_unpartitioned
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import EVENTS, TENANTS, UNSYNCED_ACTIVITY, USERS, Table
from tallyhouse.sources.warehouse import Warehouse


class Dataset:
    """A read-only directory with one ``<table name>.parquet`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.root = Folder(spark, location)

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in the dataset."""
        return self.root.exists(f"{table.name}.parquet")

    def is_divided(self, table: Table) -> bool:
        """Return False, since plain Parquet tables have no partition directories."""
        return False

    def locations(self, table: Table) -> list[str]:
        """Return the Parquet paths for ``table``."""
        return [self.root / f"{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(*self.locations(table))

    def scan(self, table: Table) -> DataFrame:
        """Read ``table``, including its partition column."""
        return read_unpartitioned(self.spark, table, self.locations(table))


class FilteredTables:
    """A view that applies ``row_filter`` to the source tables, e.g. to scope them to one tenant."""

    def __init__(self, source: "Tables", row_filter: Callable[[DataFrame], DataFrame]):
        self.spark = source.spark
        self._source = source
        self._visible = row_filter

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists, even if no rows pass the filter."""
        return self._source.has(table)

    def is_divided(self, table: Table) -> bool:
        """Return whether ``table`` is partitioned on disk, which allows partition pruning."""
        return self._source.is_divided(table)

    def read(self, table: Table) -> DataFrame:
        """Read the filtered rows of ``table``."""
        return self._visible(self._source.read(table))

    def scan(self, table: Table) -> DataFrame:
        """Read the filtered rows of ``table``, including its partition column."""
        return self._visible(self._source.scan(table))


Tables = Dataset | Warehouse | FilteredTables


def open_tables(spark: SparkSession, location: str | Tables) -> Tables:
    """Open ``location`` as a warehouse or Parquet dataset, or return it as is if already open."""
    if isinstance(location, Tables):
        return location
    warehouse = Warehouse(spark, location)
    return Dataset(spark, location) if warehouse.is_new else warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, ScratchDir(spark).new_path("warehouse"))


def create_working_copy(
    source: Tables,
    linked: Iterable[Table] = (),
    copied: Iterable[Table] = (),
    divided: Iterable[Table] = (),
    sort: bool = True,
) -> Warehouse:
    """Clone tables into a scratch warehouse so a job can modify them without affecting ``source``.

    Jobs never modify files in place, so ``linked`` tables are zero-copy clones. Use ``divided`` for
    tables whose monthly partitions will be measured or dropped; they are linked if already
    partitioned and copied otherwise. Use ``copied`` only for tables whose files will be deleted.
    If ``sort`` is False, rows are written to their partitions in input order, avoiding a shuffle.
    """
    linked, copied = list(linked), list(copied)
    for table in divided:
        (linked if source.is_divided(table) else copied).append(table)
    if isinstance(source, FilteredTables):
        linked, copied = [], linked + copied
    if USERS in linked and source.has(UNSYNCED_ACTIVITY):
        linked += [UNSYNCED_ACTIVITY, TENANTS]
    warehouse = create_scratch_warehouse(source.spark)
    warehouse.commit(
        link={
            table: source.locations(table) for table in linked if table not in copied
        },
        replace={table: source.read(table) for table in copied},
        arranged=not sort,
    )
    return warehouse


def ensure_partitioned_by_month(source: Tables) -> Tables:
    """Return ``source`` if its events are partitioned by month, otherwise a partitioned copy."""
    return (
        source
        if source.is_divided(EVENTS)
        else create_working_copy(source, copied=[EVENTS])
    )
