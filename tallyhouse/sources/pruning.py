"""Partition pruning and predicate pushdown for reading only the time ranges new rows affect."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import TICK
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def read_pruned_by_time(
    warehouse: Warehouse, table: Table, df: DataFrame, time_col: str
) -> DataFrame:
    """Read the rows of ``table``, partitioned by ``time_col``, within the time ranges of ``df``.

    Partitions with no rows in ``df`` are pruned. In the rest, Parquet statistics skip data outside
    the minimum and maximum timestamps that ``df`` has for the partition.
    """
    spec = table.partitioning
    micros = F.unix_micros(time_col)
    ranges = df.groupBy(F.expr(spec.expression).cast("string")).agg(
        F.min(micros), F.max(micros)
    )
    partition_filters, time_filters = [], []
    for value, *bounds in ranges.collect():
        partition_filters.append(
            F.col(spec.column) == F.lit(value).cast(spec.data_type)
        )
        time_filters.append(
            F.col(time_col).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
        )
    # Keep the filters separate: unpartitioned files derive their partition column, and predicates
    # that reference it cannot be pushed down to Parquet.
    return (
        warehouse.scan(table)
        .where(_any_of(partition_filters) & _any_of(time_filters))
        .select(*table.columns)
    )


def read_days(warehouse: Warehouse, table: Table, days: DataFrame) -> DataFrame:
    """Read ``table``, pruned to time ranges that cover every ``event_date`` in ``days``.

    The table must be partitioned by ``event_time``. Days in between may also be returned.
    """
    day_start = F.col("event_date").cast("timestamp")
    bounds = F.explode(F.array(day_start, day_start + F.lit(timedelta(days=1) - TICK)))
    return read_pruned_by_time(
        warehouse, table, days.select(bounds.alias("event_time")), "event_time"
    )


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree, as a long chain would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
