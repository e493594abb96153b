"""Monthly partitions of the event table and their retention status."""

import re
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError
from tallyhouse.functions.dates import timestamp_literal, month_start
from tallyhouse.policy import RETAIN_MONTHS


def partition_name(month: date) -> str:
    """Return the partition name that reports use for ``month``, such as ``events_2026_06``."""
    return f"events_{month.year:04d}_{month.month:02d}"


def parse_partition_month(name: str) -> date:
    """Parse the month from a name produced by :func:`partition_name`."""
    match = re.fullmatch(r"events_(?!0000)([0-9]{4})_(0[1-9]|1[0-2])", name)
    if not match:
        raise MissingTableError(
            f"{name!r} is not an event month, such as events_2026_06"
        )
    return date(int(match[1]), int(match[2]), 1)


def list_partitions(events: DataFrame) -> DataFrame:
    """Return the name, half-open date range and exact row count of each ``event_month``."""
    return (
        events.groupBy(F.col("event_month").alias("range_start"))
        .agg(F.count("*").alias("estimated_rows"))
        .select(
            F.date_format("range_start", "'events_'yyyy_MM").alias("partition_name"),
            "range_start",
            F.add_months("range_start", 1).alias("range_end"),
            "estimated_rows",
        )
        .orderBy("partition_name")
    )


def with_retention_status(
    partitions: DataFrame, as_of: datetime, retain_months: int = RETAIN_MONTHS
) -> DataFrame:
    """Add the ``age_months`` and ``status`` of each ``partition_month``."""
    month = F.col("partition_month")
    status = (
        F.when(month < month_start(as_of, retain_months), "ELIGIBLE FOR ARCHIVAL")
        .when(month < month_start(as_of), "HOT")
        .otherwise("CURRENT / FUTURE")
    )
    age = F.timestamp_diff(
        "MONTH", month.cast("timestamp"), timestamp_literal(as_of)
    ).cast("int")
    return partitions.withColumns({"age_months": age, "status": status})
