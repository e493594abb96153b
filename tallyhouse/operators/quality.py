"""Data quality metrics: constraint violations, row counts and checksums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.validation import any_null
from tallyhouse.policy import PLAN_TYPES
from tallyhouse.sources.frames import union_all
from tallyhouse.sources.tables import ARCHIVE, DEDUP_LOG, EVENTS, TENANTS, USERS, Table

# Table names used in health reports.
SHORT_NAMES = {
    TENANTS: "tenants",
    USERS: "users",
    EVENTS: "events",
    ARCHIVE: "archive",
    DEDUP_LOG: "log",
}

# Non-nullable columns with no default, which writers must supply.
_REQUIRED_COLUMNS = {
    TENANTS: ("name", "slug"),
    USERS: ("tenant_id", "user_id"),
    EVENTS: ("tenant_id", "user_id", "event_name", "event_time"),
}


def check_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the ``violations`` of every constraint on the five core tables, including zero counts.

    Parquet does not enforce these constraints, so they must be checked explicitly.
    """
    tenants = tables[TENANTS]
    orphan_counts = (
        tables[USERS]
        .where(F.col("tenant_id").isNotNull())
        .groupBy("tenant_id")
        .count()
        .join(tenants, "tenant_id", "left_anti")
    )
    checks = [
        *(
            (table, "primary_key", _count_duplicates(tables[table], table.key))
            for table in SHORT_NAMES
        ),
        *(
            (table, "not_null", tables[table].agg(F.count_if(any_null(*columns))))
            for table, columns in _REQUIRED_COLUMNS.items()
        ),
        (TENANTS, "unique_slug", _count_duplicates(tenants, ["slug"])),
        (
            TENANTS,
            "plan_domain",
            tenants.agg(F.count_if(~F.col("plan_type").isin(*PLAN_TYPES))),
        ),
        (USERS, "tenant_reference", orphan_counts.agg(F.zeroifnull(F.sum("count")))),
    ]
    return union_all(
        count_df.toDF("violations").select(
            F.lit(SHORT_NAMES[table]).alias("table_name"),
            F.lit(constraint).alias("constraint_name"),
            "violations",
        )
        for table, constraint, count_df in checks
    )


def compute_key_metrics(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row of ``row_count``, ``duplicate_keys`` and ``null_tenant_ids`` in a single scan.

    ``extra_aggs`` are additional aggregates, computed over the distinct keys.
    """
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("copies"), F.count("tenant_id").alias("tagged"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("duplicate_keys"),
            F.sum(F.col("copies") - F.col("tagged")).alias("null_tenant_ids"),
            *extra_aggs,
        )
        .fillna(0)
    )


def table_sizes(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and ``tenant_count``."""
    return union_all(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("tenant_id").alias("tenant_count"),
        )
        for table, df in tables.items()
    )


def fingerprint(table: Table) -> list[Column]:
    """Return ``row_count`` and ``checksum`` aggregates, independent of row order and file layout.

    The checksum sums a 64-bit hash of every row. The hash skips nulls, so it also includes a null
    flag per column; otherwise a value moving to an adjacent null column would go undetected.
    """
    row_hash = F.xxhash64(
        *table.columns, *(F.col(name).isNull() for name in table.columns)
    )
    checksum = F.zeroifnull(F.sum(row_hash.cast("decimal(28,0)"))).cast("string")
    return [F.count("*").alias("row_count"), checksum.alias("checksum")]


def _count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows beyond the first per ``key``, ignoring rows with a null in any key column."""
    key_counts = df.dropna(subset=list(key)).groupBy(*key).count()
    return key_counts.agg(F.zeroifnull(F.sum(F.col("count") - 1)))
