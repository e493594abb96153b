"""Join helpers for skewed keys and very large tables.

No input table has a broadcast hint. Spark broadcasts a side only if its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.scratch import ScratchDir

# Spark config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
HOT_KEY_ROWS = 200_000

_SAMPLES_PER_HOT_KEY = 100
# A key ranked beyond this limit has under 0.01% of the rows, so it needs no skew handling.
_MAX_HOT_KEYS = 10_000


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect a table's hot keys."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / _get_hot_key_threshold(spark))


@dataclass(frozen=True)
class TenantPartitioner:
    """Partitions a join by tenant, so its output can be written by tenant without a reshuffle.

    A large tenant gets dedicated partitions in proportion to its size. Every other tenant goes to
    a single shared partition. ``ranges`` holds each tenant's first partition id (``first_task``)
    and partition count (``tasks``).
    """

    ranges: DataFrame
    total: int

    @classmethod
    def plan(
        cls, tenants: DataFrame, sample: DataFrame, fraction: float, scratch: ScratchDir
    ) -> Self:
        """Assign partitions to ``tenants``, sized from a random ``fraction`` of both join sides."""
        spark = tenants.sparkSession
        target_rows = fraction * _get_hot_key_threshold(spark)
        # Shared partitions fill unevenly and may need a sort by tenant, so use a smaller target.
        shared_target_rows = target_rows / 4
        sizes = (
            sample.groupBy("tenant_id")
            .count()
            .where(F.col("count") > shared_target_rows / 2)
        )
        large_tenants = sizes.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        remaining_rows = sample.count() - sum(
            row_count for _, row_count in large_tenants
        )
        num_partitions = num_shared = max(1, ceil(remaining_rows / shared_target_rows))
        assignments = []
        for tenant_id, row_count in large_tenants:
            tasks = ceil(row_count / target_rows)
            assignments.append((tenant_id, num_partitions, tasks))
            num_partitions += tasks

        dedicated_ranges = create_small_dataframe(
            spark, assignments, "tenant_id string, first_task int, tasks int"
        )
        shared_partition_id = F.pmod(F.hash("tenant_id"), F.lit(num_shared))
        ranges = (
            tenants.select("tenant_id")
            .distinct()
            .join(dedicated_ranges, "tenant_id", "left")
            .withColumn("first_task", F.coalesce("first_task", shared_partition_id))
            .fillna({"tasks": 1})
        )
        return cls(scratch.keep(ranges), num_partitions)

    def deal(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Shuffle ``rows`` to the ``task`` of their ``key``, leaving out unknown tenants."""
        partition_id = F.col("first_task") + F.pmod(F.hash(*key), F.col("tasks"))
        assigned = df.join(self.ranges, "tenant_id").select(
            *df.columns, partition_id.alias("task")
        )
        return assigned.repartitionById(self.total, "task")


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values with too many rows for one task, identified by hash.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
    It cannot split a window, or a join with an aggregate over the same key. This class handles
    those cases. The set of hot keys affects only partitioning, never the result.
    """

    key: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str], fraction: float = 1.0) -> Self:
        """Estimate the hot values of ``key`` from a full table or a random ``fraction`` of it."""
        min_rows = round(fraction * _get_hot_key_threshold(df.sparkSession))
        hot_keys = (
            df.select(*key)
            .sample(min(1.0, _SAMPLES_PER_HOT_KEY / min_rows), seed=0)
            .groupBy(F.xxhash64(*key).alias("key_hash"))
            .count()
            .where(F.col("count") >= min(min_rows, _SAMPLES_PER_HOT_KEY))
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(tuple(key), tuple(row.key_hash for row in hot_keys))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key."""
        return F.xxhash64(*self.key).isin(*self.hashes)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str,
        spread_by: str,
        tasks: TenantPartitioner | None = None,
    ) -> DataFrame:
        """Inner, left, semi or anti join ``df`` to a ``lookup`` with few rows per key.

        Hot keys are salted by the ``spread_by`` column, and their lookup rows are replicated for
        each salt. If ``tasks`` is given, it partitions both sides by tenant and drops unknown
        tenants. The tenant must then be part of the join key.
        """
        extra_keys = []
        if self:
            num_salts = 4 * int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            salt = F.when(
                self.is_hot(), F.pmod(F.hash(spread_by), F.lit(num_salts))
            ).otherwise(0)
            max_salt = F.when(self.is_hot(), num_salts - 1).otherwise(0)
            lookup = lookup.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), max_salt))
            )
            df = df.withColumn("salt", salt)
            extra_keys.append("salt")
        if tasks:
            df, lookup = (
                tasks.deal(side, [*self.key, *extra_keys]) for side in (df, lookup)
            )
            # Include the partition id in the join key to avoid reshuffling either side.
            extra_keys.append("task")
        return df.join(lookup, [*self.key, *extra_keys], how).drop(*extra_keys)

    def with_aggregate(
        self, df: DataFrame, output_col: str, aggregate: Column
    ) -> DataFrame:
        """Add ``aggregate``, computed per key, as ``output_col``. The key must not be null.

        Non-hot keys use a window. Hot keys use a groupBy to benefit from partial aggregation, and
        the result, one row for each of a bounded number of keys, is broadcast-joined back.
        """
        window_agg = aggregate.over(Window.partitionBy(*self.key))
        if not self:
            return df.withColumn(output_col, window_agg)
        hot_df = df.where(self.is_hot())
        hot_aggregates = hot_df.groupBy(*self.key).agg(aggregate.alias(output_col))
        non_hot_df = df.where(~self.is_hot()).withColumn(output_col, window_agg)
        return non_hot_df.unionByName(
            hot_df.join(F.broadcast(hot_aggregates), list(self.key))
        )


def find_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys of ``df`` that appear in the much larger ``existing`` table.

    Only the right side of a semi or anti join can be broadcast. Putting the batch there lets a
    small batch be checked against a huge table without shuffling the table.
    """
    return existing.select(*key).join(
        df.select(*key).distinct(), list(key), "left_semi"
    )


def exclude_existing_rows(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the much larger ``existing`` table."""
    return df.join(
        find_existing_keys(df, existing, key), list(key), "left_anti"
    ).select(*df.columns)


def with_match_flag(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for rows matching ``lookup``, which must be unique by ``key``."""
    lookup_keys = lookup.select(*key, F.lit(True).alias(flag_col))
    return df.join(lookup_keys, list(key), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def with_tenant_name(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Put ``tenant_name`` after ``tenant_id``, leaving out the rows of unknown tenants.

    Names are not unique, so reports aggregate by id first and look the name up last.
    """
    tenant_names = tenants.select("tenant_id", F.col("name").alias("tenant_name"))
    other_cols = [column for column in df.columns if column != "tenant_id"]
    return df.join(tenant_names, "tenant_id").select(
        "tenant_id", "tenant_name", *other_cols
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
