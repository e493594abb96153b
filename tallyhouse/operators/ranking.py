"""Ranks and medians within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import ScratchDir

# Log-scale histogram bands per power of two, making each band about 0.5% wide.
_BANDS_PER_DOUBLING = 128


def top_per_tenant(df: DataFrame, metric_col: str, k: int) -> DataFrame:
    """Return each tenant's top ``k`` rows by ``metric_col``. Ties are kept and share a ``rnk``.

    Spark applies the rank limit within each input partition before the shuffle, so only each
    partition's top rows reach the task that ranks a tenant.
    """
    rank = F.rank().over(Window.partitionBy("tenant_id").orderBy(F.desc(metric_col)))
    top_k = df.withColumn("rnk", rank).where(F.col("rnk") <= k)
    return top_k.withColumn("rnk", F.col("rnk").cast("bigint"))


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    scratch: ScratchDir,
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order_cols`` within each group.

    ``group_cols`` must not be null. Rows are range-partitioned evenly, so a large group spans many
    tasks. Each task numbers its rows locally, offset by the group's rows in earlier partitions.
    """
    partitioned = scratch.keep(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    range_key = [*group_cols, "range"]
    row_count = F.col("count")
    offset = (
        F.sum(row_count).over(Window.partitionBy(*group_cols).orderBy("range"))
        - row_count
    )
    offsets = (
        partitioned.groupBy(*range_key)
        .count()
        .select(*range_key, offset.alias("earlier"))
    )
    row_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*range_key).orderBy(*order_cols)
    )
    return partitioned.join(offsets, range_key).select(
        *df.columns, row_number.alias("place")
    )


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-negative ``value_col`` per ``key``, ignoring nulls.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. This uses a
    histogram to find the narrow bands containing the middle values, and sorts only those bands.
    """
    band = F.floor(F.log2(F.col(value_col) + 1) * _BANDS_PER_DOUBLING).alias("band")
    counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*key, band, value_col).count()
    )

    def filter_median_rows(histogram: DataFrame, count_col: str) -> DataFrame:
        cumulative = F.col("through")
        total = F.col("total")
        return histogram.where(
            (cumulative * 2 >= total) & ((cumulative - F.col(count_col)) * 2 <= total)
        )

    key_window = Window.partitionBy(*key)
    bands = (
        counts.groupBy(*key, "band")
        .agg(F.sum("count").alias("band_size"))
        .withColumn("through", F.sum("band_size").over(key_window.orderBy("band")))
        .withColumn("total", F.sum("band_size").over(key_window))
    )
    band_cumulative = F.sum("count").over(
        Window.partitionBy(*key, "band").orderBy(value_col)
    )
    candidates = counts.join(
        filter_median_rows(bands, "band_size"), [*key, "band"]
    ).withColumn("through", F.col("through") - F.col("band_size") + band_cumulative)
    median_df = filter_median_rows(candidates, "count")
    return median_df.groupBy(*key).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
