"""Skew-tolerant lag and as-of join operations.

A regular key uses a single window partition. Hot keys are range-partitioned into evenly sized
chunks, even if all their rows fall in the same second. Each chunk is its own window partition and
receives the few carryover rows it needs from preceding chunks.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.scratch import ScratchDir


def with_lag_columns(
    events: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    max_lag: int,
    reach: timedelta,
) -> DataFrame:
    """Add ``<column>_<n>``, the column's value ``n`` events earlier, for ``n`` up to ``max_lag``.

    Events are ordered by time and id. The value may be null if the earlier event is outside the
    lookback period ``reach``. This allows partitioning by key and day, with the end of each day
    copied to the start of the next, so only bursts within a single day need chunking.
    """
    partition_cols = [*key, "day"]
    order_cols = ["event_time", "event_id"]
    event_day = F.to_date("event_time")
    last_day = F.to_date(F.col("event_time") + F.lit(reach))
    by_day = events.withColumn(
        "day", F.explode(F.sequence(F.unix_date(event_day), F.unix_date(last_day)))
    ).withColumn("is_own", F.col("day") == F.unix_date(event_day))

    def carry_over_last_events(chunks: DataFrame) -> DataFrame:
        desc_window = Window.partitionBy("piece", *partition_cols).orderBy(
            *map(F.desc, order_cols)
        )
        next_chunk_ids = F.sequence(F.col("piece") + 1, F.col("piece") + max_lag)
        return (
            chunks.withColumn("from_end", F.row_number().over(desc_window))
            .where(F.col("from_end") <= max_lag)
            .select(*events.columns, "day", F.explode(next_chunk_ids).alias("piece"))
        )

    window = Window.partitionBy("lane", *partition_cols, "piece").orderBy(*order_cols)
    lag_cols = {
        f"{column}_{offset}": F.lag(column, offset).over(window)
        for offset in range(1, max_lag + 1)
        for column in columns
    }
    return (
        _split_into_chunks(by_day, partition_cols, order_cols, carry_over_last_events)
        .withColumns(lag_cols)
        .where("is_own")
        .select(*events.columns, *lag_cols)
    )


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    direction: Literal["backward", "forward"],
    scratch: ScratchDir | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Add a ``match`` struct holding the nearest candidate with the same ``key``, or null.

    ``backward`` matches the latest candidate at or before the row's ``time_col``, and ``forward``
    the earliest at or after it. Ties are broken by the candidates' remaining columns in ascending
    order. Both sides are unioned and sorted, which avoids a many-to-many join. Join keys and
    timestamps must not be null.
    """
    # Ordered by position, a candidate precedes the rows it can match, and the running minimum of
    # the offer column is the nearest candidate.
    position = F.unix_micros(time_col) * (1 if direction == "backward" else -1)
    value_cols = [column for column in candidates.columns if column not in key]
    right = candidates.select(
        *key,
        position.alias("position"),
        F.struct(
            (-position).alias("remoteness"), F.struct(*value_cols).alias("match")
        ).alias("offer"),
    )
    # row_hash is null for candidates, so they sort first. It also lets left rows with the same
    # timestamp be split across chunks.
    left = df.withColumns({"position": position, "row_hash": F.xxhash64(*df.columns)})
    order_cols = ["position", "row_hash"]

    def carry_over_nearest_candidate(chunks: DataFrame) -> DataFrame:
        chunk_window = Window.partitionBy(*key).orderBy("piece")
        preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        nearest = chunks.groupBy(*key, "piece").agg(F.min("offer").alias("offer"))
        return nearest.withColumn("offer", F.min("offer").over(preceding_window))

    running_window = (
        Window.partitionBy("lane", *key, "piece")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    return (
        _split_into_chunks(
            combined, key, order_cols, carry_over_nearest_candidate, scratch
        )
        .withColumn("match", F.min("offer").over(running_window)["match"])
        .where(F.col("row_hash").isNotNull())
        .select(*df.columns, "match")
    )


def _split_into_chunks(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    carry_over: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Assign each row a chunk id, ``piece``, and append the ``carry_over`` rows for later chunks.

    ``lane`` is a hash of the key and chunk id. Sorting by it first resolves most comparisons with
    a single integer instead of long strings.
    """
    hot_keys = HotKeys.find(df, key)
    chunked = df.withColumn("piece", F.lit(0))
    if hot_keys:
        # Materialize the chunks, since recomputing them could produce different range boundaries.
        hot_chunks = (scratch or ScratchDir(df.sparkSession)).keep(
            df.where(hot_keys.is_hot())
            .repartitionByRange(*key, *order_cols)
            .withColumn("piece", F.spark_partition_id())
        )
        chunked = (
            chunked.where(~hot_keys.is_hot())
            .unionByName(hot_chunks)
            .unionByName(carry_over(hot_chunks), allowMissingColumns=True)
        )
    return chunked.withColumn("lane", F.xxhash64(*key, "piece"))
