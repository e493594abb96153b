"""Replay a stored table as a stream in arrival order, for backfills and testing."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.streaming.runtime import await_stream, read_stream

NUM_REPLAY_BATCHES = 2


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Split ``df`` into batches by ``arrival_col`` and run a streaming query over each in order.

    ``start_query`` must return a query that stops after processing all available data. It is
    called once per batch, so the stream resumes from its checkpoint as it would after an outage.
    """
    spark = df.sparkSession
    with ScratchDir(spark) as scratch:
        input_dir = scratch.new_path("inbox")
        for batch_df in _split_by_arrival_time(df, arrival_col, num_batches):
            batch_df.write.parquet(input_dir, mode="append")
            await_stream(start_query(read_stream(spark, input_dir, df.schema)))


def _split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` by time into batches of similar size, keeping equal timestamps together."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    times_df = df.select(F.unix_micros(arrival_col).alias("micros"))
    quantiles = times_df.approxQuantile("micros", probabilities, 0.01)
    boundaries = [F.timestamp_micros(F.lit(int(micros))) for micros in quantiles]
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = df if start is None else df.where(F.col(arrival_col) > start)
        batches.append(
            batch_df if end is None else batch_df.where(F.col(arrival_col) <= end)
        )
    return batches
