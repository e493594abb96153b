"""Best-fit packing of documents into training sequences, with source and cluster constraints.

Documents are hash-partitioned into pools of bounded size, so a large source or cluster is spread
across all pools. Each pool is packed independently, longest piece first.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import Workspace


@dataclass(slots=True)
class _Bin:
    """A sequence being packed. Its bitmaps mark the sources and clusters that are at their limit."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    lengths: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 2,
    pool_size: int = 4096,
) -> DataFrame:
    """Pack documents, given as ``doc_id``, ``n_tokens``, ``source`` and ``cluster``, into bins.

    A bin holds at most ``capacity`` tokens, ``max_per_source`` pieces per source, and one piece per
    duplicate cluster. Only documents longer than a bin are split, into full pieces and a remainder.
    The result has one row per ``piece``, mapping ``n_tokens`` tokens from ``token_start`` in the
    document to ``bin_offset`` in ``bin_id``. It is independent of the input partitioning.

    A null source or cluster is unconstrained. A null or negative length counts as 0 and yields one
    empty piece. Every row is packed, including rows with null or duplicate ids.
    """
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(n_tokens - 1, F.lit(0)), F.lit(capacity))
    pieces = Workspace(lengths.sparkSession).keep(
        lengths.select("doc_id", "source", "cluster", n_tokens.alias("n_tokens"))
        .select("*", F.posexplode_outer(starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens",
            F.least(F.col("n_tokens") - F.col("token_start"), F.lit(capacity)),
        )
        .groupBy("doc_id", "piece", "token_start", "n_tokens", "source", "cluster")
        .agg(F.count("*").alias("copies"))
    )
    n_pools = 1 + (pieces.agg(F.sum("copies")).first()[0] or 0) // pool_size
    # Salt identical rows with a copy index, generated in pool-sized chunks, to spread them out too.
    last_copy = F.col("copies") - 1
    chunk_end = F.least(F.col("copy") + pool_size - 1, last_copy)
    pooled = (
        pieces.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(pool_size)))
        )
        .withColumn("copy", F.explode(F.sequence("copy", chunk_end)))
        .drop("copies")
    )
    pooled = pooled.withColumn(
        "pool", F.pmod(F.xxhash64(*pooled.columns), F.lit(n_pools))
    ).drop("copy")

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, n_pools, capacity, max_per_source)

    schema = f"{pooled.drop('pool').schema.toDDL()}, bin_id long, bin_offset long"
    return pooled.groupBy("pool").applyInArrow(pack, schema)


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[int | None],
    clusters: Sequence[int | None],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Return the bin and offset of each piece, in order. Sources and clusters are small integers.

    Bins are sorted by remaining capacity. The search starts at the first bin with enough space and
    scans forward until it finds one without a conflict. Ties go to the oldest bin.
    """
    bins_by_residual: list[tuple[int, int, _Bin]] = []
    source_counts = Counter()
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = 0 if source is None else 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        for index in range(
            bisect_left(bins_by_residual, (size,)), len(bins_by_residual)
        ):
            target_bin = bins_by_residual[index][2]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                del bins_by_residual[index]
                break
        else:
            target_bin = _Bin(len(bins_by_residual), capacity)
        placements.append((target_bin.number, capacity - target_bin.residual))
        target_bin.residual -= size
        target_bin.clusters |= cluster_bit
        source_counts[target_bin.number, source] += 1
        if source_counts[target_bin.number, source] >= max_per_source:
            target_bin.sources |= source_bit
        insort(bins_by_residual, (target_bin.residual, target_bin.number, target_bin))
    return placements


def _pack_pool(
    pool: pa.Table, n_pools: int, capacity: int, max_per_source: int
) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tiebreakers])
    sources, clusters = (
        pool[name].combine_chunks().dictionary_encode().indices.to_pylist()
        for name in ("source", "cluster")
    )
    placements = best_fit(
        pool["n_tokens"].to_pylist(), sources, clusters, capacity, max_per_source
    )
    bin_numbers, offsets = np.array(placements).T
    return (
        pool.drop_columns("pool")
        .append_column(
            "bin_id", pa.array(bin_numbers * n_pools + pool["pool"][0].as_py())
        )
        .append_column("bin_offset", pa.array(offsets))
    )
