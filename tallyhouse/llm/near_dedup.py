"""Near-duplicate detection: Order MinHash finds candidates and banded alignment verifies them.

1. Sketch every text in one pass. Exact duplicates collapse to their smallest id, called a node.
2. Bucket the nodes that share a sketch. Only their texts are read again, as hashed words.
3. Verify small buckets in a single task, and split larger ones into blocks of bounded size. Each
   task returns a spanning forest of the near duplicates it found, rather than all pairs.
4. In a split bucket, compare the nodes still outside its largest group against the others, unless
   their unique shingles rule out a match. Buckets are never truncated, so no edges are lost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.order_minhash import SimilarityConfig, hash_words
from tallyhouse.llm.runtime import (
    Workspace,
    broadcast_if_small,
    least_reachable,
    select_texts,
)

# Fixed overhead added to each text's word count. This also bounds the number of texts per block.
_WEIGHT_PER_TEXT = 64


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_words: int = 400_000,
) -> DataFrame:
    """Return the ``group_id``, ``kept`` flag and row count for each ``doc_id``.

    A group is a connected component of exact and near duplicates. Its id is the smallest document
    id, and that document is kept. ``block_words`` bounds task memory without affecting the result.

    Null text is treated as empty, and text without words is grouped only with its exact duplicates.
    Rows with the same id count as one document, which merges the groups of all their texts. Rows
    with a null id cannot be identified and are excluded.
    """
    result_workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as work:
        texts = select_texts(docs).where(F.col("doc_id").isNotNull())
        sketches = work.keep(
            texts.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(
                partial(_compute_sketches, likeness),
                "doc_id long, digest binary, weight long, sketches array<long>",
            )
        )
        nodes = work.keep(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("weight").alias("weight"),
                F.first("sketches").alias("sketches"),
            )
        )
        exact_edges = sketches.join(nodes.where(F.col("copies") > 1), "digest").select(
            "node", F.col("doc_id").alias("neighbor")
        )
        near_edges = _find_near_duplicate_edges(
            texts, nodes, likeness, block_words, work
        )
        groups = least_reachable(exact_edges.unionByName(near_edges), work).toDF(
            "doc_id", "group_id"
        )
        group_id = F.coalesce("group_id", "doc_id")
        return result_workspace.keep(
            sketches.groupBy("doc_id")
            .agg(F.count("*").alias("n_rows"))
            .join(groups, "doc_id", "left")
            .select(
                "doc_id",
                group_id.alias("group_id"),
                (group_id == F.col("doc_id")).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group. Rows with a null id pass through unchanged.

    If the kept id has multiple rows, the row whose text sorts first is retained.
    """
    groups = find_near_duplicates(docs, likeness)
    is_repeated = F.col("n_rows") > 1
    excluded_ids = broadcast_if_small(
        groups.where(~F.col("kept") | is_repeated).select("doc_id")
    )
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    repeated_ids = groups.where(F.col("kept") & is_repeated).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first_rows = (
        docs.join(
            broadcast_if_small(repeated_ids),
            docs["doc_id"] == repeated_ids["doc_id"],
            "left_semi",
        )
        .select(F.struct("*").alias("doc"), rank.alias("rank"))
        .where(F.col("rank") == 1)
    )
    return unique_docs.union(first_rows.select("doc.*"))


def _find_near_duplicate_edges(
    texts: DataFrame,
    nodes: DataFrame,
    likeness: SimilarityConfig,
    block_words: int,
    work: Workspace,
) -> DataFrame:
    """Return (``node``, ``neighbor``) edges connecting near duplicates that share a sketch.

    The same pair can match in the bucket of every sketch it shares, so edges are deduplicated.
    Connected components computed as an intermediate step are returned as one edge per member.
    """
    members = work.keep(_get_bucket_members(nodes, block_words))
    candidate_ids = work.keep(members.select(F.col("node").alias("doc_id")).distinct())
    words = work.keep(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
        .mapInArrow(_hash_texts, "node long, words binary")
        .distinct()
    )

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        return work.keep(
            tiles.join(words, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", F.desc("probes"), "node")
            .mapInArrow(
                partial(_compare_block_pairs, likeness), "node long, neighbor long"
            )
            .distinct()
        )

    tile_id = F.xxhash64("bucket", _assign_block("blocks")).alias("tile")
    edges = verify_candidates(
        members.select(
            tile_id, "node", F.col("node").alias("group"), F.lit(True).alias("probes")
        )
    )
    split_members = members.where(F.col("blocks") > 1)
    if split_members.isEmpty():
        return edges

    components = work.keep(least_reachable(edges, work))
    dissimilar = _find_dissimilar_nodes(
        words.join(split_members, "node", "left_semi"), likeness
    )
    grouped_members = work.keep(
        split_members.join(dissimilar, "node", "left")
        .where(~F.col("is_loner").eqNullSafe(True))
        .join(components, "node", "left")
        .select(
            "bucket",
            "node",
            "weight",
            F.coalesce("component", "node").alias("group"),
            F.col("is_loner").isNotNull().alias("is_distinctive"),
        )
    )
    cross_group_edges = verify_candidates(
        _tiles_across_blocks(grouped_members, block_words, work)
    )
    return components.toDF("node", "neighbor").unionByName(cross_group_edges)


def _get_bucket_members(nodes: DataFrame, block_words: int) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its number of ``blocks``.

    Very similar texts share most of their sketches, so buckets with identical members are
    deduplicated.
    """
    entries = nodes.select(
        F.explode("sketches").alias("bucket"), "node", "weight", "digest"
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("nodes"),
            F.sum("weight").alias("total"),
            F.bit_xor(F.xxhash64("digest")).alias("membership"),
        )
        .where(F.col("nodes") > 1)
        .groupBy("membership", "nodes", "total")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            _compute_block_count("total", "nodes", block_words).alias("blocks"),
        )
    )
    return entries.drop("digest").join(buckets, "bucket")


def _tiles_across_blocks(
    members: DataFrame, block_words: int, work: Workspace
) -> DataFrame:
    """Build tiles pairing each node outside its bucket's largest group with all possible matches.

    Each bucket has two grids of tiles (block pairs). Grid 0 compares the outside nodes not flagged
    as dissimilar (``is_distinctive``) against the whole bucket. Grid 1 then only needs to compare
    the flagged outside nodes against the unflagged nodes of the largest group.
    """
    largest_groups = work.keep(
        members.groupBy("bucket", "group")
        .agg(F.sum("weight").alias("total"))
        .groupBy("bucket")
        .agg(F.max(F.struct("total", "group"))["group"].alias("largest"))
    )
    is_outside = F.col("group") != F.col("largest")
    is_dissimilar = F.col("is_distinctive")
    is_probe = F.col("probes")

    def assign_to_grid(grid: int, as_probe: bool, condition: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(grid).alias("grid"), F.lit(as_probe).alias("probes")),
        )

    def count_blocks(side: Column) -> Column:
        return _compute_block_count(
            F.sum(F.when(side, F.col("weight"))), F.count_if(side), block_words
        )

    def explode_blocks(count_col: str, single_block: Column) -> Column:
        all_blocks = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(single_block, F.array(_assign_block(count_col))).otherwise(
                all_blocks
            )
        )

    assignments = F.array(
        assign_to_grid(0, True, is_outside & ~is_dissimilar),
        assign_to_grid(0, False, F.lit(True)),
        assign_to_grid(1, True, is_outside & is_dissimilar),
        assign_to_grid(1, False, ~is_outside & ~is_dissimilar),
    )
    grid_members = members.join(largest_groups, "bucket").select(
        "*", F.inline(F.array_compact(assignments))
    )
    grids = work.keep(
        grid_members.groupBy("bucket", "grid")
        .agg(
            count_blocks(is_probe).alias("rows"),
            count_blocks(~is_probe).alias("columns"),
        )
        .where((F.col("rows") > 0) & (F.col("columns") > 0))
    )
    tile_id = F.xxhash64("bucket", "grid", "row", "column").alias("tile")
    return (
        grid_members.join(grids, ["bucket", "grid"])
        .withColumn("row", explode_blocks("rows", is_probe))
        .withColumn("column", explode_blocks("columns", ~is_probe))
        .select(tile_id, "node", "group", "probes")
    )


def _find_dissimilar_nodes(words: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find nodes with too many unique shingles to be near duplicates of each other.

    Examples are form letters and texts that share a bucket only because they quote the same
    passage. ``is_loner`` marks nodes that cannot match any other node in ``words`` either. A single
    shingle count replaces a quadratic number of comparisons. Shingles are deduplicated per batch
    before the shuffle, regardless of how many texts contain them.
    """
    size = F.col("size")
    shared_counts = (
        words.mapInArrow(
            partial(_list_shingles, likeness), "shingle long, node long, size long"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("batches"),
            F.max("node").alias("node"),
            F.max(size).alias("size"),
        )
        .where((F.col("batches") == 1) & F.col("node").isNotNull())
        .groupBy("node", size)
        .agg((size - F.count("*")).alias("shared"))
    )
    single_text_nodes = words.groupBy("node").count().where(F.col("count") == 1)

    def is_overlap_below(fraction: float) -> Column:
        return F.col("shared") + 1 <= fraction * size

    # Two sets with Jaccard similarity t overlap in 2t / (1 + t) of their mean size.
    return (
        shared_counts.where(
            is_overlap_below(2 * likeness.threshold / (1 + likeness.threshold))
        )
        .join(single_text_nodes, "node", "left_semi")
        .select("node", is_overlap_below(likeness.threshold).alias("is_loner"))
    )


def _compute_block_count(
    weight: Column | str, n_nodes: Column | str, block_words: int
) -> Column:
    return F.least(F.ceil(F.try_divide(weight, F.lit(block_words))), n_nodes)


def _assign_block(count_col: str) -> Column:
    """Hash each node to a block.

    The assignment differs per bucket, so a large group quickly connects through other buckets.
    """
    return F.pmod(F.xxhash64("bucket", "node"), count_col)


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        words, offsets = hash_words(batch["text"])
        sketches = [likeness.sketch(text) for text in np.split(words, offsets[1:-1])]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "weight": np.diff(offsets) + _WEIGHT_PER_TEXT,
                "sketches": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        words = arrays.to_binary_array(*hash_words(batch["text"]))
        yield pa.record_batch({"node": batch["doc_id"], "words": words})


def _compare_block_pairs(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between groups in each tile. Rows must be sorted by tile, probes first."""
    rows = (row for batch in batches for row in batch.to_pylist())
    get_fields = itemgetter("group", "probes", "words")
    edges = []
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        groups, probe_flags, words = zip(*map(get_fields, tile_rows))
        texts = [np.frombuffer(text, np.uint32) for text in words]
        matches = likeness.links(texts, np.array(groups), sum(probe_flags))
        edges.extend(sorted((groups[probe], groups[other])) for probe, other in matches)
    node, neighbor = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"node": node, "neighbor": neighbor})


def _list_shingles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles, with the containing text's node and shingle set size.

    Both are null if the shingle appears in multiple texts of the batch.
    """
    for batch in batches:
        words, offsets = arrays.from_binary_array(batch["words"], np.uint32)
        shingle_sets = [
            likeness.shingle_set(text) for text in np.split(words, offsets[1:-1])
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct_shingles, first_index, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        text_index = np.repeat(np.arange(len(shingle_sets)), sizes)[first_index]
        is_shared = counts > 1
        yield pa.record_batch(
            {
                "shingle": distinct_shingles.view(np.int64),
                "node": pa.array(batch["node"].to_numpy()[text_index], mask=is_shared),
                "size": pa.array(sizes[text_index], mask=is_shared),
            }
        )
