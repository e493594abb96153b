"""Cross-document line deduplication using only DataFrame operations.

Only line hashes are sorted. The output is a bitmap for each document with dropped lines, which is
small enough to store and can be applied the next time the text is read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import Workspace, doc_join_condition, bit_mask
from tallyhouse.llm.strings import WHITESPACE, ascii_lower

_HASH_COLUMNS = ("hash_high", "hash_low")
_WORD_BITS = 64
# Expected sample count for a frequent line, i.e. one that would fill about half a partition.
_SAMPLE_HITS = 30


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are split on ``\\n`` and compared ignoring ASCII case and surrounding ASCII whitespace. A
    line of at least ``min_length`` characters that appears in at least ``min_documents`` documents
    is kept only in the document with the largest id, which retains all of its occurrences.

    ``keep`` maps ``n`` to a 64-bit word covering the lines from ``64 * n``, least significant bit
    first. Bitmap words and documents with no dropped lines are omitted.

    Null text is treated as one empty line. Rows with the same id count as one document, but each of
    their texts gets its own bitmap. A null id sorts below all other ids.
    """
    result_workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as work:
        lines = work.keep(_hash_lines(docs, min_length))
        dropped_lines = _with_document_frequency(lines, work).where(
            (F.col("documents") >= min_documents)
            & ~F.col("doc_id").eqNullSafe(F.col("keeper"))
        )
        word_index = (F.col("position") / _WORD_BITS).cast("int").alias("word")
        line_mask = bit_mask(F.col("position"))
        return result_workspace.keep(
            dropped_lines.groupBy("doc_id", "text_hash", word_index)
            .agg(F.bitwise_not(F.bit_or(line_mask)).alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "keep"
                )
            )
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, with ``kept_text`` and ``n_dropped``.

    Text becomes empty if all its lines are dropped. If none are, it is unchanged, even if null.
    """

    def is_line_kept(_: Column, position: Column) -> Column:
        bits = F.try_element_at(bitmaps["keep"], (position / _WORD_BITS).cast("int"))
        return F.coalesce(F.bit_get(bits, position % _WORD_BITS) == 1, F.lit(True))

    filtered_text = F.array_join(
        F.filter(split_lines(docs["text"]), is_line_kept), "\n"
    )
    n_dropped = F.aggregate(
        F.map_values(bitmaps["keep"]),
        F.lit(0),
        lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits)),
    )
    # Bitmaps grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting text.
    return docs.join(
        bitmaps.hint("shuffle_hash"), doc_join_condition(docs, bitmaps), "left"
    ).select(
        F.struct(docs["*"]).alias("doc"),
        F.when(bitmaps["keep"].isNull(), docs["text"])
        .otherwise(filtered_text)
        .alias("kept_text"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return all rows of ``docs`` with the lines flagged by ``build_keep_bitmaps`` removed.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    doc = F.col("doc").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        new_length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        changed = F.col("n_dropped") > 0
        doc = doc.withField(
            "n_chars", F.when(changed, new_length).otherwise(F.col("doc.n_chars"))
        )
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, min_documents)
    )
    return deduplicated.select(doc.alias("doc")).select("doc.*")


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines. Null or empty text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of every line long enough to be deduplicated."""
    key = ascii_lower(F.col("line"))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select("doc_id", "text_hash", F.posexplode_outer(split_lines(F.col("text"))))
        .withColumn("line", F.btrim("col", F.lit(WHITESPACE)))
        .where(F.length("line") >= min_length)
        .select("doc_id", "text_hash", F.col("pos").alias("position"), key.alias("key"))
        .withColumns({name: F.xxhash64(F.lit(name), "key") for name in _HASH_COLUMNS})
        .drop("key")
    )


def _with_document_frequency(lines: DataFrame, work: Workspace) -> DataFrame:
    """Add each line's document frequency (``documents``) and largest document id (``keeper``).

    Hashes are range-partitioned and sorted by descending document id, then position, so the first
    row in each window is from the document that keeps the line. To avoid skew, frequent lines are
    salted across partitions; their two statistics are aggregated separately and broadcast.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_lines = work.keep(_find_frequent_lines(lines, 2 * n_partitions))
    is_frequent = F.col("all_documents").isNotNull()
    salt = F.when(is_frequent, F.xxhash64("doc_id", "position")).otherwise(0)
    window = Window.partitionBy(*_HASH_COLUMNS, "stripe").orderBy(
        F.desc("doc_id"), "position"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = (F.row_number().over(window) == 1) | ~F.col("doc_id").eqNullSafe(
        F.lag("doc_id").over(window)
    )
    n_documents = F.count_if("new_document").over(full_window)
    return (
        lines.join(F.broadcast(frequent_lines), list(_HASH_COLUMNS), "left")
        .withColumn("stripe", salt)
        .repartitionByRange(*_HASH_COLUMNS, "stripe")
        .withColumn("new_document", is_new_document)
        .select(
            "*",
            F.coalesce("all_documents", n_documents).alias("documents"),
            F.coalesce("largest_id", F.first("doc_id").over(full_window)).alias(
                "keeper"
            ),
        )
    )


def _find_frequent_lines(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return the exact document count and largest id for up to ``max_lines`` frequent lines.

    The lines are selected by sampling, which affects only performance.
    """
    fraction = min(1.0, _SAMPLE_HITS * max_lines / max(lines.count(), 1))
    hot_keys = (
        lines.sample(fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
        .where(F.col("count") >= _SAMPLE_HITS)
        .orderBy(F.desc("count"))
        .limit(max_lines)
    )
    return (
        lines.join(F.broadcast(hot_keys), list(_HASH_COLUMNS), "left_semi")
        .select(*_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("all_documents"), F.max("doc_id").alias("largest_id"))
    )
