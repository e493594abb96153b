"""Read and write a corpus as binary shards of Simple-8b encoded token ids.

A shard directory contains ``shard-NNNNNN.s8b`` files, whose names sort in document order, and a
Parquet table ``index`` with one row per segment. A shard is a sequence of segments. Each segment
has the following little-endian fields, all aligned to 64-bit words:

=============  ==============================================================================
header         ``S8BIDS01``, the document, word and escape counts, and the bytes per escape
doc ids        one signed 64-bit id per document
lengths        one 64-bit token count per document
block offsets  32-bit word and escape offsets for each block, plus a final pair for the end
words          the Simple-8b words
escapes        the escaped ids, zero-padded
=============  ==============================================================================
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import WriteConflictError
from tallyhouse.llm.arrays import sizes_to_offsets, split_text_batches, to_binary_array
from tallyhouse.llm.pretokens import PieceEncoder
from tallyhouse.llm.runtime import Workspace, select_texts
from tallyhouse.llm.simple8b import BLOCK_IDS, PackedIds, pack, unpack
from tallyhouse.sources.files import Folder
from tallyhouse.sources.frames import create_small_dataframe

_MAGIC = b"S8BIDS01"
_SEGMENT_INDEX_SCHEMA = (
    "file string, offset long, size long, first_doc_id long, last_doc_id long, "
    "start long, n_ids long"
)
_SEGMENTS_PER_TASK = 8


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize ``docs`` into a new directory by ascending ``doc_id``, ending each with ``end_id``.

    Shards are written through Arrow filesystems, so every executor needs access to ``location``.
    Each shard is written to a temporary file and renamed when complete, and task retries produce
    identical bytes. The index is written last, so a directory without one is incomplete. If
    ``shards`` is omitted, Spark chooses the shard count.

    Null text is treated as empty and produces only the end token. Rows with duplicate ids are all
    written, ordered by text. Rows with a null id cannot be ordered and are dropped.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.glob("*"):
        raise WriteConflictError(f"{folder.location} is not empty")
    write_partition = partial(
        _write_shard, folder.location, PieceEncoder.load(spark, tokenizer_path), end_id
    )
    texts = select_texts(docs).where(F.col("doc_id").isNotNull())
    partitioned = texts.repartitionByRange(*([shards] if shards else []), "doc_id")
    with Workspace(spark) as workspace:
        segments = workspace.keep(
            partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                write_partition, _SEGMENT_INDEX_SCHEMA
            )
        )
        shard_sizes = dict(sorted(segments.groupBy("file").sum("n_ids").collect()))
        shard_offsets = list(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        )
        (
            segments.join(
                create_small_dataframe(
                    spark, shard_offsets, "file string, ids_before long"
                ),
                "file",
            )
            .withColumn("start", F.col("start") + F.col("ids_before"))
            .drop("ids_before")
            .write.parquet(folder / "index")
        )


def read_token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers, suitable for ``numpy.frombuffer``.
    """
    folder = Folder(spark, location)
    index = spark.read.schema(_SEGMENT_INDEX_SCHEMA).parquet(folder / "index")
    n_partitions = max(
        index.count() // _SEGMENTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return index.repartitionByRange(n_partitions, "start").mapInArrow(
        partial(_read_segments, folder.location),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_segment(
    doc_ids: np.ndarray, lengths: np.ndarray, packed: PackedIds
) -> bytes:
    """Serialize one segment to bytes."""
    header = [
        len(doc_ids),
        len(packed.words),
        len(packed.escapes),
        packed.escapes.itemsize,
    ]
    fields = [
        np.concatenate([header, doc_ids, lengths], dtype="<i8"),
        packed.offsets.astype("<u4"),
        packed.words.astype("<u8"),
        packed.escapes,
    ]
    return b"".join(
        [_MAGIC, *map(np.ndarray.tobytes, fields), bytes(-packed.escapes.nbytes % 8)]
    )


def decode_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, PackedIds]:
    """Parse the segment at the start of ``data`` into doc ids, lengths and packed token ids."""
    if data[: len(_MAGIC)] != _MAGIC:
        raise ValueError("not a segment of token ids")
    position = len(_MAGIC)

    def read_field(dtype: str, count: int) -> np.ndarray:
        nonlocal position
        values = np.frombuffer(data, dtype, count, position)
        position += values.nbytes
        return values

    n_docs, n_words, n_escapes, escape_bytes = read_field("<i8", 4)
    doc_ids, lengths = read_field("<i8", n_docs), read_field("<i8", n_docs)
    n_ids = int(lengths.sum())
    offsets = read_field("<u4", 2 * (-(-n_ids // BLOCK_IDS) + 1)).reshape(-1, 2)
    words, escapes = read_field("<u8", n_words), read_field(
        f"<u{escape_bytes}", n_escapes
    )
    return doc_ids, lengths, PackedIds(n_ids, offsets, words, escapes)


def _write_shard(
    location: str, encoder: PieceEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield the index rows for its segments."""
    batches = split_text_batches(batches)
    batch = next(batches, None)
    if batch is None:
        return
    task_context = TaskContext.get()
    filename = f"shard-{task_context.partitionId():06d}.s8b"
    fs, path = _resolve_filesystem(location)
    fs.create_dir(path)
    temp_path = f"{path}/.{filename}.attempt-{task_context.taskAttemptId()}"
    segments, start = [], 0
    with fs.open_output_stream(temp_path, compression=None) as shard:
        while batch is not None:
            pieces, piece_offsets = encoder.split(batch["text"])
            token_ids, token_offsets = encoder.encode(pieces)
            doc_offsets = token_offsets[piece_offsets]
            packed = pack(np.insert(token_ids, doc_offsets[1:], end_id))
            doc_ids = batch["doc_id"].to_numpy()
            offset = shard.tell()
            size = shard.write(
                encode_segment(doc_ids, np.diff(doc_offsets) + 1, packed)
            )
            segments.append(
                {
                    "file": filename,
                    "offset": offset,
                    "size": size,
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "start": start,
                    "n_ids": packed.n_ids,
                }
            )
            start += packed.n_ids
            batch = next(batches, None)
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.RecordBatch.from_pylist(segments)


def _read_segments(
    location: str, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(location)
    for segment in (row for batch in index for row in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{segment['file']}") as shard:
            data = shard.read_at(segment["size"], segment["offset"])
        doc_ids, lengths, packed = decode_segment(data)
        doc_offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": segment["start"] + doc_offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(unpack(packed), doc_offsets),
            }
        )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe=":/@"))
