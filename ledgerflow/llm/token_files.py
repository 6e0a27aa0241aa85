"""Read and write token ids as entropy-coded binary files in parallel.

A dataset is a folder with ``shards/*.rans`` and a Parquet ``index`` of their blocks. All numbers are little-endian.

    shard  magic bytes, the frequency table shared by its blocks, then the blocks
    table  the zlib-compressed u32 frequency of each token id, and a CRC-32
    block  a header of five u32: document count, directory bytes, lane count, word count, CRC-32 of token ids as u32;
           the zlib-compressed directory: i64 document ids, i64 lengths, and i64 flags for null document ids;
           the checkpoint as i64, the words as u32, and a CRC-32

Documents never span blocks. Each task attempt writes uniquely named files and Spark commits the index, so orphaned
files from a lost executor are never read.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import get_shuffle_partitions
from ledgerflow.llm.rans import FrequencyTable
from ledgerflow.llm.text_blocks import (
    Batches,
    sizes_to_bounds,
    to_list_array,
    iter_slices,
    iter_text_batches,
)
from ledgerflow.llm.tokenizer import ENCODING_BLOCK_BYTES, ByteBpe, broadcast_vocabulary
from ledgerflow.runtime import materialize
from ledgerflow.sources.folders import Folder

MAGIC = b"TOKRANS1"
BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 24

_BLOCKS_PER_TASK = 64
_BLOCK_SCHEMA = "file string, table_size bigint, offset bigint, size bigint, n_tokens bigint, first_doc_id bigint"


class CorruptTokenFileError(ValueError):
    """Raised when a token file fails an integrity check."""


@dataclass(frozen=True)
class Documents:
    """Consecutive documents, stored as ``doc_ids``, flattened token ``ids`` and document offsets in ``bounds``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, parts: list["Documents"]) -> "Documents":
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
        return cls(
            doc_ids,
            np.concatenate([part.ids for part in parts]),
            sizes_to_bounds(lengths),
        )

    def __getitem__(self, part: slice) -> "Documents":
        bounds = self.bounds[part.start : part.stop + 1]
        return Documents(
            self.doc_ids[part], self.ids[bounds[0] : bounds[-1]], bounds - bounds[0]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token ids plus ``end_id`` to a new folder, in ascending order of the integer ``doc_id``.

    Texts are never truncated, and null or empty text produces only ``end_id``. Null document ids sort first, ties are
    broken by a hash of the text, and duplicate rows are preserved. Empty input produces an empty dataset, and other
    columns are ignored. The folder must be on a file system that both Spark and PyArrow can access.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} isn't empty")
    shards_folder = Folder(spark, folder) / "shards"
    shards_folder.create()

    # Including the source partition id lets range partitioning split large groups of identical rows.
    tiebreakers = F.xxhash64("text").alias("tie"), F.spark_partition_id().alias(
        "origin"
    )
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *tiebreakers, "text"
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    tokenize = partial(
        _tokenize_partition,
        broadcast_vocabulary(spark, tokenizer_path),
        end_id,
        shard_tokens,
    )
    write = partial(_write_partition, shards_folder.uri(), tokenize, block_tokens)
    written_df = sorted_df.select("doc_id", "text").mapInArrow(
        write, f"{_BLOCK_SCHEMA}, part bigint, start bigint"
    )
    blocks_df = materialize(written_df, "token-blocks")

    # There is only one row per task, so the unpartitioned window is cheap.
    totals_df = blocks_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias(
            "before"
        ),
    )
    index_df = blocks_df.join(offsets_df, "part").withColumn(
        "start", F.col("start") + F.col("before")
    )
    index_df.drop("part", "before").write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a dataset to ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    Blocks are distributed across tasks regardless of file. A corrupt block fails its task with CorruptTokenFileError.
    """
    index_df = spark.read.parquet(f"{folder}/index")
    num_blocks = index_df.count()
    num_tasks = max(
        min(num_blocks, get_shuffle_partitions(spark)),
        ceil(num_blocks / _BLOCKS_PER_TASK),
        1,
    )
    partitioned_df = index_df.repartitionByRange(
        num_tasks, "start"
    ).sortWithinPartitions("start")
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return partitioned_df.mapInArrow(
        partial(_read_blocks, (Folder(spark, folder) / "shards").uri(), with_ids),
        schema,
    )


def pack_block(documents: Documents, table: FrequencyTable) -> bytes:
    doc_ids = documents.doc_ids
    columns = (
        doc_ids.fill_null(0).to_numpy(),
        np.diff(documents.bounds),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    directory = zlib.compress(np.concatenate(columns).astype("<i8"))
    checkpoint, words = table.encode(documents.ids)
    header = [
        len(doc_ids),
        len(directory),
        len(checkpoint),
        len(words),
        zlib.crc32(documents.ids.astype("<u4")),
    ]
    return _append_checksum(
        b"".join(
            [
                np.array(header, "<u4"),
                directory,
                checkpoint.astype("<i8"),
                words.astype("<u4"),
            ]
        )
    )


def unpack_block(data: bytes, table: FrequencyTable) -> Documents:
    stream = pa.BufferReader(_verify_and_strip_checksum(data))
    doc_count, directory_size, lane_count, word_count, checksum = np.frombuffer(
        stream.read(20), "<u4"
    ).tolist()
    doc_ids, lengths, null_flags = np.frombuffer(
        zlib.decompress(stream.read(directory_size)), "<i8"
    ).reshape(3, doc_count)
    checkpoint = np.frombuffer(stream.read(8 * lane_count), "<i8")
    words = np.frombuffer(stream.read(4 * word_count), "<u4")
    ids = table.decode(checkpoint, words, lengths.sum()).astype("<i4", copy=False)
    if zlib.crc32(ids) != checksum:
        raise CorruptTokenFileError(
            "a block doesn't decode to the ids that were written"
        )
    return Documents(
        pa.array(doc_ids, mask=null_flags > 0), ids, sizes_to_bounds(lengths)
    )


def _append_checksum(content: bytes) -> bytes:
    return content + zlib.crc32(content).to_bytes(4, "little")


def _verify_and_strip_checksum(data: bytes) -> bytes:
    if _append_checksum(data[:-4]) != data:
        raise CorruptTokenFileError("a checksum doesn't match")
    return data[:-4]


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _tokenize_partition(
    vocabulary: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[Documents]:
    """Tokenize a partition's documents and yield shards of roughly ``shard_tokens`` tokens."""
    tokenizer, buffer = ByteBpe(vocabulary), []
    id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(end_id))
    for batch, texts in iter_text_batches(batches, ENCODING_BLOCK_BYTES):
        ids, bounds = tokenizer.encode(texts)
        terminated_ids = np.insert(ids.astype(id_type, copy=False), bounds[1:], end_id)
        buffer.append(
            Documents(batch["doc_id"], terminated_ids, bounds + np.arange(len(bounds)))
        )
        if sum(len(part.ids) for part in buffer) >= shard_tokens:
            shard, buffer = Documents.joined(buffer), []
            yield shard
    if buffer:
        yield Documents.joined(buffer)


def _write_partition(
    uri: str, tokenize: Callable, block_tokens: int, batches: Batches
) -> Batches:
    """Write shards and yield one index row per block, with ``start`` relative to the beginning of the partition."""
    fs, folder = _resolve_file_system(uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex[:12]
    token_offset = 0
    for shard_index, shard in enumerate(tokenize(batches)):
        name = f"tokens-{partition_id:06}-{shard_index:04}-{attempt_id}.rans"
        blocks = [
            shard[doc_slice] for doc_slice in iter_slices(shard.bounds, block_tokens)
        ]
        num_symbols = int(shard.ids.max()) + 1
        table = FrequencyTable.of(
            sum(np.bincount(block.ids, minlength=num_symbols) for block in blocks)
        )
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as file:
            file.write(MAGIC)
            table_size = file.write(
                _append_checksum(zlib.compress(table.frequencies.astype("<u4")))
            )
            block_sizes = [file.write(pack_block(block, table)) for block in blocks]

        token_counts = [len(block.ids) for block in blocks]
        yield pa.record_batch(
            {
                "file": [name] * len(blocks),
                "table_size": [table_size] * len(blocks),
                "offset": len(MAGIC) + table_size + sizes_to_bounds(block_sizes)[:-1],
                "size": block_sizes,
                "n_tokens": token_counts,
                "first_doc_id": pa.concat_arrays(
                    [block.doc_ids[:1] for block in blocks]
                ),
                "part": [partition_id] * len(blocks),
                "start": token_offset + sizes_to_bounds(token_counts)[:-1],
            }
        )
        token_offset += len(shard.ids)


def _read_blocks(uri: str, with_ids: bool, batches: Batches) -> Batches:
    fs, folder = _resolve_file_system(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (name, table_size), file_entries in groupby(
        entries, itemgetter("file", "table_size")
    ):
        with fs.open_input_file(f"{folder}/{name}") as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise CorruptTokenFileError(f"{name} is no token file")
            table = FrequencyTable(
                np.frombuffer(
                    zlib.decompress(_verify_and_strip_checksum(file.read(table_size))),
                    "<u4",
                )
            )
            for entry in file_entries:
                block = unpack_block(
                    file.read_at(entry["size"], entry["offset"]), table
                )
                batch = pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "start": entry["start"] + block.bounds[:-1],
                        "n_tokens": np.diff(block.bounds),
                        "ids_crc32": [
                            zlib.crc32(block.ids[start:end])
                            for start, end in pairwise(block.bounds)
                        ],
                    }
                )
                yield (
                    batch.append_column("ids", to_list_array(block.ids, block.bounds))
                    if with_ids
                    else batch
                )
