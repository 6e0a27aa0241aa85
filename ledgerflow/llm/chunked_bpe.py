"""BPE encoding that reuses tokens across documents via content-defined chunking.

A rolling hash picks chunk boundaries from local content only, so a passage shared by several documents produces the
same chunks in each. Shared chunks are shuffled by digest, encoded once, and regrouped by document. A chunk boundary can
fall inside a token, so the text around each boundary is then re-encoded in a window that grows until it agrees with
the existing tokens. The result is identical to encoding the whole text. Documents with no shared chunks are encoded
without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import StoredRows
from ledgerflow.llm.text_blocks import (
    Batches,
    TextBlock,
    sizes_to_bounds,
    to_list_array,
    map_text_blocks,
    iter_slices,
    iter_text_batches,
)
from ledgerflow.llm.tokenizer import ByteBpe, broadcast_vocabulary, find_word_boundaries
from ledgerflow.runtime import materialize

CHUNK_BYTES = 512
# Maximum size of the shared-chunk Bloom filter (32 MB). A false positive only causes an unnecessary shuffle.
MAX_FILTER_BITS = 1 << 28

_WINDOW = 16
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_NO_TOKEN = -1


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``shared_bytes``.

    ``chunk_bytes`` is the approximate mean chunk size. ``with_decoded`` adds a ``decoded`` column for round-trip
    validation. Null or empty text yields no tokens. Duplicate rows and rows with a null id are preserved, empty input
    returns no rows, and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    located_df = StoredRows.of(docs).located("doc_id", "text")
    keyed_df = located_df.select(
        F.struct("doc_id", "locator.row", F.xxhash64("locator.file")).alias("owner"),
        "text",
    )
    owner_type = keyed_df.schema["owner"].dataType.simpleString()
    chunk_fn = partial(
        _chunk_and_flag_shared,
        _build_shared_chunk_filter(keyed_df, chunk_bytes),
        chunk_bytes,
    )
    output_fn = partial(_build_output_batch, with_decoded)
    segment_schema = f"owner {owner_type}, start bigint, size bigint, encoded boolean, content binary"
    output_schema = (
        f"owner {owner_type}, ids array<int>, shared_bytes bigint"
        + ", decoded string" * with_decoded
    )

    chunks_df = keyed_df.mapInArrow(
        partial(_pieces, chunk_fn, True), segment_schema
    ).withColumn("digest", F.xxhash64("content"))
    # Unlike repartition, rebalance handles skew by splitting a very common chunk's rows across several tasks.
    clustered_df = (
        chunks_df.hint("rebalance", "digest")
        .sortWithinPartitions("digest")
        .drop("digest")
    )
    encoded_df = clustered_df.mapInArrow(
        partial(_encode_distinct_chunks, vocabulary), segment_schema
    )
    segments_df = encoded_df.union(
        keyed_df.mapInArrow(partial(_pieces, chunk_fn, False), segment_schema)
    )
    by_document = segments_df.repartition("owner").groupBy("owner")
    grouped_df = by_document.agg(
        F.sort_array(F.collect_list(F.struct(*segments_df.columns[1:]))).alias("pieces")
    )

    assembled_df = grouped_df.mapInArrow(
        partial(_assemble_documents, vocabulary, output_fn), output_schema
    )
    unshared_df = keyed_df.mapInArrow(
        partial(_encode_unshared, vocabulary, chunk_fn, output_fn), output_schema
    )
    return assembled_df.union(unshared_df).select(
        "owner.doc_id", *unshared_df.columns[1:]
    )


def decode_tokens(ids: Column | str, vocabulary: Broadcast) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array is treated as empty."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteBpe(vocabulary)
        for id_lists in batches:
            yield tokenizer.decode(
                id_lists.flatten().to_numpy(),
                sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy()),
            )

    return F.arrow_udf(decode_batches, "string")(ids)


def chunk_texts(texts: TextBlock, chunk_bytes: int) -> tuple[TextBlock, np.ndarray]:
    """Split texts at character boundaries using a gear hash. Return the chunks and each text's chunk index bounds."""
    rolling_hashes = _GEAR.take(texts.data)
    for span in (1, 2, 4, 8):
        rolling_hashes[span:] += rolling_hashes[:-span] << span
    candidates = np.flatnonzero(rolling_hashes < (1 << _WINDOW) // chunk_bytes)
    has_full_window = candidates - texts.bounds[texts.owners(candidates)] >= _WINDOW
    candidates = candidates[has_full_window & (texts.data[candidates] & 0xC0 != 0x80)]
    candidates = np.union1d(candidates, texts.bounds)
    chunk_bounds = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= chunk_bytes // 8], texts.bounds
    )
    return TextBlock(texts.data, chunk_bounds), np.searchsorted(
        chunk_bounds, texts.bounds
    )


def repair_chunk_boundaries(
    tokenizer: ByteBpe,
    texts: TextBlock,
    tokens_by_offset: np.ndarray,
    boundaries: np.ndarray,
) -> None:
    """Re-encode around the boundaries of separately encoded segments, updating ``tokens_by_offset`` in place.

    ``tokens_by_offset`` holds the token id starting at each byte. Each window is aligned to word boundaries and doubles
    until, on each side, the outermost word's tokens are unchanged or the window has reached the end of the text.
    """
    word_bounds = find_word_boundaries(texts)
    text_word_bounds = np.searchsorted(word_bounds, texts.bounds)
    radius = 1
    while len(boundaries):
        doc_indices = texts.owners(boundaries)
        first = np.maximum(
            np.searchsorted(word_bounds, boundaries, "right") - 1 - radius,
            text_word_bounds[doc_indices],
        )
        last = np.minimum(
            np.searchsorted(word_bounds, boundaries) + radius,
            text_word_bounds[doc_indices + 1],
        )
        is_new_window = np.concatenate([[True], first[1:] >= last[:-1]])
        first = first[is_new_window]
        last = last[np.roll(is_new_window, -1)]
        doc_indices = doc_indices[is_new_window]

        windows = texts.spans(word_bounds[first], word_bounds[last])
        new_tokens = _index_tokens_by_offset(tokenizer, tokenizer.encode(windows)[0])
        shift = word_bounds[first] - windows.bounds[:-1]
        offsets = np.arange(len(new_tokens)) + np.repeat(shift, np.diff(windows.bounds))
        cum_changes = sizes_to_bounds(new_tokens != tokens_by_offset[offsets])
        tokens_by_offset[offsets] = new_tokens

        left_stable = (
            cum_changes[word_bounds[first + 1] - shift]
            == cum_changes[windows.bounds[:-1]]
        ) | (first == text_word_bounds[doc_indices])
        right_stable = (
            cum_changes[word_bounds[last - 1] - shift]
            == cum_changes[windows.bounds[1:]]
        ) | (last == text_word_bounds[doc_indices + 1])
        boundaries = boundaries[
            ~(left_stable & right_stable)[np.cumsum(is_new_window) - 1]
        ]
        radius *= 2


def _hash_chunks(chunks: TextBlock) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks.values()), np.uint64).view(
        np.int64
    )


def _build_shared_chunk_filter(df: DataFrame, chunk_bytes: int) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of the chunk digests that occur in more than one document."""

    def compute_chunk_digests(texts: TextBlock) -> pa.Array:
        chunks, bounds = chunk_texts(texts, chunk_bytes)
        return to_list_array(_hash_chunks(chunks), bounds)

    digests_df = df.select(
        F.explode(
            F.array_distinct(map_text_blocks(compute_chunk_digests, "array<bigint>"))
        ).alias("digest")
    )
    shared_df = materialize(
        digests_df.groupBy("digest").count().filter("count > 1").select("digest"),
        "shared-chunks",
    )
    bitset = np.zeros(min(shared_df.count() * 4 + 1, MAX_FILTER_BITS // 64), np.int64)
    word_index = F.pmod(F.shiftright("digest", 6), F.lit(len(bitset))).alias("word")
    nonzero_words = (
        shared_df.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(digest & 63))) AS bits"))
        .toArrow()
    )
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset)


def _chunk_and_flag_shared(
    bit_filter: Broadcast, chunk_bytes: int, texts: TextBlock
) -> tuple[TextBlock, np.ndarray, np.ndarray]:
    """Return the chunks, a mask of shared chunks, and a mask of texts that contain a shared chunk."""
    chunks, bounds = chunk_texts(texts, chunk_bytes)
    digests = _hash_chunks(chunks)
    bitset = bit_filter.value
    is_shared = (bitset[(digests >> 6) % len(bitset)] >> (digests & 63) & 1).astype(
        bool
    )
    return chunks, is_shared, np.diff(sizes_to_bounds(is_shared)[bounds]) > 0


def _pieces(cut: Callable, want_shared: bool, batches: Batches) -> Batches:
    """For documents with shared chunks, yield those chunks if ``want_shared``, otherwise the segments around them."""
    for batch, texts in iter_text_batches(batches):
        chunks, is_shared, has_shared_chunk = cut(texts)
        starts = chunks.bounds[:-1]
        is_segment_start = (
            is_shared | np.roll(is_shared, 1) | np.isin(starts, texts.bounds)
        )
        segments = TextBlock(
            texts.data, np.append(starts[is_segment_start], len(texts.data))
        )
        doc_indices = texts.owners(starts[is_segment_start])
        selected = np.flatnonzero(
            (is_shared[is_segment_start] == want_shared) & has_shared_chunk[doc_indices]
        )
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(doc_indices[selected]),
                "start": segments.bounds[selected]
                - texts.bounds[doc_indices[selected]],
                "size": np.diff(segments.bounds)[selected],
                "encoded": np.full(len(selected), want_shared),
                "content": segments.arrow().take(selected).cast(pa.binary()),
            }
        )


def _encode_distinct_chunks(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Replace each chunk with its packed token ids. Identical chunks are adjacent and are deduplicated by content."""
    tokenizer = ByteBpe(vocabulary)
    for batch in batches:
        dict_encoded = batch["content"].dictionary_encode()
        chunks = TextBlock.of(dict_encoded.dictionary)
        packed = []
        for chunk_slice in iter_slices(chunks.bounds):
            ids, bounds = tokenizer.encode(chunks[chunk_slice])
            packed.append(
                TextBlock(ids.view(np.uint8), bounds * ids.itemsize)
                .arrow()
                .cast(pa.binary())
            )
        yield batch.drop_columns("content").append_column(
            "content", pa.concat_arrays(packed).take(dict_encoded.indices)
        )


def _assemble_documents(
    vocabulary: Broadcast, finish: Callable, batches: Batches
) -> Batches:
    """Encode each document's unshared segments, concatenate all its segments in order, and repair the boundaries."""
    tokenizer = ByteBpe(vocabulary)
    for batch in batches:
        segment_offsets = sizes_to_bounds(batch["pieces"].value_lengths().to_numpy())
        byte_offsets = sizes_to_bounds(
            batch["pieces"].flatten().field("size").to_numpy()
        )
        for doc_slice in iter_slices(byte_offsets[segment_offsets]):
            segments = batch["pieces"][doc_slice].flatten()
            bounds = (
                segment_offsets[doc_slice.start : doc_slice.stop + 1]
                - segment_offsets[doc_slice.start]
            )
            contents = TextBlock.of(segments.field("content"))
            is_encoded = segments.field("encoded").to_numpy(zero_copy_only=False)

            ids, id_bounds = tokenizer.encode(
                contents.take(np.flatnonzero(~is_encoded))
            )
            combined = pa.concat_arrays(
                [
                    contents.arrow(),
                    TextBlock(ids.view(np.uint8), id_bounds * ids.itemsize).arrow(),
                ]
            )
            order = np.where(
                is_encoded,
                np.arange(len(is_encoded)),
                len(is_encoded) + np.cumsum(~is_encoded) - 1,
            )
            packed = TextBlock.of(combined.take(order))
            ids = packed.data.view(tokenizer.id_type)

            decoded = tokenizer.spell(ids, packed.bounds // ids.itemsize)
            texts = TextBlock(decoded.data, decoded.bounds[bounds])
            tokens_by_offset = _index_tokens_by_offset(tokenizer, ids)
            repair_chunk_boundaries(
                tokenizer,
                texts,
                tokens_by_offset,
                np.setdiff1d(decoded.bounds, texts.bounds),
            )
            starts = np.flatnonzero(tokens_by_offset != _NO_TOKEN)
            shared_bytes = np.diff(
                sizes_to_bounds(np.diff(decoded.bounds) * is_encoded)[bounds]
            )
            token_bounds = np.searchsorted(starts, texts.bounds)
            yield finish(
                tokenizer,
                batch["owner"][doc_slice],
                tokens_by_offset[starts],
                token_bounds,
                shared_bytes,
            )


def _encode_unshared(
    vocabulary: Broadcast, cut: Callable, finish: Callable, batches: Batches
) -> Batches:
    tokenizer = ByteBpe(vocabulary)
    for batch, texts in iter_text_batches(batches):
        unshared_indices = np.flatnonzero(~cut(texts)[2])
        ids, bounds = tokenizer.encode(texts.take(unshared_indices))
        yield finish(
            tokenizer,
            batch["owner"].take(unshared_indices),
            ids,
            bounds,
            np.zeros(len(unshared_indices), np.int64),
        )


def _build_output_batch(
    with_decoded: bool,
    tokenizer: ByteBpe,
    owners: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    shared: np.ndarray,
) -> pa.RecordBatch:
    batch = pa.record_batch(
        {
            "owner": owners,
            "ids": to_list_array(ids.astype(np.int32), bounds),
            "shared_bytes": shared,
        }
    )
    return (
        batch.append_column("decoded", tokenizer.decode(ids, bounds))
        if with_decoded
        else batch
    )


def _index_tokens_by_offset(tokenizer: ByteBpe, ids: np.ndarray) -> np.ndarray:
    """Return the token id starting at each byte offset of the decoded text, or ``_NO_TOKEN`` where none starts."""
    starts = sizes_to_bounds(tokenizer.widths[ids])
    tokens_by_offset = np.full(starts[-1], _NO_TOKEN, np.int32)
    tokens_by_offset[starts[:-1]] = ids
    return tokens_by_offset
