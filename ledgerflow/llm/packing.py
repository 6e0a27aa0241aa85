"""Build length-bucketed training batches with minimal padding.

Each sequence is padded to its bucket's length. Dynamic programming over the sequence length histogram finds the bucket
lengths that minimize padding, and each bucket is then split into batches that fit a token budget.
``pack_batches`` plans the batches from token counts alone. ``build_padded_sequences`` fills the same batches with token
ids, one row per sequence, and ``build_padded_batches`` aggregates those into one row per batch.
"""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import get_shuffle_partitions
from ledgerflow.llm.text_blocks import (
    Batches,
    to_list_array,
    releasing_memory,
    iter_text_batches,
)
from ledgerflow.llm.tokenizer import ENCODING_BLOCK_BYTES, ByteBpe, broadcast_vocabulary
from ledgerflow.runtime import materialize

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536

_SEQUENCE_COLUMNS = ("doc_id", "token_start", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, including an end token. Null or empty text has a count of 1."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @releasing_memory
    def count_partition_tokens(batches: Batches) -> Batches:
        tokenizer = ByteBpe(vocabulary)
        for batch, texts in iter_text_batches(batches, ENCODING_BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokenizer.encode(texts)[1]) + 1,
                }
            )

    text_df = docs.select("doc_id", "text")
    return text_df.mapInArrow(
        count_partition_tokens, f"doc_id {text_df.dtypes[0][1]}, n_tokens bigint"
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, ending in ``end_id``. Null or empty text gives ``[end_id]``."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @releasing_memory
    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = ByteBpe(vocabulary)
        for batch, texts in iter_text_batches(batches, ENCODING_BLOCK_BYTES):
            ids, bounds = tokenizer.encode(texts)
            terminated_ids = to_list_array(
                np.insert(ids.astype(np.int32), bounds[1:], end_id),
                bounds + np.arange(len(bounds)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})

    text_df = docs.select("doc_id", "text")
    return text_df.mapInArrow(
        tokenize_partition, f"doc_id {text_df.dtypes[0][1]}, ids array<int>"
    )


def pack_batches(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to batches. Return one row per sequence.

    A sequence covers ``n_tokens`` tokens of its document from ``token_start``. Documents longer than ``max_length`` are
    split rather than truncated. Each sequence is padded to ``bucket_length`` and is row ``slot`` of batch ``batch_id``.
    Batches are numbered from 0 and hold at most ``token_budget`` tokens, including padding. Only a bucket's last batch
    can be partial. Within a bucket, sequences are shuffled by ``seed``, independently of the partitioning.

    Duplicate rows and rows with a null ``doc_id`` are packed normally. Rows with a null or zero count are dropped,
    empty input gives empty output, and other columns are ignored.
    """
    _validate_packing_params(max_length, buckets, token_budget)
    documents = materialize(
        lengths.select("doc_id", "n_tokens").filter("n_tokens > 0"), "token-counts"
    )
    return _assign_batches(
        _split_into_sequences(documents, max_length).select(*_SEQUENCE_COLUMNS),
        max_length,
        buckets,
        token_budget,
        seed,
    )


def build_padded_sequences(
    tokens: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Return the ``pack_batches`` rows for documents given as ``doc_id`` and token ``ids``, with ``input_ids`` added.

    ``input_ids`` holds the sequence's token ids, right-padded with ``pad_id`` to the bucket length.

    Duplicate rows and rows with a null ``doc_id`` are packed normally. Rows with null or empty ``ids`` are dropped,
    empty input gives empty output, and other columns are ignored.
    """
    _validate_packing_params(max_length, buckets, token_budget)
    with_counts = tokens.select("doc_id", "ids", F.array_size("ids").alias("n_tokens"))
    documents = materialize(with_counts.filter("n_tokens > 0"), "token-ids")
    sliced_ids = F.slice(
        "ids", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    ).alias("ids")
    sequences = _split_into_sequences(documents, max_length).select(
        *_SEQUENCE_COLUMNS, sliced_ids
    )
    assigned = _assign_batches(sequences, max_length, buckets, token_budget, seed)
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("bucket_length") - F.col("n_tokens")).cast("int")
    )
    return assigned.withColumn("input_ids", F.concat("ids", padding)).drop("ids")


def build_padded_batches(
    tokens: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and token ``ids``, into the batches planned by ``pack_batches``.

    The result has one row per batch, with ``batch_id``, ``bucket_length`` and slot-ordered arrays of ``doc_id``,
    ``token_start``, ``n_tokens`` and ``input_ids`` (token ids right-padded with ``pad_id`` to the bucket length).
    The token budget bounds the row size.

    Duplicate rows and rows with a null ``doc_id`` are packed normally. Rows with null or empty ``ids`` are dropped,
    empty input gives empty output, and other columns are ignored.
    """
    sequences = build_padded_sequences(
        tokens, max_length, buckets, token_budget, seed, pad_id
    )
    columns = (*_SEQUENCE_COLUMNS, "input_ids")
    sorted_rows = F.sort_array(F.collect_list(F.struct("slot", *columns))).alias("rows")
    batches = sequences.groupBy("batch_id", "bucket_length").agg(sorted_rows)
    return batches.select(
        "batch_id", "bucket_length", *(F.col(f"rows.{name}") for name in columns)
    )


def find_optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending bucket lengths that minimize padding for a sequence length histogram.

    If the last bucket covers the lengths at indices (i, j], the total padded size is
    ``costs[i] - cumulative_counts[i] * lengths[j] + cumulative_counts[j] * lengths[j]``. Each i therefore defines a
    line in ``lengths[j]``, and their lower envelope solves each DP step in linear time (the convex hull trick).
    """
    lengths = [0, *sorted(histogram)]
    cumulative_counts = list(
        accumulate((histogram[length] for length in lengths[1:]), initial=0)
    )
    costs = [
        count * length for count, length in zip(cumulative_counts, lengths, strict=True)
    ]
    backpointers_by_step = []
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, backpointers = _add_bucket(costs, cumulative_counts, lengths)
        backpointers_by_step.append(backpointers)

    bucket_ends = accumulate(
        reversed(backpointers_by_step),
        lambda end, backpointers: backpointers[end],
        initial=len(histogram),
    )
    return sorted({lengths[end] for end in bucket_ends} - {0})


def _validate_packing_params(max_length: int, buckets: int, token_budget: int) -> None:
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a budget that holds a sequence of the greatest length"
        )


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    """Explode each document into one row per sequence, with the sequence's ``token_start`` and ``n_tokens``."""
    starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("n_tokens") - 1, F.lit(max_length))
    )
    sequence_length = F.least(
        F.col("n_tokens") - F.col("token_start"), F.lit(max_length)
    )
    return documents.withColumn("token_start", starts).withColumn(
        "n_tokens", sequence_length
    )


def _assign_batches(
    sequences: DataFrame, max_length: int, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Add ``bucket_length``, ``batch_id`` and ``slot`` to each sequence. Extra columns only act as tie-breakers."""
    # The collected histogram has at most max_length rows.
    bucket_lengths = find_optimal_buckets(
        dict(sequences.groupBy("n_tokens").count().collect()), buckets
    ) or [max_length]
    bucket_length = F.filter(
        F.lit(bucket_lengths), lambda length: length >= F.col("n_tokens")
    )[0]
    # Range-partition each bucket into cells by a seeded hash, so the cells can be ranked in parallel.
    sort_hash = F.xxhash64(*_SEQUENCE_COLUMNS, F.lit(seed))
    cell = F.shiftright(
        sort_hash, 64 - get_shuffle_partitions(sequences.sparkSession).bit_length()
    )
    bucketed = sequences.withColumns(
        {"bucket_length": bucket_length, "draw": sort_hash, "cell": cell}
    )

    batch_size = F.expr(f"{token_budget} DIV bucket_length")
    cell_counts = bucketed.groupBy("bucket_length", "cell").count()
    running_count = F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("cell")
    )
    cell_counts = cell_counts.withColumn("earlier", running_count - F.col("count"))
    batch_counts = cell_counts.groupBy("bucket_length").agg(
        F.ceil(F.sum("count") / batch_size).alias("batches")
    )
    first_batch = F.sum("batches").over(Window.orderBy("bucket_length")) - F.col(
        "batches"
    )
    offsets = cell_counts.join(
        batch_counts.withColumn("first_batch", first_batch), "bucket_length"
    )

    cell_window = Window.partitionBy("bucket_length", "cell").orderBy(
        "draw", *sequences.columns
    )
    numbered = bucketed.withColumn("number", F.row_number().over(cell_window)).join(
        offsets, ["bucket_length", "cell"]
    )
    ranked = numbered.withColumns(
        {"rank": F.col("earlier") + F.col("number") - 1, "capacity": batch_size}
    )
    return ranked.selectExpr(
        *sequences.columns,
        "bucket_length",
        "first_batch + rank DIV capacity AS batch_id",
        "rank % capacity AS slot",
    )


def _add_bucket(
    costs: list[int], cumulative_counts: list[int], lengths: list[int]
) -> tuple[list[int], list[int]]:
    """Run one DP step. Return the minimum padded size up to each length, and the previous bucket's end index."""

    def compute_cost(i: int, j: int) -> int:
        return costs[i] + (cumulative_counts[j] - cumulative_counts[i]) * lengths[j]

    def is_dominated(left: int, middle: int, right: int) -> bool:
        cost_delta = costs[middle] - costs[left]
        count_delta = cumulative_counts[middle] - cumulative_counts[left]
        return (costs[right] - costs[middle]) * count_delta <= cost_delta * (
            cumulative_counts[right] - cumulative_counts[middle]
        )

    envelope = deque()
    new_costs = [0]
    backpointers = [0]
    for j in range(1, len(lengths)):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], j - 1):
            envelope.pop()
        envelope.append(j - 1)
        while len(envelope) > 1 and compute_cost(envelope[1], j) <= compute_cost(
            envelope[0], j
        ):
            envelope.popleft()
        new_costs.append(compute_cost(envelope[0], j))
        backpointers.append(envelope[0])
    return new_costs, backpointers
