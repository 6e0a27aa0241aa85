"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with Spark.

Tokens are words split on ASCII whitespace, with case and punctuation preserved. Words and n-grams are keyed by 64-bit
hashes, and nothing is pruned. The model grows with the corpus, so it is never broadcast or collected: it is sharded by
hash range, and each block of texts looks up its distinct n-grams in the shards. A frequent word therefore costs one
record per block and cannot skew a task.

N-grams take several times the space of their source text. A large corpus is therefore counted a few shards at a time
and scored a few blocks at a time, and each pass cleans up its shuffle files before the next one starts.

Passages (n-grams with their left context) are deduplicated before counting. Otherwise the model would memorize
duplicated texts, and a good text would look like spam just because it has duplicates.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import MAX_BROADCAST_ROWS
from ledgerflow.llm.packed_records import (
    PACKED_SCHEMA,
    sort_with_indices,
    in_shards,
    located,
    count_by_key,
    pack_records,
    find_frequent_candidates,
    replace_packed_values,
    find_run_starts,
    get_shard_ids,
    sum_by_key,
    unpack_records,
    unpack_values,
)
from ledgerflow.llm.text_blocks import (
    Batches,
    TextBlock,
    freeze_imports,
    batch_arrays,
    iter_text_blocks,
    iter_slices,
    iter_text_batches,
)
from ledgerflow.llm.word_hashes import (
    HASH_MULTIPLIER,
    HASH_CHUNK_BYTES,
    Words,
    mix_bits,
)
from ledgerflow.runtime import (
    run_concurrently,
    shuffle_cleanup,
    materialize,
    new_scratch_path,
    small_batches,
    create_local_df,
    union_all,
)
from ledgerflow.sources.folders import Folder, ScratchTable

ORDER = 2
# An n-gram is counted once per distinct left context of this many words.
LEFT_CONTEXT_WORDS = 3
# Approximate maximum number of n-grams of one order per shard. A task holds one shard at a time.
SHARD_ENTRIES = 8_000_000

# Sentinel word hashes that mark the start and end of a text.
BEGIN, END = 1, 2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MAX_ORDER = 7
_MAX_BUCKETS = 100_000
_BLOCK_BYTES = 4 << 20
# Each task deduplicates passages in buffers of this size before the shuffle.
_PASSAGE_BYTES = 16 << 20
# Every pass scans all texts, so passes are capped. A small corpus uses fewer, of about this many shards or blocks each.
_COUNTING_PASSES, _PASS_SHARDS = 6, 4
_SCORING_PASSES, _PASS_BLOCKS = 5, 24
# Free disk space shrinks as the model is written, so each pass takes this fraction of the previous pass's shard count.
_PASS_DECAY = 7 / 8

# Record kinds. Each record describes an n-gram of ``length`` words. The fields after its key are:
_PASSAGE = "passage"  # all words but the last, and a hash of the left context
_COUNTED = "counted"  # all words but the last, and a partial count
_NGRAM = "gram"  # the final count
_CONTEXT = "context"  # the total count of its continuations, and how many have a count of 1, 2 and 3+
_LOOKUP_REQUEST = "question"  # none
# Count-of-counts records, keyed by count. The highest bin also includes all larger counts.
_TALLY, _GREATEST_TALLIED = "tally", 5

# Left-context hashes are only compared within one n-gram, so they can be truncated.
_LEFT_CONTEXT_BITS = 48


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted model. ``table`` holds the counts by shard, and ``vocabulary`` is the vocabulary size including END.

    ``discounts`` has three values per order, starting with unigrams.
    """

    table: DataFrame
    order: int
    shards: int
    vocabulary: int
    discounts: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        shard_entries: int = SHARD_ENTRIES,
        path: str | None = None,
    ) -> "KneserNeyModel":
        """Count all word n-grams in the ``text`` column and write the model to a new ``path`` or to scratch space.

        ``docs`` is read more than once, so it must be deterministic.
        """
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
        spark = docs.sparkSession
        folder = Folder(
            spark, path or new_scratch_path(spark, "language-model")
        ).absolute()
        if folder.exists():
            raise FileExistsError(folder.path)
        with small_batches(spark):
            # A word takes at least two bytes, including its separator.
            shards = _parts(docs, 2 * shard_entries)
            frequent = _find_frequent_ngrams(docs, order, shards, shard_entries)
            with _register_counts_table(folder, shards) as table, shuffle_cleanup(
                spark
            ):
                count_of_counts = _write_ngram_counts(
                    table, docs.select("text"), order, shards, frequent
                )

        metadata = (
            order,
            shards,
            sum(count_of_counts[0].values()),
            [_estimate_discounts(counts) for counts in count_of_counts],
        )
        schema = (
            "order int, shards int, vocabulary bigint, discounts array<array<double>>"
        )
        create_local_df(spark, [metadata], schema).write.parquet(
            (folder / "facts").path
        )
        return cls.load(spark, folder.path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        folder = Folder(spark, path).absolute()
        metadata = spark.read.parquet((folder / "facts").path).first()
        with _register_counts_table(folder, metadata.shards) as table:
            return cls(spark.table(table), *metadata)

    def perplexities(self, docs: DataFrame, key: str) -> DataFrame:
        """Return ``symbols`` (the token count, including END) and ``perplexity`` for each value of the unique ``key``.

        All out-of-vocabulary words share one extra vocabulary entry, so a model fit on no documents gives perplexity 1.
        ``docs`` is read more than once, so it must be deterministic.
        """
        with small_batches(docs.sparkSession), shuffle_cleanup(docs.sparkSession):
            num_blocks = _parts(docs, _BLOCK_BYTES)
            num_passes = min(_SCORING_PASSES, ceil(num_blocks / _PASS_BLOCKS))
            texts = docs.select(
                F.col(key).alias("key"),
                "text",
                F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block"),
            )
            pass_dfs = (
                texts.filter(F.col("block") % num_passes == pass_index)
                for pass_index in range(num_passes)
            )
            scores = [
                materialize(self._scored(pass_df), "perplexities")
                for pass_df in pass_dfs
            ]
        return union_all(scores).withColumnRenamed("key", key)

    def _scored(self, texts: DataFrame) -> DataFrame:
        order = self.order
        shards = self.shards
        vocab_size = self.vocabulary
        discounts = self.discounts
        blocks = texts.groupBy("block")
        lookup_schema = f"{PACKED_SCHEMA}, block bigint"
        requests = blocks.applyInArrow(
            lambda rows: _build_lookup_requests(order, shards, rows), lookup_schema
        )
        cogrouped = requests.groupBy("shard").cogroup(self.table.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            lambda rows, model_rows: _resolve_lookup_requests(order, rows, model_rows),
            lookup_schema,
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            lambda rows, block_responses: _compute_perplexities(
                vocab_size, discounts, rows, block_responses
            ),
            texts.select(
                "key",
                F.lit(0).cast("bigint").alias("symbols"),
                F.lit(0.0).alias("perplexity"),
            ).schema,
        )


@dataclass(frozen=True)
class _Symbols:
    """Token ``hashes`` (words and END), per-text offsets (``bounds``) and each token's predecessor index (``before``).

    A single BEGIN is stored last. It is the predecessor of each text's first token, and of itself.
    """

    hashes: np.ndarray
    before: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock) -> "_Symbols":
        chunks = (
            _hash_words(texts[chunk_slice])
            for chunk_slice in iter_slices(texts.bounds, HASH_CHUNK_BYTES)
        )
        hashes, token_counts = zip(*chunks, strict=True)
        bounds = np.cumsum(np.concatenate([[0], *token_counts]))
        prev_indices = np.arange(-1, bounds[-1])
        prev_indices[bounds] = bounds[-1]
        return cls(np.concatenate([*hashes, [np.uint64(BEGIN)]]), prev_indices, bounds)

    def keys(self, length: int) -> np.ndarray:
        """Return the key of the n-gram of ``length`` tokens ending at each position."""
        keys = mix_bits(self.hashes) if length else np.zeros_like(self.hashes)
        for _ in range(1, length):
            keys = keys.take(self.before)
            keys += self.hashes
            mix_bits(keys, out=keys)
        return keys


def _hash_words(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with END appended to each text, and the token count per text."""
    words = Words.of(texts)
    return np.insert(words.hashes(), words.bounds[1:], END), np.diff(words.bounds) + 1


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash each n-gram. ``words`` has one row per word position and one column per n-gram."""
    keys = np.zeros(words.shape[1], np.uint64)
    for word_hashes in words:
        keys += word_hashes
        mix_bits(keys, out=keys)
    return keys


def _recover_last_words(keys: np.ndarray, context_keys: np.ndarray) -> np.ndarray:
    """Invert the last step of ``_hash_ngrams`` to recover each n-gram's last word, which avoids shuffling it."""
    return (keys ^ keys >> 32) * pow(HASH_MULTIPLIER, -1, 1 << 64) - context_keys


def _parts(docs: DataFrame, size: int) -> int:
    """Return the number of partitions of about ``size`` bytes needed to hold the texts."""
    [total_bytes] = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 2)
    ).first()
    return ceil((total_bytes or 1) / size)


@contextmanager
def _register_counts_table(model: Folder, shards: int) -> Iterator[str]:
    """Temporarily register a model's counts as a table. It is bucketed by shard, so scoring never shuffles it."""
    name = f"language_model_{uuid4().hex}"
    layout = f"USING parquet OPTIONS (compression 'zstd') CLUSTERED BY (shard) INTO {min(shards, _MAX_BUCKETS)} BUCKETS"
    model.spark.sql(
        f"CREATE TABLE {name} ({PACKED_SCHEMA}) {layout} LOCATION :path",
        {"path": (model / "counts").path},
    )
    try:
        yield name
    finally:
        model.spark.sql(f"DROP TABLE {name}")


def _find_frequent_ngrams(
    docs: DataFrame, order: int, shards: int, shard_entries: int
) -> pa.Array:
    """Find the hot n-gram keys that would skew their shard. They only affect partitioning, never the counts."""
    if shards == 1:
        return pa.array([], pa.uint64())
    threshold = shard_entries / 64

    def count_candidates(batches: Batches) -> Batches:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            keys = _Symbols.of(texts).keys(order)
            block_threshold = max(
                1, threshold * len(texts.data) / (2 * shard_entries * shards)
            )
            keys, counts = count_by_key(
                [keys.take(find_frequent_candidates(keys, block_threshold))]
            ).view(np.int64)
            is_frequent = counts > block_threshold
            yield pa.record_batch(
                {"key": keys[is_frequent], "count": counts[is_frequent]}
            )

    candidates = docs.select("text").mapInArrow(
        count_candidates, "key bigint, count bigint"
    )
    totals = (
        candidates.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > threshold)
    )
    keys = [
        row.key
        for row in totals.orderBy(F.desc("count")).limit(MAX_BROADCAST_ROWS).collect()
    ]
    return pa.array(keys, pa.int64()).view(pa.uint64())


def _write_ngram_counts(
    table: str, texts: DataFrame, order: int, shards: int, frequent: pa.Array
) -> list[dict[int, int]]:
    """Write the model's counts to ``table`` and return the count-of-counts for each order, starting with unigrams."""
    spark, kind = texts.sparkSession, F.col("kind")
    totals = ScratchTable(create_local_df(spark, [], PACKED_SCHEMA), "n-gram-sums")

    def write_records(records: DataFrame) -> None:
        """Append final n-gram counts to the table and merge all other records into the running totals."""
        nonlocal totals
        with totals as previous_totals, ScratchTable(records, "n-grams") as new_records:
            partial_groups = previous_totals.union(
                new_records.filter(kind != _NGRAM)
            ).groupBy("kind", "length", "shard")
            merged_totals = partial_groups.applyInArrow(
                lambda rows: _sum_and_repack(shards, rows), PACKED_SCHEMA
            )
            insert_ngrams = partial(
                new_records.filter(kind == _NGRAM).write.insertInto, table
            )
            totals, _ = run_concurrently(
                spark,
                partial(ScratchTable, merged_totals, "n-gram-sums"),
                insert_ngrams,
            )

    for shard_range in _plan_counting_passes(shards):
        passages = texts.mapInArrow(
            partial(_emit_passages, order, shards, shard_range, frequent), PACKED_SCHEMA
        )
        write_records(
            passages.groupBy("shard").applyInArrow(
                lambda rows: _count_shard(order, shards, frequent, rows), PACKED_SCHEMA
            )
        )
    for n in range(order if len(frequent) else order - 1, 0, -1):
        partial_counts = totals.rows.filter((kind == _COUNTED) & (F.col("length") == n))
        write_records(
            partial_counts.groupBy("shard").applyInArrow(
                lambda rows: _finalize_counts(shards, _sum_packed_records(rows)),
                PACKED_SCHEMA,
            )
        )

    with totals as final_totals:
        final_totals.filter(kind == _CONTEXT).write.insertInto(table)
        count_of_counts = final_totals.filter(kind == _TALLY).toArrow()
    return [
        dict(unpack_records(_filter_rows(count_of_counts, _TALLY, n), 2).T.tolist())
        for n in range(1, order + 1)
    ]


def _plan_counting_passes(shards: int) -> list[range]:
    """Return the range of shards to count in each pass."""
    cumulative_weights = np.cumsum(
        _PASS_DECAY ** np.arange(min(_COUNTING_PASSES, ceil(shards / _PASS_SHARDS)))
    )
    return [
        range(*bounds)
        for bounds in pairwise(
            [0, *map(round, shards * cumulative_weights / cumulative_weights[-1])]
        )
    ]


def _pack_by_shard(
    kind: str, length: int, shards: int, records: np.ndarray
) -> pa.Table:
    return pack_records(kind, length, get_shard_ids(records[0], shards), records)


def _filter_rows(rows: pa.Table, kind: str, length: int) -> pa.Table:
    return rows.filter(
        pc.and_(pc.equal(rows["kind"], kind), pc.equal(rows["length"], length))
    )


def _is_in(keys: np.ndarray, known: pa.Array) -> np.ndarray:
    return pc.is_in(keys, known).to_numpy(zero_copy_only=False)


def _extract_passages(
    order: int, shards: int, homes: range, texts: TextBlock
) -> np.ndarray:
    """Return a passage record for each n-gram occurrence in the shard range ``homes``."""
    words = Words.of(texts)
    lookback = LEFT_CONTEXT_WORDS + order - 1
    # Left-pad each text with ``lookback`` BEGIN tokens so that all passages are sliding windows over one array.
    sentinels = np.tile([END, *[BEGIN] * lookback], len(words.bounds))
    symbols = np.insert(
        words.hashes(), np.repeat(words.bounds, lookback + 1), sentinels
    )
    windows = sliding_window_view(symbols, lookback + 1).T
    keys = _hash_ngrams(windows[LEFT_CONTEXT_WORDS:])
    indices = np.flatnonzero(in_shards(keys, homes, shards) & (windows[-1] != BEGIN))
    history = np.stack([word_hashes.take(indices) for word_hashes in windows[:-1]])
    return np.stack(
        [
            keys.take(indices),
            *history[LEFT_CONTEXT_WORDS:],
            _hash_ngrams(history[:LEFT_CONTEXT_WORDS]) >> 64 - _LEFT_CONTEXT_BITS,
        ]
    )


def _emit_passages(
    order: int, shards: int, homes: range, frequent: pa.Array, batches: Batches
) -> Batches:
    """Yield packed passages for the shard range ``homes``, salting frequent n-grams across it by left-context hash."""
    freeze_imports()
    chunks = (
        _extract_passages(order, shards, homes, texts)
        for _, texts in iter_text_batches(batches, HASH_CHUNK_BYTES)
    )
    for block in batch_arrays(chunks, _PASSAGE_BYTES):
        passages = np.concatenate(block, axis=1)
        # The key's high 32 bits sort by shard. Mixing the left context into the low 32 makes duplicates adjacent.
        passages = passages.take(
            sort_with_indices(passages[0] ^ passages[-1] >> _LEFT_CONTEXT_BITS - 32)[1],
            axis=1,
        )
        keys, left_contexts = passages[0], passages[-1]
        is_first = np.ones(len(keys), bool)
        is_first[1:] = (keys[1:] != keys[:-1]) | (
            left_contexts[1:] != left_contexts[:-1]
        )

        is_frequent = _is_in(keys, frequent)
        yield from _pack_by_shard(
            _PASSAGE, order, shards, passages.compress(is_first & ~is_frequent, axis=1)
        ).to_batches()
        frequent_passages = passages.compress(is_first & is_frequent, axis=1)
        salted_shards = homes.start + frequent_passages[-1] % len(homes)
        yield from pack_records(
            _PASSAGE,
            order,
            np.sort(salted_shards),
            frequent_passages.take(np.argsort(salted_shards), axis=1),
        ).to_batches()


def _count_distinct_left_contexts(passages: np.ndarray) -> np.ndarray:
    """Return one record per n-gram, sorted by key, with its number of distinct left contexts."""
    keys, sort_indices = sort_with_indices(passages[0])
    run_starts = find_run_starts(keys)
    # The bits above the left-context hash hold a limited number of run ids, so sort that many n-grams at a time.
    pairs = _assign_run_ids(run_starts, len(keys)).view(
        np.uint64
    ) << _LEFT_CONTEXT_BITS | passages[-1].take(sort_indices)
    for start, end in pairwise(
        [*run_starts[:: 1 << 64 - _LEFT_CONTEXT_BITS], len(keys)]
    ):
        pairs[start:end].sort()
    cumulative_distinct = np.cumsum(np.append(True, pairs[1:] != pairs[:-1]))
    counts = np.diff(
        cumulative_distinct[run_starts], append=cumulative_distinct[-1] + 1
    ).view(np.uint64)
    return np.stack(
        [
            keys[run_starts],
            *passages[1:-1].take(sort_indices[run_starts], axis=1),
            counts,
        ]
    )


def _assign_run_ids(run_starts: np.ndarray, size: int) -> np.ndarray:
    """Return the zero-based run id for each of ``size`` positions."""
    increments = np.zeros(size, np.int64)
    increments[run_starts[1:]] = 1
    return np.cumsum(increments, out=increments)


def _count_shard(
    order: int, shards: int, frequent: pa.Array, rows: pa.Table
) -> pa.Table:
    """Count a shard's distinct passages. Counts are final for rare n-grams and partial for frequent (salted) ones."""
    ngrams = _count_distinct_left_contexts(unpack_records(rows, order + 1))
    is_frequent = _is_in(ngrams[0], frequent)
    partial_counts = _pack_by_shard(
        _COUNTED, order, shards, ngrams.compress(is_frequent, axis=1)
    )
    return pa.concat_tables(
        [
            partial_counts,
            _finalize_counts(shards, ngrams.compress(~is_frequent, axis=1)),
        ]
    )


def _finalize_counts(shards: int, ngrams: np.ndarray) -> pa.Table:
    """Pack final n-gram counts and their contributions to count-of-counts, context stats and the next lower order."""
    n = len(ngrams) - 1
    keys = ngrams[0]
    words = ngrams[1:-1]
    counts = ngrams[-1]
    context_keys = _hash_ngrams(words)
    count_of_counts = np.bincount(counts.view(np.int64).clip(max=_GREATEST_TALLIED))
    observed_counts = np.flatnonzero(count_of_counts)
    tables = [
        _pack_by_shard(_NGRAM, n, shards, np.stack([keys, counts])),
        _pack_by_shard(
            _TALLY,
            n,
            shards,
            np.stack([observed_counts, count_of_counts[observed_counts]]).view(
                np.uint64
            ),
        ),
        _pack_by_shard(
            _CONTEXT,
            n - 1,
            shards,
            sum_by_key([context_keys], [counts, counts == 1, counts == 2, counts > 2]),
        ),
    ]
    if n > 1:
        # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
        suffixes = np.stack([*words[1:], _recover_last_words(keys, context_keys)])
        continuation_counts = count_by_key([_hash_ngrams(suffixes), *suffixes[:-1]])
        tables.append(_pack_by_shard(_COUNTED, n - 1, shards, continuation_counts))
    return pa.concat_tables(tables)


def _get_kind_and_length(rows: pa.Table) -> tuple[str, int]:
    return rows["kind"][0].as_py(), rows["length"][0].as_py()


def _sum_packed_records(rows: pa.Table) -> np.ndarray:
    """Unpack rows of a single kind and length, and sum their values by key."""
    kind, length = _get_kind_and_length(rows)
    num_key_fields, num_value_fields = {
        _COUNTED: (length, 1),
        _CONTEXT: (1, 4),
        _TALLY: (1, 1),
    }[kind]
    records = unpack_records(rows, num_key_fields + num_value_fields)
    return sum_by_key(records[:num_key_fields], records[num_key_fields:])


def _sum_and_repack(shards: int, rows: pa.Table) -> pa.Table:
    return _pack_by_shard(
        *_get_kind_and_length(rows), shards, _sum_packed_records(rows)
    )


def _estimate_discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from its count-of-counts for counts 1 to 4."""
    if not all(count in count_of_counts for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    discounts = tuple(
        count - (count + 1) * y * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_lookup_requests(order: int, shards: int, rows: pa.Table) -> pa.Table:
    """Build lookup requests for a text block's distinct keys, from the empty context up to the model's order."""
    freeze_imports()
    symbols = _Symbols.of(TextBlock.of(rows["text"].combine_chunks()))
    tables = []
    for length in range(order + 1):
        keys = np.sort(symbols.keys(length))
        tables.append(
            _pack_by_shard(
                _LOOKUP_REQUEST, length, shards, keys[None, find_run_starts(keys)]
            )
        )
    requests = pa.concat_tables(tables)
    return requests.append_column("block", pa.repeat(rows["block"][0], len(requests)))


def _resolve_lookup_requests(
    order: int, requests: pa.Table, model_rows: pa.Table
) -> pa.Table:
    """Replace each key requested from a shard with its count and, below the highest order, its four context stats."""
    if not len(requests):
        return requests
    tables = []
    for length in range(order + 1):
        request_rows = _filter_rows(requests, _LOOKUP_REQUEST, length)
        [keys] = unpack_records(request_rows, 1)
        values = [
            _look_up_values(
                keys, unpack_records(_filter_rows(model_rows, _NGRAM, length), 2)
            )
        ]
        if length < order:
            values.append(
                _look_up_values(
                    keys, unpack_records(_filter_rows(model_rows, _CONTEXT, length), 5)
                )
            )
        tables.append(replace_packed_values(request_rows, np.concatenate(values)))
    return pa.concat_tables(tables)


def _look_up_values(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return the values of the record matching each key, or zeros if there is no match."""
    if not records.size:
        return np.zeros((len(records) - 1, len(keys)), np.uint64)
    # Records arrive in long sorted runs, which a stable sort only has to merge.
    sort_indices = np.argsort(records[0], kind="stable")
    candidates = records.take(
        sort_indices.take(located(keys, records[0].take(sort_indices))), axis=1
    )
    return candidates[1:] * (candidates[0] == keys)


def _compute_perplexities(
    vocab_size: int,
    discounts: Sequence[Sequence[float]],
    rows: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    """Compute a block's perplexities from its lookup responses, which align with its sorted distinct keys."""
    symbols = _Symbols.of(TextBlock.of(rows["text"].combine_chunks()))

    def unpack_responses(length: int) -> np.ndarray:
        response_rows = _filter_rows(responses, _LOOKUP_REQUEST, length).sort_by(
            "first"
        )
        return unpack_values(response_rows, 5 if length < len(discounts) else 1).view(
            np.int64
        )

    probability = np.full(symbols.bounds[-1], 1 / (vocab_size + 1))
    values = unpack_responses(0)
    value_indices = np.zeros_like(symbols.before)
    for n, order_discounts in enumerate(discounts, 1):
        context_indices = value_indices.take(symbols.before[:-1])
        context_totals = np.float32(values[1]).take(context_indices)
        backoff_mass = np.float32(
            sum(map(np.multiply, np.float32(order_discounts), values[2:]))
        ).take(context_indices)
        values, (keys, sort_indices) = unpack_responses(n), sort_with_indices(
            symbols.keys(n)
        )
        value_indices[sort_indices] = _assign_run_ids(find_run_starts(keys), len(keys))
        discounted_counts = np.float32(
            values[0] - np.take([0, *order_discounts], values[0], mode="clip")
        ).take(value_indices[:-1])
        np.divide(
            discounted_counts + backoff_mass * probability,
            context_totals,
            out=probability,
            where=context_totals > 0,
        )
    token_counts = np.diff(symbols.bounds)
    total_bits = np.add.reduceat(-np.log2(probability), symbols.bounds[:-1])
    return pa.table(
        {
            "key": rows["key"],
            "symbols": token_counts,
            "perplexity": np.exp2(total_bits / token_counts),
        }
    )
