"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

A top-level tree built from a sample partitions the fingerprint space into shards. Each distinct fingerprint is indexed
in one primary shard and replicated as a probe to any higher-numbered shard within its search radius. Each shard builds
and searches its own subtree, so the search is exact; the sample only affects shard balance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, repeat
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import StoredRows, salted_left_join, get_shuffle_partitions
from ledgerflow.llm.text_blocks import Batches, TextBlock, map_text_blocks
from ledgerflow.llm.vantage_tree import VantageTree
from ledgerflow.operators.graphs import connected_components
from ledgerflow.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Approximate maximum number of fingerprints indexed per shard, at 8 bytes each. Probes from other shards are streamed.
SHARD_SIZE = 4_000_000

_SEED = 42
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 256
_SHINGLE_BATCH_SIZE = 65_535
_PROBE_BATCH_SIZE = 1_000_000


def compute_fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of the full text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than a shingle is treated
    as a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def hash_block(texts: TextBlock) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(raw_text, shingle_words)
                    for raw_text in texts.values()
                ),
                "<i8",
            )
        )

    return map_text_blocks(hash_block, "bigint", text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints within Hamming distance ``max_distance`` (inclusive) are connected, so all texts with no words share a
    component. Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Empty
    input returns no rows, and other columns are ignored.
    """
    fingerprints_df = docs.select(
        "doc_id", compute_fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        "fingerprint-classes",
    )
    components_df = connected_components(
        find_similar_pairs(distinct_df.select("fingerprint"), max_distance)
    )

    members_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    min_ids_df = members_df.groupBy("component").agg(F.min("least_id").alias("name"))
    member_labels_df = salted_left_join(
        members_df.select("fingerprint", "component"), min_ids_df, ["component"]
    )
    labels_df = distinct_df.join(member_labels_df, "fingerprint", "left").withColumn(
        "component_id", F.coalesce("name", "least_id")
    )
    result_df = salted_left_join(
        fingerprints_df,
        labels_df.select("fingerprint", "component_id"),
        ["fingerprint"],
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one full row per component, keeping the minimum id (nulls last) and the first row on ties."""
    stored_rows = StoredRows.of(docs)
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "locator")
    keyed_df = stored_rows.located("doc_id", "text").select(
        sort_key.alias("doc_id"), "text"
    )
    components_df = find_near_duplicates(keyed_df, shingle_words, max_distance)
    return stored_rows.without(
        components_df.filter("doc_id.locator <> component_id.locator").select(
            "doc_id.locator"
        )
    )


def find_similar_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` once, as ``source`` and ``target``.

    The input must already be deduplicated, so the distance alone bounds the edges per fingerprint: 2,080 for two bits.
    """
    spark = fingerprints_df.sparkSession
    num_shards = max(
        get_shuffle_partitions(spark), ceil(fingerprints_df.count() / shard_size)
    )
    sample = (
        fingerprints_df.orderBy(F.xxhash64("fingerprint"))
        .limit(num_shards * _SAMPLES_PER_SHARD)
        .toArrow()
    )
    routing_tree = VantageTree(
        sample["fingerprint"].to_numpy().view(np.uint64), _SAMPLES_PER_SHARD
    )

    routed_df = fingerprints_df.mapInArrow(
        partial(_route_to_shards, routing_tree, max_distance),
        "shard int, visiting boolean, fingerprint bigint",
    )
    partitioned_df = routed_df.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "visiting"
    )
    return partitioned_df.mapInArrow(
        partial(_search_shards, max_distance), "source bigint, target bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _route_to_shards(top: VantageTree, max_distance: int, batches: Batches) -> Batches:
    """Route each fingerprint to its primary shard and to higher-numbered shards within ``max_distance``.

    For a cross-shard pair, only the fingerprint in the lower-numbered shard needs to be replicated.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        primary_shards = np.empty(len(fingerprints), np.int32)
        for shard, member_indices in top.reach(fingerprints.view(np.uint64), 0):
            primary_shards[member_indices] = shard
        shard_matches = list(top.reach(fingerprints.view(np.uint64), max_distance))
        row_indices = np.concatenate([indices for _, indices in shard_matches])
        shards = np.concatenate(
            [np.full(len(indices), shard, np.int32) for shard, indices in shard_matches]
        )
        routes = pa.record_batch(
            {
                "shard": shards,
                "visiting": shards > primary_shards[row_indices],
                "fingerprint": fingerprints[row_indices],
            }
        )
        yield routes.filter(shards >= primary_shards[row_indices])


def _search_shards(max_distance: int, batches: Batches) -> Batches:
    tree = indexed_shard = None
    for (shard, is_replica), runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
        arrays = map(itemgetter(1), runs)
        if not is_replica:
            arrays = [np.concatenate(list(arrays))]
            tree = VantageTree(arrays[0], _LEAF_SIZE)
            indexed_shard = shard
        if indexed_shard != shard:
            continue
        for queries in _rebatch_arrays(arrays, _PROBE_BATCH_SIZE):
            for pairs in _rebatch_arrays(
                tree.neighbours(queries, max_distance), _PROBE_BATCH_SIZE
            ):
                source, target = (
                    pairs[is_replica | (pairs[:, 0] < pairs[:, 1])].view(np.int64).T
                )
                yield pa.record_batch({"source": source, "target": target})


def _iter_shard_runs(batches: Batches) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Split sorted batches into contiguous runs of fingerprints, keyed by ``(shard, visiting)``."""
    for batch in batches:
        shards, is_replica, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        run_starts = np.flatnonzero(np.diff(2 * shards + is_replica, prepend=-1))
        for start, run in zip(
            run_starts,
            np.split(fingerprints.view(np.uint64), run_starts[1:]),
            strict=True,
        ):
            yield (shards[start], is_replica[start]), run


def _rebatch_arrays(
    arrays: Iterator[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of roughly ``batch_size`` rows."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= batch_size:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)
