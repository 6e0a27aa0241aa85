from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.packing import (
    find_optimal_buckets,
    pack_batches,
    build_padded_batches,
    count_tokens,
)
from ledgerflow.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, expected_by_id
from tests.support.results import as_multiset

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 9) | st.just(10**15), min_size=1, max_size=9
)


def padded_size(histogram: dict[int, int], limits) -> int:
    return sum(
        count * min(limit for limit in limits if limit >= length)
        for length, count in histogram.items()
    )


def make_lengths_df(spark, rows):
    schema = "doc_id bigint, n_tokens int, slot string, cell string"
    return create_local_df(spark, [(*row, "x", "y") for row in rows], schema)


@settings(max_examples=300, deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_buckets_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    min_padded_size = min(
        padded_size(histogram, (*candidate, max_length)) for candidate in candidates
    )
    limits = find_optimal_buckets(histogram, num_buckets)
    assert (
        len(limits) <= num_buckets and padded_size(histogram, limits) == min_padded_size
    )


def test_packs_every_token_once_within_token_budget(spark, request):
    rng = Random(0)
    rows = [(n, rng.randint(1, 150)) for n in range(500)] + [(None, 7)] * 300
    rows += [(1, 128), (2, 20_000), (3, 0), (4, None)]
    packed = pack_batches(
        make_lengths_df(spark, rows), max_length=64, buckets=4, token_budget=300
    ).collect()
    expected = [
        (doc_id, start, min(64, n - start))
        for doc_id, n in rows
        for start in range(0, n or 0, 64)
    ]
    assert as_multiset(row[:3] for row in packed) == as_multiset(expected)

    limits = find_optimal_buckets(Counter(row.n_tokens for row in packed), 4)
    assert all(
        row.bucket_length == min(limit for limit in limits if limit >= row.n_tokens)
        for row in packed
    )
    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * size <= 300 for (_, size), slots in batches.items())
    assert sum(len(slots) < 300 // size for (_, size), slots in batches.items()) <= len(
        limits
    )

    request.getfixturevalue("settings")({"spark.sql.shuffle.partitions": "3"})
    assert as_multiset(
        pack_batches(make_lengths_df(spark, rows[::-1]), 64, 4, 300)
    ) == as_multiset(packed)


def test_padded_batches_preserve_tokens_and_match_packing_plan(spark):
    rng = Random(1)
    sizes = [
        *((n, rng.randint(1, 40)) for n in range(60)),
        (7, 9),
        (7, 9),
        (None, 5),
        (61, 5000),
        (62, 0),
    ]
    rows = [(doc_id, rng.choices(range(1000), k=size)) for doc_id, size in sizes]
    rows += [rows[0], (63, None)]
    tokens_df = create_local_df(
        spark,
        [(*row, "x") for row in rows],
        "doc_id bigint, ids array<int>, n_tokens string",
    )
    batches = build_padded_batches(
        tokens_df, max_length=16, buckets=3, token_budget=100, pad_id=-1
    ).collect()

    assignments, actual_segments = [], []
    for batch in batches:
        for slot, (doc_id, start, size, ids) in enumerate(zip(*batch[2:], strict=True)):
            assert ids[size:] == [-1] * (batch.bucket_length - size)
            assignments.append(
                (doc_id, start, size, batch.bucket_length, batch.batch_id, slot)
            )
            actual_segments.append((doc_id, start, *ids[:size]))
    expected_segments = (
        (doc_id, offset, *ids[offset : offset + 16])
        for doc_id, ids in rows
        if ids
        for offset in range(0, len(ids), 16)
    )
    assert as_multiset(actual_segments) == as_multiset(expected_segments)
    lengths_df = make_lengths_df(
        spark, [(doc_id, len(ids or ())) for doc_id, ids in rows]
    )
    assert as_multiset(assignments) == as_multiset(
        pack_batches(lengths_df, max_length=16, buckets=3, token_budget=100)
    )
    assert build_padded_batches(tokens_df.limit(0)).collect() == []


def test_token_count_includes_end_of_text_token(corpus, token_ids):
    assert as_multiset(count_tokens(corpus(EDGE_CASE_ROWS))) == expected_by_id(
        EDGE_CASE_ROWS, lambda text: [len(token_ids(text)) + 1]
    )


def test_handles_empty_corpus_and_rejects_budget_below_max_length(spark, corpus):
    assert pack_batches(count_tokens(corpus([]))).collect() == []
    with pytest.raises(ValueError, match="budget"):
        pack_batches(make_lengths_df(spark, []), max_length=100, token_budget=99)
