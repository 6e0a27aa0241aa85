import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from ledgerflow.llm.queries import near_duplicate_groups
from ledgerflow.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from ledgerflow.llm.vantage_tree import VantageTree
from ledgerflow.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text, write_parts
from tests.support.results import as_multiset

# Each text differs slightly from the previous one, so similar pairs form transitive chains.
NEAR_DUPLICATE_CHAIN = [
    (100 - n, random_text(0, 3000)[: 16_000 - 25 * n]) for n in range(40)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATE_CHAIN,
    (1, "Two WORDS"),
    (2, "two\vwords"),
    (3, "É a b"),
    (4, "é a b"),
    (5, "a b c d"),
]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint] and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (row[0], f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force_pairwise_comparison(spark, tmp_path):
    write_parts(tmp_path / "documents.parquet", make_documents(ROWS))
    expected = expected_components(ROWS)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    assert as_multiset(near_duplicate_groups(spark, str(tmp_path))) == as_multiset(
        expected
    )


def test_deduplication_keeps_one_complete_row_per_group(corpus):
    docs = corpus(ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    # Two unrelated texts share doc_id 9007, and each forms its own group.
    expected = [9007, *{row[2] for row in expected_components(ROWS)}]
    assert as_multiset(deduplicated.select("doc_id", "locator")) == as_multiset(
        (doc_id, "locator") for doc_id in expected
    )


@pytest.mark.parametrize("distance", [2, 5])
def test_finds_each_similar_pair_exactly_once_across_shards(spark, distance):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)] + [0] * 100
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(8)
    }
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    is_similar = (
        np.bitwise_count((signed[:, None] ^ signed).view(np.uint64)) <= distance
    )
    expected = [
        tuple(sorted(signed[pair].tolist()))
        for pair in np.argwhere(np.triu(is_similar, 1))
    ]

    fingerprints = create_local_df(
        spark, [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    pairs = find_similar_pairs(fingerprints, distance, shard_size=150).collect()
    assert as_multiset(tuple(sorted(pair)) for pair in pairs) == as_multiset(expected)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    tree = VantageTree(points, 64)
    n_comparisons = sum(
        len(tree.leaves[leaf]) * len(queries) for leaf, queries in tree.reach(points, 2)
    )
    assert n_comparisons < 0.06 * len(points) ** 2


def test_empty_corpus(corpus):
    assert find_near_duplicates(corpus([])).collect() == []
