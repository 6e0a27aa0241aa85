import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import packed_records
from ledgerflow.llm.packed_records import pack_records, get_shard_ids, unpack_records


def hashes(size: int, seed: int = 0) -> np.ndarray:
    return np.sort(np.random.default_rng(seed).integers(0, 1 << 64, size, np.uint64))


def test_small_counts_use_one_byte_each_before_compression():
    keys = hashes(100_000)
    records = np.stack([keys, keys % 200, keys % 3, keys % 2, keys % 1])
    packed = pack_records("context", 1, get_shard_ids(keys, 7), records)
    assert sum(map(len, packed["records"].to_pylist())) <= (7 + 3) * len(keys)
    assert np.array_equal(unpack_records(packed, 5), records)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_round_trips_all_byte_widths_with_unsorted_keys(size):
    keys = np.random.default_rng(1).permutation(hashes(size))
    boundary_values = [
        np.full(size, (1 << bits) - delta, np.uint64)
        for bits in range(0, 64, 8)
        for delta in (0, 1)
    ]
    records = np.stack(
        [keys, *boundary_values, *(keys >> bits for bits in range(0, 64, 8))]
    )
    packed = pack_records("gram", 2, np.arange(size) // 700, records)
    assert np.array_equal(unpack_records(packed, len(records)), records)


@pytest.mark.parametrize("homes", [range(7), range(2), range(2, 5), range(6, 7)])
def test_shard_range_filter_matches_shard_assignment(homes):
    boundaries = [
        (((shard << 32) // 7 + step << 32) - delta)
        for shard in range(8)
        for step in (0, 1)
        for delta in (0, 1)
    ]
    keys = np.array([boundary % (1 << 64) for boundary in boundaries], np.uint64)
    assert packed_records.in_shards(keys, homes, 7).tolist() == [
        shard in homes for shard in get_shard_ids(keys, 7).tolist()
    ]


@pytest.mark.parametrize("times", [1, 2.5, 40])
def test_frequent_key_candidates_have_no_false_negatives(times):
    keys = np.append(np.repeat(hashes(20, seed=4), int(times) + 1), hashes(10_000))
    candidates = packed_records.find_frequent_candidates(keys, times)
    assert set(range(len(keys) - 10_000)) <= set(candidates.tolist())
    assert len(candidates) < len(keys) / 4


def test_unpack_defaults_to_eight_byte_values_without_base_and_widths():
    payload = (
        np.array([[300, 5], [1, 70_000]], "<u8")
        .view(np.uint8)
        .reshape(2, 2, 8)
        .transpose(0, 2, 1)
        .tobytes()
    )
    null_columns = {"base": pa.nulls(1, pa.int64()), "widths": pa.nulls(1, pa.binary())}
    assert unpack_records(
        pa.table({"size": [2], "records": [payload], **null_columns}), 2
    ).tolist() == [[300, 305], [1, 70_000]]


@pytest.mark.parametrize(
    "known",
    [hashes(1), hashes(5000), np.array([*range(0, 3000, 3), (1 << 64) - 1], np.uint64)],
    ids=["single", "even", "crowded"],
)
def test_key_lookup_handles_any_key_distribution(known):
    expected_indices = np.random.default_rng(2).integers(0, len(known), 3000)
    assert np.array_equal(
        packed_records.located(known[expected_indices], known), expected_indices
    )
    other_keys = np.append(hashes(3000, seed=3), known + 1)
    assert np.array_equal(
        packed_records.located(other_keys, known),
        np.searchsorted(known[:-1], other_keys),
    )
