"""Pack many uint64 records into each Spark row.

Within a task, records are an array of shape (fields, records). The first field is a hash key, and records are sharded
by key range. A packed row delta-encodes its keys and stores every field as byte planes, dropping high bytes that are
always zero. Sorted keys and small counts therefore leave little data to copy, sort and compress.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerflow.llm.text_blocks import TextBlock, sizes_to_bounds

# ``kind`` and ``length`` identify a record set, and ``first`` is the offset of the row's first record in that set.
# Key deltas start from ``base`` (0 if null), and ``widths`` holds each field's byte width (8 if null).
PACKED_SCHEMA = "kind string, length int, shard int, first bigint, size int, base bigint, widths binary, records binary"

# Maximum unsigned value for each byte width from 0 to 8.
BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)

# Spark reads rows in batches, so each row has to stay small.
_VALUES_PER_ROW = 4096
# Maximum linear probes from the start of a key's slot before falling back to binary search.
_SLOT_STEPS = 4


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> 32) * shards >> 32


def in_shards(keys: np.ndarray, shard_range: range, shards: int) -> np.ndarray:
    """Return a mask of the keys whose shard is in ``shard_range``."""
    start, stop = (
        ((shard_id << 32) + shards - 1) // shards << 32
        for shard_id in (shard_range.start, shard_range.stop)
    )
    return (keys >= start) & (keys <= stop - 1)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    ``sort`` is several times faster than ``argsort``, so each key's low bits are replaced with its index for sorting.
    That leaves few keys out of order, if any, and a stable sort fixes those quickly.
    """
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = keys & ~mask
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= mask
    indices = tagged.view(np.int64)
    keys = keys.take(indices)
    if (keys[1:] < keys[:-1]).any():
        sort_indices = np.argsort(keys, kind="stable")
        return keys.take(sort_indices), indices.take(sort_indices)
    return keys, indices


def located(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or the index of a neighbor if the key is missing.

    Hashes are uniform, so a table of equal-width slots gets within a probe or two, much faster than binary search.
    """
    low, high = sorted_keys[0], sorted_keys[-1]
    keys = keys.clip(low, high)
    shift = max(int(high - low).bit_length() - len(sorted_keys).bit_length(), 0)
    slot_bounds = sizes_to_bounds(
        np.bincount((sorted_keys - low >> shift).view(np.int64))
    )
    indices = slot_bounds.take((keys - low >> shift).view(np.int64))
    unresolved = np.flatnonzero(sorted_keys.take(indices) < keys)
    for _ in range(_SLOT_STEPS):
        indices[unresolved] += 1
        unresolved = unresolved.compress(
            sorted_keys.take(indices.take(unresolved)) < keys.take(unresolved)
        )
    indices[unresolved] = np.searchsorted(sorted_keys, keys.take(unresolved))
    return indices


def find_frequent_candidates(keys: np.ndarray, threshold: float) -> np.ndarray:
    """Find indices of all hashes occurring over ``threshold`` times, without sorting. May include false positives."""
    slots = (keys >> 61 - int(len(keys) / threshold).bit_length()).view(np.int64)
    return np.flatnonzero((np.bincount(slots) > threshold).take(slots))


def sum_by_key(
    key_fields: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum ``values`` by ``key_fields[0]``. Return one record per key, sorted, with its ``key_fields`` and sums."""
    keys, sort_indices = sort_with_indices(key_fields[0])
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0))
    cumulative_sums = (
        np.cumsum(value.take(sort_indices), dtype=np.uint64).take(run_ends)
        for value in values
    )
    sums = (np.diff(total, prepend=np.uint64(0)) for total in cumulative_sums)
    return np.stack(
        [
            keys.take(run_ends),
            *(field.take(sort_indices.take(run_ends)) for field in key_fields[1:]),
            *sums,
        ]
    )


def count_by_key(key_fields: Sequence[np.ndarray]) -> np.ndarray:
    """Count records per key, in the same layout as ``sum_by_key``. A single field is sorted without its indices."""
    if len(key_fields) > 1:
        return sum_by_key(key_fields, [np.ones(len(key_fields[0]), bool)])
    keys = np.sort(key_fields[0])
    run_starts = find_run_starts(keys)
    return np.stack(
        [keys.take(run_starts), np.diff(run_starts, append=len(keys)).view(np.uint64)]
    )


def pack_records(
    kind: str, length: int, shard_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack records into rows, preserving order. Rows are split by ``shard_ids`` so each belongs to a single shard."""
    runs = pairwise([*find_run_starts(shard_ids).tolist(), len(shard_ids)])
    records_per_row = _VALUES_PER_ROW // len(records)
    row_starts = np.array(
        [
            row_start
            for start, end in runs
            for row_start in range(start, end, records_per_row)
        ],
        np.int64,
    )
    bounds = np.append(row_starts, len(shard_ids))
    deltas = np.empty(len(shard_ids), np.uint64)
    np.subtract(records[0, 1:], records[0, :-1], out=deltas[1:])
    deltas[row_starts] = 0
    return pa.table(
        {
            "kind": pa.repeat(kind, len(row_starts)),
            "length": np.full(len(row_starts), length, np.int32),
            "shard": shard_ids[row_starts].astype(np.int32),
            "first": row_starts,
            "size": np.diff(bounds).astype(np.int32),
            "base": records[0, row_starts].view(np.int64),
            **_encode_fields([deltas, *records[1:]], bounds),
        }
    )


def replace_packed_values(rows: pa.Table, values: Sequence[np.ndarray]) -> pa.Table:
    """Replace the records packed in ``rows`` with ``values``. Read them back with ``unpack_values``."""
    for name, column in _encode_fields(
        values, sizes_to_bounds(rows["size"].to_numpy())
    ).items():
        rows = rows.set_column(rows.schema.get_field_index(name), name, column)
    return rows


def unpack_records(rows: pa.Table, num_fields: int) -> np.ndarray:
    """Unpack records in row order, restoring their delta-encoded keys."""
    records = unpack_values(rows, num_fields)
    bounds = sizes_to_bounds(rows["size"].to_numpy())
    records[0, bounds[:-1]] += rows["base"].fill_null(0).to_numpy().view(np.uint64)
    for start, end in pairwise(bounds.tolist()):
        keys = records[0, start:end]
        np.add.accumulate(keys, out=keys)
    return records


def unpack_values(rows: pa.Table, num_fields: int) -> np.ndarray:
    """Unpack the values as stored, without delta decoding."""
    bounds = sizes_to_bounds(rows["size"].to_numpy())
    records = np.zeros((num_fields, bounds[-1]), "<u8")
    planes = list(map(_as_byte_planes, records))
    chunks = map(TextBlock.of, rows["records"].chunks)
    payloads = (
        chunk.data[start:end]
        for chunk in chunks
        for start, end in pairwise(chunk.bounds.tolist())
    )
    widths_per_row = rows["widths"].fill_null(bytes([8] * num_fields)).to_pylist()
    for (start, end), widths, payload in zip(
        pairwise(bounds.tolist()), widths_per_row, payloads, strict=True
    ):
        packed_planes = payload.reshape(-1, end - start)
        for field, width in zip(planes, widths, strict=True):
            # Copy with the inner loop over the many records. Plain assignment would loop over each value's few bytes.
            np.positive(packed_planes[:width], out=field[:width, start:end], order="C")
            packed_planes = packed_planes[width:]
    return records


def _encode_fields(
    fields: Sequence[np.ndarray], bounds: np.ndarray
) -> dict[str, pa.Array]:
    planes = list(map(_as_byte_planes, fields))
    max_values = np.column_stack(
        [np.maximum.reduceat(field, bounds[:-1]) for field in fields]
    )
    widths_per_row = list(map(bytes, np.searchsorted(BYTE_MASKS, max_values).tolist()))
    payloads = [
        b"".join(
            [
                field[:width, start:end].copy()
                for field, width in zip(planes, widths, strict=True)
            ]
        )
        for (start, end), widths in zip(
            pairwise(bounds.tolist()), widths_per_row, strict=True
        )
    ]
    return {
        "widths": pa.array(widths_per_row, pa.binary()),
        "records": pa.array(payloads, pa.binary()),
    }


def _as_byte_planes(field: np.ndarray) -> np.ndarray:
    """Return a uint8 view of ``field`` with shape (bytes, records)."""
    return field[:, None].view(np.uint8).T
