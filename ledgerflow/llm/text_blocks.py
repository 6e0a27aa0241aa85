"""Block-wise text processing on NumPy byte arrays, for operations that Spark's built-in functions can't express."""

import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target amount of text a task processes at once. Texts are never split, so a long text produces a larger block.
BLOCK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

# Above the object count at task startup, but below the count created by importing NumPy, Arrow and PySpark.
_GC_FREEZE_THRESHOLD = 30_000


def build_byte_mask(byte_values: bytes | range) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_slices(bounds: np.ndarray, target_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that group consecutive items into chunks of about ``target_size``."""
    start_indices = np.flatnonzero(np.diff(bounds[:-1] // target_size, prepend=-1))
    return (
        slice(*endpoints)
        for endpoints in pairwise([*start_indices.tolist(), len(bounds) - 1])
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@dataclass(frozen=True)
class TextBlock:
    """Byte strings stored in a contiguous buffer, where string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list) -> "TextBlock":
        """Build a block from strings (encoded as UTF-8) or binary values. Nulls are treated as empty."""
        texts = (
            texts.cast(pa.large_binary())
            if isinstance(texts, pa.Array)
            else pa.array(texts, pa.large_binary())
        )
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text_slice: slice) -> "TextBlock":
        bounds = self.bounds[text_slice.start : text_slice.stop + 1]
        return TextBlock(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def values(self) -> list[bytes]:
        return self.arrow().to_numpy(zero_copy_only=False).tolist()

    def take(self, indices: np.ndarray) -> "TextBlock":
        return TextBlock.of(self.arrow().take(indices))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "TextBlock":
        """Copy byte spans into a new block. The spans must be sorted and non-overlapping."""
        span_bounds = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        return TextBlock(self.data, span_bounds).take(np.arange(0, 2 * len(starts), 2))

    def runs(self, byte_mask: np.ndarray) -> tuple["TextBlock", np.ndarray]:
        """Return the maximal runs (e.g. words) matching a ``build_byte_mask`` mask, and each text's run offsets."""
        in_run = np.concatenate([[False], byte_mask.take(self.data), [False]])
        is_boundary = in_run[1:] != in_run[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & in_run[1:])
        ends = np.flatnonzero(is_boundary & in_run[:-1])
        return self.spans(starts, ends), np.searchsorted(starts, self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task so that it releases unused memory to the OS when it finishes.

    Spark reuses Python workers, so their allocators would otherwise retain that memory through all later stages.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        # NumPy and the tokenizers library allocate from the same heap as the system pool.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def freeze_imports() -> None:
    """Exclude a worker's imported modules from garbage collection, which Spark runs after even the shortest task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def map_text_blocks(
    func: Callable[[TextBlock], pa.Array],
    data_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column block by block in an Arrow UDF. It must return one value per text."""

    @releasing_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(TextBlock.of, batches):
            for block_slice in iter_slices(texts.bounds):
                yield func(texts[block_slice])

    return F.arrow_udf(process_batches, data_type)(text_col)


def iter_text_batches(
    batches: Batches, target_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield batch slices holding about ``target_bytes`` of ``text``, each paired with its TextBlock."""
    for batch in batches:
        texts = TextBlock.of(batch["text"])
        for block_slice in iter_slices(texts.bounds, target_bytes):
            yield batch[block_slice], texts[block_slice]


def batch_arrays(
    arrays: Iterable[np.ndarray | pa.Array], target_bytes: int
) -> Iterator[list]:
    """Group consecutive arrays into lists of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def iter_text_blocks(batches: Batches, target_bytes: int) -> Iterator[TextBlock]:
    """Yield a partition's ``text`` column in blocks of about ``target_bytes``, combining small batches as needed."""
    chunks = (
        texts.arrow()
        for _, texts in iter_text_batches(batches, min(target_bytes, BLOCK_BYTES))
    )
    return (
        TextBlock.of(pa.concat_arrays(arrays))
        for arrays in batch_arrays(chunks, target_bytes)
    )
