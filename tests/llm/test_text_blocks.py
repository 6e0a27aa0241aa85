from types import SimpleNamespace
from weakref import ref

import numpy as np
import pyarrow as pa

from ledgerflow.llm.text_blocks import iter_text_blocks, releasing_memory
from ledgerflow.runtime import small_batches


def test_releases_pool_memory_after_task_arrays_are_freed(monkeypatch):
    array_refs, release_calls = [], []
    for name in ("default_memory_pool", "system_memory_pool"):
        pool = SimpleNamespace(
            release_unused=lambda name=name: release_calls.append(
                (name, array_refs[0]() is None)
            )
        )
        monkeypatch.setattr(pa, name, lambda pool=pool: pool)

    @releasing_memory
    def task(batches):
        temp_array = np.zeros(10)
        array_refs.append(ref(temp_array))
        yield from batches

    assert list(task(iter([1, 2]))) == [1, 2]
    assert release_calls == [
        ("default_memory_pool", True),
        ("system_memory_pool", True),
    ]


def test_coalesces_small_batches_into_blocks_without_splitting_texts():
    texts = [b"w" * size for size in (*range(100), 5000, 1)]
    blocks = list(
        iter_text_blocks(iter(pa.table({"text": [*texts, None]}).to_batches(3)), 2000)
    )
    assert [text for block in blocks for text in block.values()] == [*texts, b""]
    assert len(blocks) == 4


def test_small_batches_limits_arrow_batch_size_only_within_context(spark):
    def get_batch_sizes() -> list[int]:
        texts = spark.range(0, 100, 1, 1).selectExpr(
            "repeat('w', 50000 + int(id)) AS text"
        )
        sizes = texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )
        return [row.n for row in sizes.collect()]

    with small_batches(spark):
        limited_sizes = get_batch_sizes()
    assert sum(limited_sizes) == 100 and max(limited_sizes) <= 25
    assert get_batch_sizes() == [100]
