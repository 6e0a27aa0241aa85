import zlib
from itertools import accumulate

import numpy as np
import pytest

from ledgerflow.llm.rans import FrequencyTable
from ledgerflow.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, expected_by_id, random_text
from tests.support.results import as_multiset


@pytest.mark.parametrize(
    ("count", "symbols"),
    [(1, 1), (5000, 1), (511, 3), (513, 70_000), (300_001, 70_000)],
)
def test_rans_round_trips_and_compresses_close_to_entropy(count, symbols):
    ids = np.random.default_rng(count).zipf(1.2, count) % symbols
    counts = np.bincount(ids)
    table = FrequencyTable.of(counts)
    checkpoint, encoded_words = table.encode(ids)
    assert table.decode(checkpoint, encoded_words, count).tolist() == ids.tolist()
    assert 32 * len(encoded_words) <= 1.02 * -np.log2(counts[ids] / count).sum()


def test_documents_round_trip_in_order_across_shards_and_blocks(
    spark, corpus, token_ids, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*EDGE_CASE_ROWS, *((n * 37 % 200 - 50, random_text(n)) for n in range(200))]
    output_dir = tmp_path / "my tokens"
    write_token_files(
        corpus(rows), str(output_dir), block_tokens=700, shard_tokens=1000
    )
    # Simulate a partial file left by a lost executor.
    (output_dir / "shards/tokens-000000-0000-lost.rans").write_bytes(b"half a file")
    actual = sorted(
        read_token_files(spark, str(output_dir)).toArrow().to_pylist(),
        key=lambda row: row["start"],
    )

    assert as_multiset(
        (row["doc_id"], *row["ids"]) for row in actual
    ) == expected_by_id(rows, lambda text: [*token_ids(text), 0])
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    assert all(row["n_tokens"] == len(row["ids"]) for row in actual)
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in actual
    )
    assert (
        spark.read.parquet(f"{output_dir}/index").count()
        > len(list(output_dir.glob("shards/*.rans")))
        > 4
    )


def test_detects_corrupt_shard_and_refuses_to_overwrite_dataset(
    spark, corpus, tmp_path
):
    docs = corpus([(1, random_text(1))])
    write_token_files(docs, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path))

    [shard] = tmp_path.glob("shards/*.rans")
    content = bytearray(shard.read_bytes())
    content[-20] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="checksum doesn't match"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus(spark, corpus, tmp_path):
    write_token_files(corpus([]), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
