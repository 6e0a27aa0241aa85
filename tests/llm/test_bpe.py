import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.__main__ import main
from ledgerflow.llm.chunked_bpe import (
    chunk_texts,
    decode_tokens,
    encode_documents,
    repair_chunk_boundaries,
)
from ledgerflow.llm.text_blocks import TextBlock, sizes_to_bounds
from ledgerflow.llm.tokenizer import ByteBpe, broadcast_vocabulary
from ledgerflow.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    expected_by_id,
    make_documents,
    random_text,
    write_parts,
)
from tests.support.results import as_multiset

PIECES = [
    *" \n\t\r.!'sa1é宝🎲\x85\xa0\u2003\u3000\x1c",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES) | st.text(max_size=2), max_size=30).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return broadcast_vocabulary(spark)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return ByteBpe(vocabulary)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_block_encoding_matches_reference_tokenizer(tokenizer, token_ids, texts):
    ids, bounds = tokenizer.encode(TextBlock.of(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(token_ids, texts)
    )
    assert tokenizer.decode(ids, bounds).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 12))
def test_repairs_chunk_boundaries_at_any_offset(
    tokenizer, token_ids, texts, chunk_size
):
    block = TextBlock.of(texts)
    chunks = TextBlock.of(
        [
            text[start : start + chunk_size]
            for text in texts
            for start in range(0, len(text), chunk_size)
        ]
    )
    ids = tokenizer.encode(chunks)[0]
    token_by_offset = np.full(len(block.data), -1)
    token_by_offset[sizes_to_bounds(tokenizer.widths[ids])[:-1]] = ids
    repair_chunk_boundaries(
        tokenizer, block, token_by_offset, np.setdiff1d(chunks.bounds, block.bounds)
    )
    assert token_by_offset[token_by_offset >= 0].tolist() == sum(
        map(token_ids, texts), []
    )


def test_chunking_is_independent_of_passage_position():
    passage = random_text(0, 2000)
    standalone_chunks = chunk_texts(TextBlock.of([passage]), 128)[0].values()
    assert (
        chunk_texts(TextBlock.of(["first", passage]), 128)[0].values()[1:]
        == standalone_chunks
    )
    embedded_chunks = chunk_texts(TextBlock.of([f"a prefix {passage} more"]), 128)[
        0
    ].values()
    assert (
        len(set(standalone_chunks) - set(embedded_chunks)) <= 3 < len(standalone_chunks)
    )


@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_chunk_reuse_matches_full_text_encoding(corpus, token_ids, chunk_bytes):
    passage = "".join(Random(0).choices(PIECES, k=3000))
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n, n) + passage + random_text(-n, n)) for n in range(20)),
        *[(20, "x" * 30_000)] * 2,
    ]
    actual = (
        encode_documents(corpus(rows), chunk_bytes=chunk_bytes, with_decoded=True)
        .toArrow()
        .to_pylist()
    )
    expected = expected_by_id(rows, lambda text: (tuple(token_ids(text)), text))
    assert (
        as_multiset(
            (row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in actual
        )
        == expected
    )
    assert all(
        row["shared_bytes"] > len(passage.encode()) / 2
        for row in actual
        if row["doc_id"] in range(20)
    )


def test_round_trip_job_writes_token_id_and_text_digests(spark, token_ids, tmp_path):
    def compute_digests(text: str) -> tuple:
        ids = token_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    write_parts(tmp_path / "documents.parquet", make_documents(EDGE_CASE_ROWS))
    main(["bpe_round_trip", "--data", str(tmp_path), "--output", f"{tmp_path}/result"])
    assert as_multiset(
        spark.read.parquet(f"{tmp_path}/result").drop("shared_bytes")
    ) == expected_by_id(EDGE_CASE_ROWS, compute_digests)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    id_lists = [
        [],
        [50256, 172, 253],
        *(Random(n).choices(range(400), k=20) for n in range(50)),
    ]
    ids_df = create_local_df(
        spark, [(None,), *zip(id_lists)], "ids array<int>"
    ).coalesce(1)
    texts = [
        row[0] for row in ids_df.select(decode_tokens("ids", vocabulary)).collect()
    ]
    assert texts == ["", *library.decode_batch(id_lists, skip_special_tokens=False)]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(
            spark, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_handles_empty_corpus(corpus):
    assert encode_documents(corpus([])).collect() == []
