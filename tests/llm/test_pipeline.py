"""The toxic terms and the email address in this module are synthetic test data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerflow.llm.queries import packed_batches
from ledgerflow.runtime import materialize
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    write_parts,
)
from tests.support.results import as_multiset


def write_folder(data_dir, rows: list[tuple], labels: dict[int, int]) -> str:
    write_parts(data_dir / "documents.parquet", make_documents(rows))
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    write_parts(data_dir / "labels.parquet", pa.table(columns))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, random_text(n, 30) + "rotter " * (n % 2) + random_text(1000 + n, 30))
        for n in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, rows[0][1]),
        (9100, LONG_TEXT + "more"),
        (301, random_text(301) + "mail jo@example.org"),
    ]
    data_dir = write_folder(tmp_path, rows, {n: n % 2 for n in range(200)})
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {
        "toxicity": range(1, 200, 2),
        "exact_dedup": [0, 9001, 9007, None],
        "simhash_near_dedup": [9003, 9100],
        "pii": [],
    }
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        assert as_multiset(docs.select("doc_id")) + as_multiset(
            zip(dropped_ids[name])
        ) == as_multiset(input_docs.select("doc_id"))

    [changed_row] = as_multiset(docs) - as_multiset(input_docs)
    masked_text = random_text(301) + "mail [EMAIL]"
    assert changed_row[:5] == (301, masked_text, "en", None, len(masked_text))
    assert as_multiset(
        pack_stage(spark, docs, data_dir).filter("token_start = 0").select("doc_id")
    ) == as_multiset(docs.select("doc_id"))


@pytest.mark.parametrize(
    ("job", "address"),
    [(corpus_pipeline.run, "[EMAIL]"), (packed_batches, "jo@example.org")],
)
def test_output_contains_all_tokens_of_retained_documents(
    spark, tmp_path, token_ids, job, address
):
    rows = [
        (1, random_text(1) + "mail jo@example.org"),
        (2, random_text(2, 5000)),
        (3, None),
    ]
    tokens_by_doc = {}
    for row in sorted(job(spark, write_folder(tmp_path, rows, {})).collect()):
        assert row.input_ids[row.n_tokens :] == [0] * (row.bucket_length - row.n_tokens)
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.input_ids[: row.n_tokens])
    assert tokens_by_doc == {
        doc_id: [*token_ids((text or "").replace("jo@example.org", address)), 0]
        for doc_id, text in rows
    }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [], {})).collect() == []
