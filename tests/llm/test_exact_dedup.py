from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ledgerflow.llm.queries import exact_duplicate_groups
from ledgerflow.sql_statements import SqlStatements
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents, write_parts
from tests.support.results import assert_matches_sql, as_multiset


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir),
        sample_dir,
        SqlStatements()["exact_duplicate_groups"],
    )


def test_does_not_leak_state_stores(spark, corpus):
    local_dir = Path(
        getattr(spark._jvm, "org.apache.spark.util.Utils").getLocalDir(
            spark._jsc.sc().conf()
        )
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    assert (
        drop_exact_duplicates(corpus([(1, "one"), (2, "ONE"), (3, "two")])).count() == 2
    )
    assert set(local_dir.glob("StateStoreId*")) <= existing_stores


def test_keeps_one_complete_row_per_distinct_text(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "É"),
        (2, "é"),
        (3, "ONE"),
        (4, LONG_TEXT),
        (5, LONG_TEXT + "!"),
        *[(6, "hot")] * 500,
    ]
    docs_df = corpus(rows).filter("n_chars IS DISTINCT FROM -1")
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 2, 5, 6, 9002, 9003, 9004, 9005, 9006, 9007, 9007, None]
    assert as_multiset(deduplicated_df.select("doc_id", "kept")) == as_multiset(
        (doc_id, "kept") for doc_id in expected_ids
    )


@pytest.mark.parametrize(
    "partitioned", [True, False], ids=["partitioned folder", "single file"]
)
def test_streams_source_in_place_and_ignores_sibling_paths(
    spark, tmp_path, partitioned
):
    table = make_documents([(1, "same", "en"), (2, "SAME", "fr"), (3, "other", "en")])
    source_path = str(tmp_path / "web,books")
    if partitioned:
        pq.write_to_dataset(table, source_path, ["lang"])
    else:
        pq.write_table(table, source_path)
    write_parts(tmp_path / "books", make_documents([(4, "other")]), 1)

    deduplicated_df = drop_exact_duplicates(
        spark.read.parquet(source_path), increments=1
    )
    assert as_multiset(deduplicated_df.select("doc_id", "lang")) == as_multiset(
        [(2, "fr"), (3, "en")]
    )


def test_recovers_state_after_crash_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    def write_batch_and_restart(
        batch_name: str, rows: list[tuple]
    ) -> StreamingDeduplicator:
        source_path = write_parts(
            tmp_path / "source", make_documents(rows), 1, batch_name
        )
        return StreamingDeduplicator(
            spark,
            source_path,
            str(tmp_path / "state"),
            digest_bytes=1,
            state_partitions=2,
        )

    # With one-byte digests, 300 distinct texts guarantee hash collisions.
    write_batch_and_restart(
        "monday", [(1000 + n, f"text {n}") for n in range(300)]
    ).catch_up()
    duplicate_rows = [(n, f"TEXT {n}") for n in range(300)] + [(2000, "text 0")]
    original_record = StreamingDeduplicator._record
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(
            StreamingDeduplicator,
            "_record",
            lambda *args: original_record(*args) or 1 / 0,
        )
        write_batch_and_restart("tuesday", duplicate_rows).catch_up()
    restarted = write_batch_and_restart("wednesday", [])
    restarted.catch_up()

    expected = [
        (n + id_offset, 1000 + n, 2, id_offset > 0)
        for n in range(1, 300)
        for id_offset in (0, 1000)
    ]
    expected += [(doc_id, 2000, 3, doc_id == 2000) for doc_id in (0, 1000, 2000)]
    assert as_multiset(
        restarted.groups().select("doc_id", "keep_id", "group_size", "kept")
    ) == as_multiset(expected)
    occurrences = {row.doc_id: row for row in restarted.sightings().collect()}
    assert all(
        (occurrences[n].first_id, occurrences[n].repeated) == (1000, n != 1000)
        for n in (1000, 0, 2000)
    )
    assert any(row.variant for row in occurrences.values())
    assert all(
        row.first_id % 1000 == row.doc_id % 1000
        for row in occurrences.values()
        if row.repeated
    )
    assert list(tmp_path.rglob("*.changelog"))


def test_handles_empty_corpus(corpus):
    assert find_exact_duplicates(corpus([]), increments=1).collect() == []
