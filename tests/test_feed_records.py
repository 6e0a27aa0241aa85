from ledgerflow.operators.feed_records import deduplicate_within_batch
from ledgerflow.runtime import create_local_df
from tests.support.results import as_multiset


def test_deduplication_selects_first_records_before_shuffle_without_aggregate(
    spark, capsys
):
    first_rows = [
        (1, 1, 2, "z"),
        (1, 2, 9, "a"),
        (2, 1, 4, None),
        (None, 1, 5, "a"),
        (3, 1, None, "z"),
    ]
    duplicate_rows = [
        (1, 1, 3, "a"),
        (1, 2, 9, "a"),
        (2, 1, 4, "a"),
        (None, 1, 6, "a"),
        (3, 1, 7, "a"),
    ]
    records_df = create_local_df(
        spark,
        duplicate_rows + first_rows,
        "id int, batch_at int, line int, note string",
    ).repartition(3)
    deduplicated_df = deduplicate_within_batch(records_df, "id")
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "row_number(), 1, Partial" in plan
    assert as_multiset(deduplicated_df) == as_multiset(first_rows)
