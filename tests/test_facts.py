from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from ledgerflow.catalog import FACTS
from ledgerflow.errors import BatchRejectedError, IncompleteBatchError, TableError
from ledgerflow.operators import facts
from ledgerflow.operators.facts import FactMergeResult, MonthRejected
from ledgerflow.operators.maintenance import deduplicate_versions, count_misplaced_rows
from ledgerflow.runtime import create_local_df
from ledgerflow.specs import FactSpec, ForeignKey, to_ddl
from ledgerflow.warehouse.declared import load_and_report
from ledgerflow.warehouse.store import Warehouse
from tests.support.results import as_tuples

MONDAY, TUESDAY = (datetime(2025, 6, day, tzinfo=UTC) for day in (2, 3))
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
SALES = FactSpec(
    "sales",
    {"id": "bigint", "sold_on": "date", "shop_id": "bigint"},
    "sold_on",
    foreign_keys=(ForeignKey("shop", ("shop_id",), "shops"),),
)
UNKNOWN_SHOP = 99


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path, [SALES], outside={"shops": spark.range(10)})


def write_sales(warehouse, *rows) -> None:
    timestamped_rows = [row if len(row) == 4 else (*row, MONDAY) for row in rows]
    warehouse.import_tables(
        {
            "sales": create_local_df(
                warehouse.spark, timestamped_rows, to_ddl(SALES.stored_columns)
            )
        }
    )


def load(warehouse, *rows) -> FactMergeResult:
    return warehouse.load(
        "sales", create_local_df(warehouse.spark, rows, to_ddl(SALES.columns)), TUESDAY
    )


def read_sales(warehouse) -> list[tuple]:
    return sorted(as_tuples(warehouse["sales"].drop("event_month")))


def test_upsert_replaces_matching_ids_and_preserves_other_rows(warehouse):
    write_sales(
        warehouse,
        (1, JANUARY, 1),
        (1, JANUARY, 2),
        (2, JANUARY, 1),
        (2, JANUARY, 1),
        (3, FEBRUARY, UNKNOWN_SHOP),
    )
    february_partition = warehouse.table("sales").partitions()[FEBRUARY]
    january_end = date(2025, 1, 31)

    for _ in range(2):
        result = load(warehouse, (1, january_end, 5), (4, JANUARY, 5))
        assert result == FactMergeResult(
            "sales", TUESDAY, 2, 4, (JANUARY,), None, JANUARY, january_end
        )
        assert read_sales(warehouse) == [
            (1, january_end, 5, TUESDAY),
            (2, JANUARY, 1, MONDAY),
            (2, JANUARY, 1, MONDAY),
            (3, FEBRUARY, UNKNOWN_SHOP, MONDAY),
            (4, JANUARY, 5, TUESDAY),
        ]
    assert warehouse.table("sales").partitions()[FEBRUARY] == february_partition


def test_months_before_first_failure_are_published(warehouse):
    with pytest.raises(MonthRejected, match=r"no_shop \(1 rows\)") as exc_info:
        load(warehouse, (1, JANUARY, 1), (2, FEBRUARY, UNKNOWN_SHOP), (3, MARCH, 1))
    assert exc_info.value.receipt == FactMergeResult(
        "sales", TUESDAY, 3, 1, (JANUARY,), FEBRUARY, JANUARY, MARCH
    )
    assert read_sales(warehouse) == [(1, JANUARY, 1, TUESDAY)]
    assert warehouse.table("sales").history.names() == ["table_version=1"]


def test_id_cannot_move_between_month_partitions(warehouse):
    write_sales(warehouse, (1, JANUARY, 1))
    with pytest.raises(MonthRejected, match="2025-02-01: moved_id"):
        load(warehouse, (2, JANUARY, 1), (1, FEBRUARY, UNKNOWN_SHOP))
    assert read_sales(warehouse) == [(1, JANUARY, 1, MONDAY), (2, JANUARY, 1, TUESDAY)]


def test_existing_orphan_row_blocks_month_until_corrected(warehouse):
    write_sales(warehouse, (1, JANUARY, UNKNOWN_SHOP))
    with pytest.raises(MonthRejected, match="no_shop"):
        load(warehouse, (2, JANUARY, 1))
    assert load(warehouse, (1, JANUARY, 1), (2, JANUARY, 1)).published_rows == 2


def test_rejects_month_with_staged_row_count_mismatch(warehouse, monkeypatch):
    merge_rows = facts.merge_rows
    monkeypatch.setattr(
        facts, "merge_rows", lambda *args: merge_rows(*args).filter("id <> 3")
    )
    with pytest.raises(MonthRejected, match="staged 1 rows instead of 2"):
        load(
            warehouse,
            (1, JANUARY, 1),
            (2, FEBRUARY, 1),
            (3, FEBRUARY, 1),
            (4, MARCH, 1),
        )
    assert read_sales(warehouse) == [(1, JANUARY, 1, TUESDAY)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, JANUARY, 1), (1, FEBRUARY, 1)]]
)
def test_rejects_entire_malformed_batch(warehouse, rows):
    with pytest.raises(BatchRejectedError):
        load(warehouse, *rows)
    assert not warehouse.table("sales").exists()


def test_rejects_batch_with_null_in_required_column(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for spec in FACTS:
        row = {"id": 1, spec.date_column: JANUARY}
        with pytest.raises(IncompleteBatchError) as exc_info:
            warehouse.load(
                spec.name,
                create_local_df(
                    spark, [list(map(row.get, spec.columns))], to_ddl(spec.columns)
                ),
            )
        assert exc_info.value.null_columns == [
            name for name in spec.columns if name not in row
        ]
        assert not warehouse.table(spec.name).exists()


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_foreign_key_check_handles_duplicate_parent_keys_and_type_mismatch(
    spark, tmp_path, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    spec = replace(SALES, columns={**SALES.columns, "shop_id": "string"})
    warehouse = Warehouse(
        spark,
        tmp_path,
        [spec],
        outside={"shops": spark.range(10).union(spark.range(10))},
    )
    rows = [
        (0, JANUARY, "7"),
        *(
            (n, FEBRUARY, key)
            for n, key in enumerate(["7", "x", "007", " 7", None], start=1)
        ),
    ]
    assert sorted(
        load_and_report(
            warehouse, "sales", create_local_df(spark, rows, to_ddl(spec.columns))
        ).collect()
    ) == [
        (JANUARY, 1, 0, "published", 1),
        (FEBRUARY, 5, 4, "failed", 0),
    ]


def test_load_report_includes_every_month_in_batch(spark, warehouse):
    batch_df = create_local_df(
        spark,
        [(1, JANUARY, 1), (2, FEBRUARY, None), (3, MARCH, UNKNOWN_SHOP)],
        to_ddl(SALES.columns),
    )
    assert sorted(load_and_report(warehouse, "sales", batch_df).collect()) == [
        (JANUARY, 1, 0, "published", 1),
        (FEBRUARY, 1, 1, "failed", 0),
        (MARCH, 1, 1, "skipped", 0),
    ]


def test_deduplicate_versions_keeps_latest_row_per_key(warehouse):
    table = warehouse.table("sales")
    assert deduplicate_versions(table, SALES) == "created"
    write_sales(
        warehouse,
        (1, JANUARY, 7),
        (1, JANUARY, 2, TUESDAY),
        (1, JANUARY, 2, TUESDAY),
        (1, FEBRUARY, 3),
    )
    february_partition = table.partitions()[FEBRUARY]
    assert [deduplicate_versions(table, SALES) for _ in range(2)] == [
        "migrated",
        "unchanged",
    ]
    assert table.partitions()[FEBRUARY] == february_partition
    assert read_sales(warehouse) == [(1, JANUARY, 2, TUESDAY), (1, FEBRUARY, 3, MONDAY)]

    assert deduplicate_versions(table, SALES, key=["id"]) == "migrated"
    assert read_sales(warehouse) == [(1, JANUARY, 2, TUESDAY)]


def test_layout_audit_counts_rows_in_wrong_partition(spark, warehouse):
    with pytest.raises(TableError, match="no month partitions"):
        count_misplaced_rows(warehouse.table("sales"), SALES)
    rows = [
        (1, JANUARY, 1, MONDAY, JANUARY),
        (2, MARCH, 1, MONDAY, JANUARY),
        (3, MARCH, 1, MONDAY, MARCH),
    ]
    warehouse.import_tables(
        {
            "sales": create_local_df(
                spark, rows, f"{to_ddl(SALES.stored_columns)}, event_month date"
            )
        }
    )
    assert sorted(count_misplaced_rows(warehouse.table("sales"), SALES).collect()) == [
        (JANUARY, 2, 1),
        (MARCH, 1, 0),
    ]
