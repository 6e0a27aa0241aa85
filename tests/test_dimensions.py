from datetime import UTC, datetime

import pytest

from ledgerflow.errors import BatchRejectedError
from ledgerflow.operators.dimensions import add_audit_columns
from ledgerflow.plans.quality.integrity import table_constraints
from ledgerflow.runtime import create_local_df
from ledgerflow.sources.versioned import SnapshotTable
from ledgerflow.specs import Check, DimensionSpec, ForeignKey, Unique, to_ddl
from ledgerflow.warehouse.declared import load_batches
from ledgerflow.warehouse.store import Warehouse
from tests.support.datasets import write_tables
from tests.support.results import as_tuples

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 6, day, tzinfo=UTC) for day in (2, 3, 4))
SHOPS = DimensionSpec(
    "shops",
    {"id": "bigint", "name": "string", "city_id": "bigint"},
    key=("id",),
    mutable=("name",),
    checks=(Check("id_positive", "id > 0"),),
    uniques=(Unique("name_unique", "name"),),
    foreign_keys=(ForeignKey("city", ("city_id",), "cities"),),
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path, [SHOPS], outside={"cities": spark.range(10)})


def load(warehouse, batch_at, *rows) -> tuple[int, int, int]:
    result = warehouse.load(
        "shops", create_local_df(warehouse.spark, rows, to_ddl(SHOPS.columns)), batch_at
    )
    assert result.source_rows == len(rows)
    return result.inserted_rows, result.updated_rows, result.unchanged_rows


def test_upsert_writes_only_new_and_changed_rows(warehouse):
    assert load(
        warehouse,
        MONDAY,
        (1, "north", 1),
        (2, "south", 1),
        (3, None, None),
        (4, "west", 1),
    ) == (4, 0, 0)
    assert load(
        warehouse, TUESDAY, (1, "North", 2), (2, "south", 2), (3, None, 2), (5, None, 2)
    ) == (1, 1, 2)
    assert sorted(as_tuples(warehouse["shops"])) == [
        (1, "North", 1, MONDAY, TUESDAY),
        (2, "south", 1, MONDAY, MONDAY),
        (3, None, None, MONDAY, MONDAY),
        (4, "west", 1, MONDAY, MONDAY),
        (5, None, 2, TUESDAY, TUESDAY),
    ]


def test_reloading_batch_creates_no_new_version(warehouse):
    load(warehouse, MONDAY, (1, "north", 1), (2, "south", 1))
    assert load(warehouse, TUESDAY, (1, "north", 1), (2, "south", 1)) == (0, 0, 2)
    assert warehouse.table("shops").history.names() == ["table_version=1"]


def test_unique_constraint_allows_swapping_values(warehouse):
    load(warehouse, MONDAY, (1, "north", 1), (2, "south", 1))
    assert load(warehouse, TUESDAY, (1, "south", 1), (2, "north", 1)) == (0, 2, 0)


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([(2, "south", 1), (-3, "east", 1)], r"id_positive \(1 rows\)"),
        ([(2, "north", 1)], r"name_unique \(2 rows\)"),
        ([(2, "south", 99)], "city_exists"),
        ([(2, "south", 1), (2, "south", 1)], "repeat a key"),
        ([(None, "south", 1)], "every row needs id"),
        ([], "no rows"),
    ],
)
def test_invalid_batch_leaves_table_unchanged(warehouse, rows, reason):
    load(warehouse, MONDAY, (1, "north", 1))
    with pytest.raises(BatchRejectedError, match=reason):
        load(warehouse, TUESDAY, *rows)
    assert warehouse.table("shops").history.names() == ["table_version=1"]


def test_invalid_imported_row_does_not_block_later_loads(spark, warehouse):
    imported_df = create_local_df(
        spark, [(-1, "north", 99, MONDAY, MONDAY)], to_ddl(SHOPS.stored_columns)
    )
    warehouse.import_tables({"shops": imported_df})
    assert load(warehouse, TUESDAY, (2, "south", 1)) == (1, 0, 0)


def test_rejects_batch_with_schema_mismatch(spark, warehouse):
    with pytest.raises(BatchRejectedError, match="shops takes"):
        warehouse.load("shops", spark.range(1))


def test_batches_load_oldest_first(spark, warehouse):
    rows = [(1, "late", 2, WEDNESDAY), (1, "early", 1, MONDAY)]
    load_batches(
        warehouse,
        "shops",
        create_local_df(spark, rows, f"{to_ddl(SHOPS.columns)}, batch_at timestamp"),
    )
    assert as_tuples(warehouse["shops"]) == [(1, "late", 1, MONDAY, WEDNESDAY)]


def test_load_adds_missing_audit_columns_to_legacy_table(spark, warehouse, tmp_path):
    legacy_schema = {**SHOPS.columns, "loaded_at": "timestamp"}
    SnapshotTable(spark, f"{tmp_path}/shops", legacy_schema).replace(
        create_local_df(spark, [(1, "north", 1, MONDAY)], to_ddl(legacy_schema))
    )
    assert load(warehouse, TUESDAY, (1, "north", 1)) == (0, 0, 1)
    assert add_audit_columns(warehouse.table("shops"), WEDNESDAY) == []
    assert as_tuples(warehouse["shops"]) == [(1, "north", 1, MONDAY, TUESDAY)]
    assert warehouse.table("shops").versions() == [1, 2]


def test_rejects_invalid_dimension_specs():
    with pytest.raises(ValueError, match="doesn't declare name"):
        DimensionSpec("shops", {"id": "bigint"}, key=("id",), mutable=("name",))
    with pytest.raises(ValueError, match="column named updated_at"):
        DimensionSpec(
            "shops", {"id": "bigint", "updated_at": "date"}, key=("id",), mutable=()
        )
    with pytest.raises(ValueError, match="no key column can be mutable"):
        DimensionSpec("shops", {"id": "bigint"}, key=("id",), mutable=("id",))


def test_constraints_are_reported_when_merge_result_is_empty(spark, tmp_path):
    folder = write_tables(
        tmp_path, catalog_feed=[{"batch_at": MONDAY, "feed": "providers", "line": 2}]
    )
    assert sorted(as_tuples(table_constraints(spark, folder))) == [
        ("providers", MONDAY, "name_not_blank", 0, 0),
        ("providers", MONDAY, "name_unique", 0, 0),
    ]
