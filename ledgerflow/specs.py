"""Declarative table and feed specs. All loaders and checks are driven entirely by these."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import ClassVar

from ledgerflow.functions.rules import FieldRule

MONTH = "event_month"
LOADED_AT = "loaded_at"
UPDATED_AT = "updated_at"
VERSION = "table_version"

# Columns that the loaders add to a table's rows, and that the readers add to a feed's records.
_RESERVED_TABLE_COLUMNS = {
    MONTH,
    LOADED_AT,
    VERSION,
    "stored_row",
    "in_batch",
    "change_kind",
    "changed_columns",
}
_RESERVED_FEED_COLUMNS = {"line", "raw", "block", "position", "fields", "misread"}

# Column names and their Spark SQL types, in table order.
Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` must match a row of ``parent``. ``parent_columns`` need not be unique, and nulls never match.

    Columns of different types are compared as strings, so "007" doesn't match 7.
    ``name`` identifies the referenced entity, such as "player", and appears in validation results and check names.
    """

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ("id",)

    @property
    def check_name(self) -> str:
        return f"{self.name}_exists"


@dataclass(frozen=True)
class Check:
    """A SQL condition that must be true for every row."""

    name: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """A unique constraint on a SQL expression. Nulls don't count as duplicates."""

    name: str
    expression: str


@dataclass(frozen=True, eq=False)
class DimensionSpec:
    """A keyed dimension table. Upserts overwrite its ``mutable`` columns; the others keep their initial values."""

    name: str
    columns: Columns
    key: tuple[str, ...]
    mutable: tuple[str, ...]
    checks: tuple[Check, ...] = ()
    uniques: tuple[Unique, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __post_init__(self):
        referenced = (*self.key, *self.mutable, *_foreign_key_columns(self))
        _check_names(
            self.name, self.columns, referenced, {*_RESERVED_TABLE_COLUMNS, UPDATED_AT}
        )
        if not self.key or set(self.key) & set(self.mutable):
            raise ValueError(
                f"{self.name} needs a key, and no key column can be mutable"
            )

    @property
    def stored_columns(self) -> Columns:
        return {**self.columns, LOADED_AT: "timestamp", UPDATED_AT: "timestamp"}

    @property
    def constraint_names(self) -> list[str]:
        return [rule.name for rule in (*self.checks, *self.uniques)] + [
            key.check_name for key in self.foreign_keys
        ]


@dataclass(frozen=True, eq=False)
class FactSpec:
    """A fact table of events with an id and a date, partitioned by month. ``sort_key`` defaults to (date, id).

    A batch with a null id, a null date or a null in a ``required`` column is rejected.
    """

    name: str
    columns: Columns
    date_column: str
    id_column: str = "id"
    sort_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    required: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.sort_key:
            object.__setattr__(self, "sort_key", (self.date_column, self.id_column))
        referenced = (
            self.id_column,
            self.date_column,
            *self.sort_key,
            *self.required,
            *_foreign_key_columns(self),
        )
        _check_names(self.name, self.columns, referenced, _RESERVED_TABLE_COLUMNS)
        if self.columns[self.date_column].lower() != "date":
            raise ValueError(
                f"{self.name}.{self.date_column} must be declared as a date"
            )

    @property
    def key(self) -> tuple[str, ...]:
        return (self.id_column,)

    @property
    def stored_columns(self) -> Columns:
        return {**self.columns, LOADED_AT: "timestamp"}


TableSpec = DimensionSpec | FactSpec


@dataclass(frozen=True)
class Field:
    """A feed column and its validation rule. ``header`` is its name in source files, if different."""

    problem: ClassVar[str] = "invalid"

    column: str
    rule: FieldRule
    header: str | None = None


@dataclass(frozen=True)
class UniqueInBatch:
    """A parsed value must be unique within the batch, or within each group of the ``per`` columns."""

    problem: ClassVar[str] = "repeated"

    column: str
    per: tuple[str, ...] = ()
    caseless: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.per, self.column)


@dataclass(frozen=True)
class Feed:
    """A CSV feed that is loaded into the table ``name``.

    The order of ``checks`` determines which error is reported for an invalid record. If the feed has a
    ``period_column``, checks listed after that column's check apply only to records within the load period.
    """

    name: str
    file_name: str
    checks: tuple[Field | UniqueInBatch, ...]
    period_column: str | None = None

    def __post_init__(self):
        referenced = [column for check in self.no_repeats for column in check.columns]
        _check_names(
            self.name,
            self.headers,
            filter(None, [*referenced, self.period_column]),
            _RESERVED_FEED_COLUMNS,
        )

    @property
    def fields(self) -> list[Field]:
        return [check for check in self.checks if isinstance(check, Field)]

    @property
    def no_repeats(self) -> list[UniqueInBatch]:
        return [check for check in self.checks if isinstance(check, UniqueInBatch)]

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from column name to its header in the source file."""
        return {field.column: field.header or field.column for field in self.fields}

    def fields_named(self, *columns: str) -> list[Field]:
        fields_by_name = {field.column: field for field in self.fields}
        return [fields_by_name[column] for column in columns]

    def skips_outside_period(self, check: Field | UniqueInBatch) -> bool:
        preceding_checks = self.checks[: self.checks.index(check)]
        return any(
            isinstance(other, Field) and other.column == self.period_column
            for other in preceding_checks
        )

    def renamed(self, old: str, new: str) -> "Feed":
        """Return a copy of the feed with column ``old`` renamed to ``new``, keeping its source header."""

        def rename(check: Field | UniqueInBatch) -> Field | UniqueInBatch:
            if isinstance(check, UniqueInBatch):
                *group_columns, column = (
                    new if name == old else name for name in check.columns
                )
                return replace(check, column=column, per=tuple(group_columns))
            return (
                replace(check, column=new, header=check.header or old)
                if check.column == old
                else check
            )

        period_column = new if self.period_column == old else self.period_column
        return replace(
            self, checks=tuple(map(rename, self.checks)), period_column=period_column
        )


def _foreign_key_columns(spec: TableSpec) -> list[str]:
    return [column for key in spec.foreign_keys for column in key.columns]


def _check_names(
    table: str, declared: Collection[str], referenced: Iterable[str], reserved: set[str]
) -> None:
    if undeclared := sorted(set(referenced).difference(declared)):
        raise ValueError(f"{table} doesn't declare {', '.join(undeclared)}")
    if conflicts := sorted(reserved.intersection(declared)):
        raise ValueError(
            f"{table} can't have a column named {', '.join(conflicts)}, which loading adds itself"
        )
