"""The ``monthly_summary`` view: an always up-to-date warehouse summary that persists across sessions.

The summary is materialized by month, with metadata listing the source paths it was computed from. Reads combine the
months that are still valid with stale months recomputed from the source tables. A refresh writes only the stale months.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import EXCHANGE_RATES, FACT_NAMES, FACTS, PLAYERS
from ledgerflow.errors import EmptySummaryError, TableError
from ledgerflow.functions.dates import in_months, month_start
from ledgerflow.runtime import union_all
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.tables import union_facts, versioned_table
from ledgerflow.sources.versioned import parse_partition_month
from ledgerflow.specs import MONTH, DimensionSpec, to_ddl
from ledgerflow.warehouse.summary import (
    SUMMARY,
    SUMMARY_MONTH,
    summarize,
    summarize_months,
    summary_table,
)

# Session config key that records which warehouse backs the summary view.
_SUMMARY_FOLDER_CONF = "spark.ledgerflow.summary.folder"


@dataclass(frozen=True)
class SummaryReceipt:
    """The row count of a published summary and the start dates of its first and last months."""

    summary_rows: int
    period_from: date
    period_to: date

    @classmethod
    def of(cls, summary_df: DataFrame) -> "SummaryReceipt":
        """Build the receipt for a summary. Raises EmptySummaryError if it has no rows."""
        receipt = cls(
            *summary_df.agg(
                F.count("*"), F.min(SUMMARY_MONTH), F.max(SUMMARY_MONTH)
            ).first()
        )
        if not receipt.summary_rows:
            raise EmptySummaryError("no fact has both a player and a rate")
        return receipt


def publish_summary(
    spark: SparkSession, warehouse_folder: str, run_time: datetime | None = None
) -> DataFrame:
    """Materialize the summary and register its view, recomputing only the months changed since the last publish."""
    summary = _StoredSummary(Folder(spark, warehouse_folder))
    summary.refresh(run_time)
    return register_summary_view(summary.current_rows(), warehouse_folder)


def open_summary(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Register a warehouse's published summary as the ``monthly_summary`` temp view, without writing anything.

    The view reflects all loads so far and later loads in this session. Reopen it to see loads from another session.
    """
    summary = _StoredSummary(Folder(spark, warehouse_folder))
    if not summary.table.exists():
        raise TableError(f"{warehouse_folder} has no published summary")
    return register_summary_view(summary.current_rows(), warehouse_folder)


def register_summary_view(
    summary_df: DataFrame, warehouse_folder: str | None = None
) -> DataFrame:
    """Register and return the summary temp view. If a warehouse is given, loads into it refresh the view."""
    spark = summary_df.sparkSession
    summary_df.createOrReplaceTempView(SUMMARY)
    spark.conf.set(
        _SUMMARY_FOLDER_CONF,
        Folder(spark, warehouse_folder).uri() if warehouse_folder else "",
    )
    return spark.table(SUMMARY)


def refresh_summary_view(warehouse: Folder) -> None:
    """Refresh the session's summary view if it is backed by this warehouse."""
    if warehouse.spark.conf.get(_SUMMARY_FOLDER_CONF, None) == warehouse.uri():
        _StoredSummary(warehouse).current_rows().createOrReplaceTempView(SUMMARY)


class _StoredSummary:
    """A point-in-time snapshot of the materialized summary and its five source tables."""

    def __init__(self, warehouse: Folder):
        self.spark = warehouse.spark
        self.table = summary_table(self.spark, warehouse.path)
        self._sources = {
            spec.name: versioned_table(warehouse, spec)
            for spec in (*FACTS, PLAYERS, EXCHANGE_RATES)
        }
        self._now = {
            name: table.current_paths() for name, table in self._sources.items()
        }
        self._then = next(map(self.table.note, self.table.versions()[-1:]), {})

    def __getitem__(self, name: str) -> DataFrame:
        return self._sources[name].read()

    def current_rows(self) -> DataFrame:
        """Return the up-to-date summary, recomputing stale months.

        A dimension change invalidates all months until the next refresh, as finding the affected ones takes a Spark job.
        """
        if self._changed(PLAYERS) or self._changed(EXCHANGE_RATES):
            return summarize(self)
        if not (stale_months := self._reloaded_months()):
            return self.table.read()
        unchanged_df = self.table.read().filter(~in_months(SUMMARY_MONTH, stale_months))
        return unchanged_df.unionByName(
            summarize_months(stale_months, union_facts(self), self)
        )

    def refresh(self, run_time: datetime | None) -> None:
        if self._then == self._now:
            return
        stale_months = (
            self._reloaded_months() | self._restated_months()
            if self._can_compare()
            else None
        )
        if stale_months is None:
            summary_df = summarize(self)
        else:
            summary_df = (
                summarize_months(stale_months, union_facts(self), self)
                if stale_months
                else self.table.empty()
            )
        with self.table.stage(summary_df, run_time) as staging:
            staging.add_note(**self._now)
            self.table.publish(staging, stale_months)
        self._then = self._now

    def _changed(self, spec: DimensionSpec) -> bool:
        return self._then.get(spec.name) != self._now[spec.name]

    def _can_compare(self) -> bool:
        """Return whether the dimension versions used for the stored summary are known and have not expired."""
        previous_paths = (
            self._then.get(spec.name) for spec in (PLAYERS, EXCHANGE_RATES)
        )
        return all(
            paths and Folder(self.spark, paths[0]).exists() for paths in previous_paths
        )

    def _reloaded_months(self) -> set[date]:
        return {
            parse_partition_month(path)
            for name in FACT_NAMES
            for path in set(self._now[name]) ^ set(self._then[name])
        }

    def _restated_months(self) -> set[date]:
        """Return months with changed rates, or with facts for players who were added, removed or changed country."""
        month_dfs = []
        if self._changed(EXCHANGE_RATES):
            changed_rates_df = self._differences(
                EXCHANGE_RATES, *EXCHANGE_RATES.columns
            )
            month_dfs.append(
                changed_rates_df.select(month_start("rate_date").alias(MONTH))
            )
        if self._changed(PLAYERS):
            changed_players_df = self._differences(PLAYERS, "id", "country").selectExpr(
                "id AS player_id"
            )
            player_months_df = union_facts(self).select("player_id", MONTH).distinct()
            month_dfs.append(
                player_months_df.join(
                    changed_players_df, "player_id", "left_semi"
                ).select(MONTH)
            )
        return (
            set(union_all(month_dfs).agg(F.collect_set(MONTH)).first()[0])
            if month_dfs
            else set()
        )

    def _differences(self, spec: DimensionSpec, *columns: str) -> DataFrame:
        previous_df = self.spark.read.schema(to_ddl(spec.columns)).parquet(
            *self._then[spec.name]
        )
        signed_df = previous_df.selectExpr(*columns, "-1 AS sign").union(
            self[spec.name].selectExpr(*columns, "1")
        )
        return (
            signed_df.groupBy(*columns)
            .agg(F.sum("sign").alias("balance"))
            .filter("balance <> 0")
        )
