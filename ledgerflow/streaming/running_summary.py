"""Incrementally update the monthly summary from a stream of facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.catalog import FACTS
from ledgerflow.functions.money import USD
from ledgerflow.operators.valuation import MEASURES, cut_to_cents
from ledgerflow.runtime import for_each_table, new_scratch_path
from ledgerflow.sources.tables import Tables, TableSource, export_path, union_facts
from ledgerflow.sources.versioned import SnapshotTable
from ledgerflow.streaming.increments import DEFAULT_INCREMENTS, replay_as_stream, start
from ledgerflow.warehouse.report import totals_by
from ledgerflow.warehouse.summary import SUMMARY_KEY, SUMMARY_MONTH, exact_totals


class RunningSummary:
    """Running totals stored at full precision and truncated to cents only on read.

    Each micro-batch is aggregated by the batch code, including its skew handling, and committed as one new table
    version. The version number therefore identifies which micro-batches have already been applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        columns = {
            SUMMARY_MONTH: "date",
            "country": "string",
            **dict.fromkeys(MEASURES.values(), USD),
        }
        self.totals = SnapshotTable(spark, f"{folder}/totals", columns)
        self.checkpoint_dir = f"{folder}/checkpoint"

    def follow(
        self, fact_stream: DataFrame, dimensions: TableSource, every: str | None = None
    ) -> StreamingQuery:
        """Add a stream of facts in the common schema to the totals. Late-arriving facts are never dropped."""

        def update_totals(batch: DataFrame, batch_id: int) -> None:
            if batch_id >= max(self.totals.versions(), default=0):
                combined_totals = exact_totals(batch, dimensions).unionByName(
                    self.totals.read()
                )
                self.totals.replace(totals_by(combined_totals, *SUMMARY_KEY))

        return start(fact_stream, update_totals, self.checkpoint_dir, every=every)

    def read(self) -> DataFrame:
        return cut_to_cents(self.totals.read())


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream the three fact tables into the monthly USD summary and return the result."""
    tables = Tables(spark, data_dir)
    streams = for_each_table(
        spark,
        FACTS,
        lambda spec: replay_as_stream(
            tables[spec.name], export_path(data_dir, spec.name), increments
        ),
    )
    summary = RunningSummary(spark, new_scratch_path(spark, "running-summary"))
    summary.follow(union_facts(streams), tables).awaitTermination()
    return summary.read()
