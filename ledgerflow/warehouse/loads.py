"""Feed loading: read a batch, validate every record, then merge the records within the load period."""

import logging
from collections.abc import Iterator, Mapping
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import FEEDS
from ledgerflow.errors import BatchRejectedError
from ledgerflow.functions.periods import ALL_TIME, Period
from ledgerflow.operators import validation
from ledgerflow.operators.facts import MonthRejected
from ledgerflow.runtime import ActionPool
from ledgerflow.sources.archive import ARCHIVED_FEEDS, Archive
from ledgerflow.sources.csv_files import Delivery, with_line_numbers
from ledgerflow.specs import Feed
from ledgerflow.warehouse.database_backed import DatabaseTables
from ledgerflow.warehouse.store import WriteResult, Warehouse

log = logging.getLogger(__name__)

# A rejected batch has no WriteResult. For a partially published batch, the result includes the failed month.
LoadResult = WriteResult | BatchRejectedError
LoadTarget = Warehouse | DatabaseTables

_BATCHES_IN_FLIGHT = 4


def load_file(
    target: LoadTarget,
    feed: Feed,
    path: str,
    period: Period = ALL_TIME,
    loaded_at: datetime | None = None,
) -> WriteResult:
    """Load one CSV feed file into its table.

    Raises BatchRejectedError with the file's first error before writing anything, or MonthRejected if a fact batch
    was only partially published.
    """
    with accepted_file(target.spark, path, feed, period) as batch, target.changing():
        return target.merge(feed.name, batch, loaded_at)


def load_backlog(
    target: LoadTarget,
    table_name: str,
    batches: Mapping[datetime, AbstractContextManager[DataFrame]],
) -> dict[datetime, LoadResult]:
    """Load batches oldest first. ``batches`` maps load times to ``accepted_file`` or ``accepted_records`` contexts.

    Validation doesn't depend on the table, so the next few batches are validated while one is merged. A rejected
    batch is logged and doesn't block later batches.
    """

    def load_batch(loaded_at: datetime, previous_futures: list[Future]) -> LoadResult:
        try:
            with batches[loaded_at] as batch:
                for future in previous_futures:
                    future.result()
                result = target.merge(table_name, batch, loaded_at)
        except BatchRejectedError as error:
            log.warning("%s batch of %s rejected: %s", table_name, loaded_at, error)
            return error
        except MonthRejected as error:
            log.warning("%s", error)
            result = error.receipt
        log.info("%s", result)
        return result

    futures = {}
    with target.changing(), ActionPool(target.spark, _BATCHES_IN_FLIGHT) as pool:
        for loaded_at in sorted(batches):
            futures[loaded_at] = pool.submit(
                load_batch, loaded_at, list(futures.values())
            )
    return {loaded_at: future.result() for loaded_at, future in futures.items()}


def load_archived(
    target: LoadTarget, archive: Archive, table_name: str
) -> dict[datetime, LoadResult]:
    """Load every archived batch of one feed, oldest first."""
    feed = FEEDS[table_name]
    column_mapping = dict(
        zip(ARCHIVED_FEEDS[table_name].headers, feed.headers, strict=True)
    )
    records = archive.records(table_name).withColumnsRenamed(column_mapping)
    batches = {
        batch_at: accepted_records(
            records.filter(F.col("batch_at") == F.lit(batch_at)), feed
        )
        for batch_at, _ in archive.arrivals(table_name)
    }
    return load_backlog(target, table_name, batches)


@contextmanager
def accepted_file(
    spark: SparkSession, path: str, feed: Feed, period: Period = ALL_TIME
) -> Iterator[DataFrame]:
    """Validate a file and yield its typed rows within the period, cached for the duration of the block.

    Most files have one record per line and are read only once. Only the others incur the cost of multiline parsing.
    """
    delivery = Delivery(spark, path, feed)
    if (records := delivery.lines_as_records()) is not None:
        with validation.parse_and_cache(records, feed) as parsed:
            validation_result = validation.validate_batches(
                parsed, feed, period
            ).first()
            if validation_result.sound:
                yield _rows_in_period(parsed, validation_result, feed, period)
                return
            if parsed.filter("misread").isEmpty():
                raise _build_rejection(
                    with_line_numbers(parsed), validation_result, feed, period
                )
    with accepted_records(delivery.numbered_records(), feed, period) as batch:
        yield batch


@contextmanager
def accepted_records(
    records: DataFrame, feed: Feed, period: Period = ALL_TIME
) -> Iterator[DataFrame]:
    """Like ``accepted_file``, for a batch already split into string columns with a ``line`` number."""
    with validation.parse_and_cache(
        records.select("line", *feed.headers), feed
    ) as parsed:
        validation_result = validation.validate_batches(parsed, feed, period).first()
        if not validation_result.sound:
            raise _build_rejection(parsed, validation_result, feed, period)
        yield _rows_in_period(parsed, validation_result, feed, period)


def _build_rejection(
    parsed: DataFrame, validation_result: Row, feed: Feed, period: Period
) -> BatchRejectedError:
    first_errors = validation.first_violations(
        validation.first_violation_candidates(parsed, feed, period)
    )
    return BatchRejectedError(
        first_errors.select(validation.describe_violation()).first()[0],
        validation_result.source_rows,
    )


def _rows_in_period(
    parsed: DataFrame, validation_result: Row, feed: Feed, period: Period
) -> DataFrame:
    if not validation_result.source_rows:
        raise BatchRejectedError("no records after the header", 0)
    if not validation_result.period_rows:
        raise BatchRejectedError(
            f"no records in the period {period}", validation_result.source_rows
        )
    return parsed.filter(validation.in_period(feed, period)).select(*feed.headers)
