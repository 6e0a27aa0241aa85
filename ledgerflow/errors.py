"""Errors that callers are expected to handle."""


class LedgerError(Exception):
    """Base class for errors caused by the data or the request."""


class PeriodError(LedgerError):
    """A requested period is invalid or falls outside the date range of the data."""


class EmptySummaryError(LedgerError):
    """There is no activity to report."""


class TableError(LedgerError):
    """A table is missing, has an invalid layout, or failed post-write verification."""


class BatchRejectedError(LedgerError):
    """An entire batch was rejected and no changes were applied.

    ``source_rows`` is the batch's record count, or None if reading failed before the records could be counted.
    """

    def __init__(self, reason: str, source_rows: int | None = None):
        super().__init__(reason)
        self.source_rows = source_rows


class IncompleteBatchError(BatchRejectedError):
    """A batch contains ``incomplete_rows`` rows with a null in at least one of the required ``null_columns``."""

    def __init__(self, null_columns: list[str], incomplete_rows: int, source_rows: int):
        super().__init__(
            f"every row needs {' and '.join(null_columns)}; {incomplete_rows} fall short",
            source_rows,
        )
        self.null_columns = null_columns
        self.incomplete_rows = incomplete_rows
