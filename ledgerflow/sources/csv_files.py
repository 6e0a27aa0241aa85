"""Readers for delivered CSV files. Each file is parsed using its own header, and all values remain strings.

A delivery is a UTF-8 file, or a folder of part files that form one file when read in name order, as produced
by ``split``: only the first has the header. Lines end in LF or CRLF.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.errors import BatchRejectedError
from ledgerflow.runtime import cached, materialize, create_local_df, union_all
from ledgerflow.sources import csv_text
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.versioned import SnapshotTable
from ledgerflow.specs import Feed

log = logging.getLogger(__name__)

_FILE_COLUMNS = {"file_id": "bigint", "feed": "string"}
FILE_KEY = tuple(_FILE_COLUMNS)

_INBOX_PATH_PATTERN = "/feed=([^/]+)/file_id=(-?[0-9]+)/[^/]+$"
_LOGGED_REFUSALS, _LOGGED_CHARS = 20, 300


class Delivery:
    """One delivered file of a feed."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        if not Folder(spark, path).exists():
            raise BatchRejectedError(f"there is no file {path}")
        self.feed = feed
        self._text = _read_text(spark, str(path))
        self._pieces = sorted(self._text.inputFiles())

    def lines_as_records(self) -> DataFrame | None:
        """Read the file in one pass without a shuffle, assuming that each line is one well-formed record.

        Returns None if the header doesn't match. A line that violates the assumption is flagged ``misread`` and has
        only empty fields, so that it fails validation; fall back to ``numbered_records`` for an exact parse.
        Records include their ``block`` and ``position`` for ``with_line_numbers``.
        """
        text = F.col("text")
        first_part, *other_parts = (
            _with_blocks(part).filter(csv_text.is_non_empty(text))
            for part in self._parts()
        )
        first_line = first_part.select(csv_text.split_fields(text)).first()
        if not first_line or sorted(first_line[0]) != sorted(
            self.feed.headers.values()
        ):
            return None

        lines = union_all(
            [first_part.filter(F.monotonically_increasing_id() > 0), *other_parts]
        )
        is_malformed = csv_text.has_unclosed_quote(text) | (
            F.array_size("fields") > len(self.feed.headers)
        )
        records = (
            lines.withColumns(
                {
                    "position": F.monotonically_increasing_id(),
                    "fields": csv_text.split_fields(text),
                }
            )
            .withColumn("misread", is_malformed)
            .select(
                "block",
                "position",
                "misread",
                F.when(~F.col("misread"), F.col("fields")).alias("fields"),
            )
        )
        return csv_text.bind_by_name(records, F.lit(first_line[0]), self.feed.headers)

    def numbered_records(self) -> DataFrame:
        """Return the file's records, numbered in ``line``. Raises BatchRejectedError if the file is malformed."""
        with _ordered_lines(self._text) as lines:
            records = materialize(
                csv_text.assemble_records(lines).select("record_no", "text"),
                "csv-records",
            )
        expected_header = F.lit(list(self.feed.headers.values()))
        file_info = csv_text.with_rejection_reason(
            csv_text.describe_files(records), expected_header
        ).first()
        if file_info.refusal:
            raise BatchRejectedError(file_info.refusal)
        return csv_text.bind_by_name(
            _split_data_records(records), F.lit(file_info.header), self.feed.headers
        )

    @contextmanager
    def physical_lines(self) -> Iterator[DataFrame]:
        """Yield a DataFrame of every physical line, unfiltered, with its ``text`` and its number in ``line``."""
        with _ordered_lines(self._text) as lines:
            yield with_line_numbers(lines, first=1).select("line", "text")

    def _parts(self) -> list[DataFrame]:
        """Return the lines of the part file containing the header, followed by those of any remaining parts."""
        if len(self._pieces) <= 1:
            return [self._text]
        first_path, *other_paths = map(unquote, self._pieces)
        return [
            _read_text(self._text.sparkSession, first_path),
            _read_text(self._text.sparkSession, *other_paths),
        ]


def with_line_numbers(
    records: DataFrame, file_key: Sequence[str] = (), first: int = 2
) -> DataFrame:
    """Number each file's single-line records in ``line``. They must have stayed cached since ``position`` was assigned.

    Positions are consecutive within a block, so each block only needs an offset based on the preceding record count.
    """
    blocks = records.groupBy(*file_key, "block").agg(
        F.count("*").alias("records"), F.max("position").alias("last")
    )
    last_line = (
        F.sum("records").over(Window.partitionBy(*file_key).orderBy("block"))
        + first
        - 1
    )
    offsets = materialize(
        blocks.select(*file_key, "block", (last_line - F.col("last")).alias("shift")),
        "csv-blocks",
    )
    return records.join(offsets, [*file_key, "block"]).withColumn(
        "line", F.col("position") + F.col("shift")
    )


@dataclass(frozen=True)
class Inbox:
    """The files of a folder laid out as ``feed=<name>/file_id=<number>/<file or part files>``.

    ``files`` has one row per file, with its ``header`` and its rejection reason in ``refusal`` (null if well-formed).
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def scan(cls, spark: SparkSession, folder: str, feeds: Collection[Feed]) -> "Inbox":
        """Read the files of the given feeds and validate their structure."""
        if not Folder(spark, folder).exists():
            raise BatchRejectedError(f"there is no folder {folder}")
        feed_filter = F.col("feed").isin([feed.name for feed in feeds])
        raw_lines = _read_text(spark, str(folder))
        paths = raw_lines.inputFiles()
        key_cols = {
            name: (F.col(name) if paths else F.lit(None)).cast(dtype)
            for name, dtype in _FILE_COLUMNS.items()
        }
        records = _materialize_records(
            raw_lines.withColumns(key_cols).filter(feed_filter)
        )

        # Derive file keys from the listing, because empty files produce no rows.
        feed, file_id = (
            F.regexp_extract("path", _INBOX_PATH_PATTERN, group) for group in (1, 2)
        )
        file_keys = (
            create_local_df(spark, zip(paths), "path string")
            .select(file_id.try_cast("bigint"), feed)
            .toDF(*FILE_KEY)
        )
        listed_files = file_keys.filter(feed_filter).distinct()
        file_info = listed_files.join(
            csv_text.describe_files(records, FILE_KEY), list(FILE_KEY), "left"
        )
        files = csv_text.with_rejection_reason(
            file_info, declared_headers(feeds)
        ).select(*FILE_KEY, "header", "refusal")
        return cls(materialize(files, "csv-files"), records)

    def accepted_records(self) -> DataFrame:
        """Return the records of well-formed files, with ``line``, ``fields`` and their file's ``header``."""
        accepted_files = self.files.filter("refusal IS NULL").drop("refusal")
        return _split_data_records(self.records).join(accepted_files, list(FILE_KEY))


def declared_headers(feeds: Collection[Feed]) -> Column:
    """Return a column with the expected header names for each row's ``feed``."""
    entries = (
        F.lit(item)
        for feed in feeds
        for item in (feed.name, list(feed.headers.values()))
    )
    return F.create_map(*entries)[F.col("feed")]


def report_rejected_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the rejection reasons to the ``refused_files`` table in ``output_dir``, and log the first few."""
    table = SnapshotTable(
        files.sparkSession,
        f"{output_dir}/refused_files",
        {**_FILE_COLUMNS, "refusal": "string"},
    )
    table.replace(files.filter("refusal IS NOT NULL"))
    rejected = table.read()
    for row in rejected.select(
        "feed", "file_id", F.left("refusal", F.lit(_LOGGED_CHARS))
    ).take(_LOGGED_REFUSALS):
        log.warning(
            "refused %s file %d: %s (all refusals are in %s)", *row, table.folder.path
        )
    return rejected


def _read_text(spark: SparkSession, *paths: str) -> DataFrame:
    # Splitting only on LF preserves a CR inside a quoted field. The reader drops a leading byte order mark.
    return spark.read.schema("text string").text(list(paths), lineSep="\n")


def _with_blocks(raw_lines: DataFrame) -> DataFrame:
    """Add ``block``, a string key that identifies each input split and sorts by file name, then byte offset."""
    block_start = F.lpad(F.hex("_metadata.file_block_start"), 16, "0")
    return raw_lines.withColumn(
        "block", F.concat_ws("\0", "_metadata.file_name", block_start)
    )


def _ordered_lines(raw_lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Add the ``block`` and ``position`` sort keys. Caching ensures that every later pass sees the same file splits."""
    return cached(
        _with_blocks(raw_lines).withColumn("position", F.monotonically_increasing_id())
    )


def _materialize_records(raw_lines: DataFrame) -> DataFrame:
    """Materialize the numbered records of multiple files. Only files with quoted line breaks are shuffled."""
    with _ordered_lines(raw_lines) as lines:
        unclosed_quote_lines = lines.filter(csv_text.has_unclosed_quote(F.col("text")))
        multiline_files = materialize(
            unclosed_quote_lines.select(*FILE_KEY).distinct(), "csv-files"
        )
        non_empty = lines.filter(csv_text.is_non_empty(F.col("text"))).withColumn(
            "position", F.monotonically_increasing_id()
        )
        numbered = with_line_numbers(
            non_empty.join(multiline_files, list(FILE_KEY), "left_anti"),
            FILE_KEY,
            first=1,
        )
        record_dfs = [numbered.withColumnRenamed("line", "record_no")]
        if not multiline_files.isEmpty():
            record_dfs.append(
                csv_text.assemble_records(
                    lines.join(multiline_files, list(FILE_KEY), "left_semi"), FILE_KEY
                )
            )
        return materialize(
            union_all(df.select(*FILE_KEY, "record_no", "text") for df in record_dfs),
            "csv-records",
        )


def _split_data_records(records: DataFrame) -> DataFrame:
    data_records = records.filter("record_no > 1").withColumnRenamed(
        "record_no", "line"
    )
    return data_records.withColumn("fields", csv_text.split_fields(F.col("text"))).drop(
        "text"
    )
