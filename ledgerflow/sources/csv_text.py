"""Parse lines of CSV text into numbered records and fields, without processing a whole file in a single task.

Spark's CSV reader can't split a file with multiline quoted fields, hides duplicate headers and doesn't distinguish
records with too few fields from those with too many. Feeds are therefore read as plain text and parsed here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.functions.text import matches_fully
from ledgerflow.runtime import materialize, union_all

QUOTE = '"'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'({_OPEN_FIELD}"|[^,]*+),'
_UNFINISHED_RECORD = rf'(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}'
_START_STATES = ("plain", "quoted")


def is_non_empty(line: Column) -> Column:
    """Check whether a line is non-empty, ignoring the carriage return left by a CRLF ending."""
    return ~line.isin("", "\r")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains(QUOTE) & matches_fully(line, _UNFINISHED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2),
            F.lit(QUOTE * 2),
            F.lit(QUOTE),
        )
        return F.when(
            field.startswith(QUOTE) & field.endswith(QUOTE), unescaped
        ).otherwise(field)

    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(record.contains(QUOTE), F.transform(raw_fields, unquote)).otherwise(
        F.split(text, ",")
    )


def format_record(fields: Column) -> Column:
    """Format a string array as a CSV record, with nulls as empty fields. Quote all fields if any needs quoting."""
    needs_quotes = F.array_join(fields, "").rlike(f'[",\r\n{BYTE_ORDER_MARK}]')
    escaped = F.transform(
        fields, lambda field: F.replace(field, F.lit(QUOTE), F.lit(QUOTE * 2))
    )
    quoted = F.concat(F.lit(QUOTE), F.array_join(escaped, '","', ""), F.lit(QUOTE))
    return F.when(needs_quotes, quoted).otherwise(F.array_join(fields, ",", ""))


def bind_by_name(
    records_df: DataFrame, header: Column, header_by_column: Mapping[str, str]
) -> DataFrame:
    """Replace the ``fields`` array with one column per ``header_by_column`` entry, looked up by name in ``header``.

    Fields missing from a short record become empty strings.
    """
    indices = {
        column: F.array_position(header, name).cast("int") - 1
        for column, name in header_by_column.items()
    }
    values = {
        column: F.coalesce(F.get("fields", index), F.lit(""))
        for column, index in indices.items()
    }
    return records_df.withColumns(values).drop("fields")


def assemble_records(lines_df: DataFrame, file_keys: Sequence[str] = ()) -> DataFrame:
    """Assemble physical lines into CSV records, numbered from 1 in each file.

    ``lines_df`` has the ``file_keys`` columns, ``text``, and the ordering columns ``block`` and ``position``. Blocks
    are the unit of parallelism and may start anywhere, even inside quotes. The result has the ``file_keys`` columns,
    ``record_no``, ``first_position``, ``last_position`` and ``text``. Records have no length limit. ``text`` is null
    only when a quote is still open at the end of the file; the lines after that quote are never collected.
    """
    scanned_df = materialize(_scan_blocks(lines_df, file_keys), "csv-lines")
    blocks_df = materialize(_block_start_states(scanned_df, file_keys), "csv-blocks")
    line_state = (
        F.when(F.col("starts_quoted"), F.col("if_quoted"))
        .otherwise(F.col("if_plain"))
        .alias("own")
    )
    resolved_df = scanned_df.join(blocks_df, [*file_keys, "block"]).select(
        "*", line_state
    )
    numbered_df = resolved_df.withColumn(
        "record_no", F.col("records_before") + F.col("own.begun")
    )
    is_multiline = F.col("own.continues") | F.col("own.ends_quoted")

    single_line_df = numbered_df.filter(is_non_empty(F.col("text")) & ~is_multiline)
    position_columns = [
        F.col("position").alias(name) for name in ("first_position", "last_position")
    ]

    is_closed = ~F.col("record_no").eqNullSafe(F.col("unclosed_no"))
    sorted_lines = F.sort_array(
        F.collect_list(F.when(is_closed, F.struct("block", "position", "text")))
    )
    multiline_df = (
        numbered_df.filter(is_multiline)
        .groupBy(*file_keys, "record_no")
        .agg(
            F.min(F.struct("block", "position")).position.alias("first_position"),
            F.max(F.struct("block", "position")).position.alias("last_position"),
            F.when(F.bool_and(is_closed), F.array_join(sorted_lines.text, "\n")).alias(
                "text"
            ),
        )
    )
    return single_line_df.select(
        *file_keys, "record_no", *position_columns, "text"
    ).unionByName(multiline_df)


def describe_files(records_df: DataFrame, file_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per file with its ``header`` names, a ``has_data`` flag and its first malformed records.

    ``first_too_long`` is the number of the first record with more fields than the header, and ``first_unclosed``
    that of the first with an unclosed quote. Each is null if there is no such record.
    """
    field_count = F.array_size(split_fields(F.col("text"))).alias("width")
    counts_df = records_df.groupBy(
        *file_keys,
        field_count,
        F.when(F.col("record_no") == 1, F.col("text")).alias("header"),
    ).agg(F.count("*").alias("records"), F.min("record_no").alias("first_no"))
    files_df = counts_df.groupBy(*file_keys).agg(
        split_fields(F.max("header")).alias("header"),
        (F.sum("records") > 1).alias("has_data"),
        F.min(F.when(F.col("width").isNull(), F.col("first_no"))).alias(
            "first_unclosed"
        ),
        F.collect_list(F.struct("width", "first_no")).alias("widths"),
    )
    too_long = F.filter("widths", lambda entry: entry.width > F.array_size("header"))
    return files_df.withColumn("first_too_long", F.array_min(too_long.first_no)).drop(
        "widths"
    )


def describe_headers(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return one row per file with its ``header`` names and a ``has_data`` flag.

    The first non-empty line is nearly always the complete header, so records are assembled only for files where
    that line has an unclosed quote.
    """
    non_empty = is_non_empty(F.col("text"))
    headers_df = lines_df.groupBy(*file_keys).agg(
        F.min_by("text", F.when(non_empty, F.struct("block", "position"))).alias(
            "opening"
        ),
        (F.count_if(non_empty) > 1).alias("has_data"),
    )
    headers_df = materialize(
        headers_df.withColumn("goes_on", has_unclosed_quote(F.col("opening"))),
        "csv-openings",
    )
    dfs = [
        headers_df.filter("goes_on IS NOT TRUE").withColumn(
            "header", split_fields(F.col("opening"))
        )
    ]
    if not (multiline_df := headers_df.filter("goes_on")).isEmpty():
        dfs.append(
            describe_files(
                assemble_records(
                    lines_df.join(multiline_df, list(file_keys), "left_semi"), file_keys
                ),
                file_keys,
            )
        )
    return union_all(df.select(*file_keys, "header", "has_data") for df in dfs)


def validate_headers(files_df: DataFrame, expected_names: Column) -> DataFrame:
    """Validate each file's ``header`` against the expected names, which must match exactly but in any order.

    Adds the sorted arrays ``repeated_names``, ``missing_names`` and ``extra_names``, and the status in ``verdict``.
    """
    header = F.coalesce("header", F.array().cast("array<string>"))
    duplicates = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    diff_df = files_df.withColumns(
        {
            "repeated_names": F.sort_array(F.array_distinct(duplicates)),
            "missing_names": F.sort_array(F.array_except(expected_names, header)),
            "extra_names": F.sort_array(F.array_except(header, expected_names)),
        }
    )
    status = (
        F.when(F.array_size("repeated_names") > 0, "duplicate_columns")
        .when(
            F.array_size("missing_names") + F.array_size("extra_names") > 0,
            "schema_mismatch",
        )
        .when(F.col("has_data"), "ok")
        .otherwise("no_data")
    )
    return diff_df.withColumn("verdict", status)


def with_rejection_reason(files_df: DataFrame, expected_names: Column) -> DataFrame:
    """Add ``refusal`` to the output of ``describe_files``: the rejection reason, or null if the file is valid."""
    names = {
        kind: F.col(f"{kind}_names").cast("string")
        for kind in ("repeated", "missing", "extra")
    }
    status = F.col("verdict")
    unclosed = F.col("first_unclosed")
    too_long = F.col("first_too_long")
    rejection_reason = (
        F.when(
            status == "duplicate_columns",
            F.format_string("header repeats %s", names["repeated"]),
        )
        .when(
            status == "schema_mismatch",
            F.format_string(
                "header lacks %s and adds %s", names["missing"], names["extra"]
            ),
        )
        .when(status == "no_data", "no records after the header")
        .when(
            too_long.isNotNull(),
            F.format_string("line %d: more fields than the header", too_long),
        )
        .when(
            unclosed.isNotNull(), F.format_string("line %d: unclosed quote", unclosed)
        )
    )
    return validate_headers(files_df, expected_names).select(
        *files_df.columns, rejection_reason.alias("refusal")
    )


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions over a cumulative window.

    ``from_plain`` and ``from_quoted`` indicate whether a row ends inside quotes, given each start state. Adds their
    cumulative equivalents, ``plain_ends_quoted`` and ``quoted_ends_quoted``. A transition preserves the state, toggles
    it, or resets it to a fixed value, so only the last reset and the toggles after it matter.
    """
    from_plain = F.col("from_plain")
    from_quoted = F.col("from_quoted")
    flipped = F.col("flipped")
    parity_df = transitions_df.withColumn(
        "flipped", F.count_if(from_plain & ~from_quoted).over(window) % 2 == 1
    )
    base_state = F.last(
        F.when(from_plain == from_quoted, from_plain != flipped), ignorenulls=True
    ).over(window)
    states = {
        f"{start}_ends_quoted": F.coalesce("settled", F.lit(start == "quoted"))
        != flipped
        for start in _START_STATES
    }
    return parity_df.withColumn("settled", base_state).withColumns(states)


def _scan_blocks(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Scan each block from both possible start states, producing the structs ``if_plain`` and ``if_quoted``.

    Each holds ``continues`` (the line continues a record), ``ends_quoted`` (it ends inside quotes) and ``begun``
    (the running count of records started in the block).
    """
    text = F.col("text")
    running_window = _cumulative_window([*file_keys, "block"], "position")
    transitions_df = lines_df.withColumns(
        {
            "from_plain": has_unclosed_quote(text),
            "from_quoted": ~text.contains(QUOTE)
            | has_unclosed_quote(F.concat(F.lit(QUOTE), text)),
        }
    )
    block_window = Window.partitionBy(*file_keys, "block").orderBy("position")
    lags = {
        f"{start}_continues": F.lag(f"{start}_ends_quoted", 1, start == "quoted")
        for start in _START_STATES
    }
    states_df = _propagate_quote_state(transitions_df, running_window).withColumns(
        {name: lag.over(block_window) for name, lag in lags.items()}
    )

    def build_line_state(start: str) -> Column:
        continues = F.col(f"{start}_continues")
        ends_quoted = F.col(f"{start}_ends_quoted")
        record_count = (
            F.count_if(is_non_empty(text) & ~continues)
            .over(running_window)
            .alias("begun")
        )
        return F.struct(
            continues.alias("continues"), ends_quoted.alias("ends_quoted"), record_count
        ).alias(f"if_{start}")

    return states_df.select(
        *file_keys, "block", "position", "text", *map(build_line_state, _START_STATES)
    )


def _block_start_states(scanned_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return each block's ``starts_quoted`` flag, ``records_before`` offset and its file's ``unclosed_no``, if any.

    Only these summary rows, one per block, are processed sequentially in file order.
    """
    blocks_df = scanned_df.groupBy(*file_keys, "block").agg(
        *(
            F.max_by(f"if_{start}.ends_quoted", "position").alias(f"from_{start}")
            for start in _START_STATES
        ),
        *(
            F.max(f"if_{start}.begun").alias(f"begun_{start}")
            for start in _START_STATES
        ),
    )
    running_window = _cumulative_window(file_keys, "block")
    file_window = Window.partitionBy(*file_keys)
    starts_quoted = F.lag("plain_ends_quoted", 1, False).over(
        file_window.orderBy("block")
    )
    record_count = F.when(F.col("starts_quoted"), F.col("begun_quoted")).otherwise(
        F.col("begun_plain")
    )
    unclosed_at_eof = F.max_by("plain_ends_quoted", "block").over(file_window)
    return (
        _propagate_quote_state(blocks_df, running_window)
        .withColumn("starts_quoted", starts_quoted)
        .select(
            *file_keys,
            "block",
            "starts_quoted",
            (F.sum(record_count).over(running_window) - record_count).alias(
                "records_before"
            ),
            F.when(unclosed_at_eof, F.sum(record_count).over(file_window)).alias(
                "unclosed_no"
            ),
        )
    )
