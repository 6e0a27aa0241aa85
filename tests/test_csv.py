"""Tests for reading delivered CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from ledgerflow.catalog import FEEDS
from ledgerflow.errors import BatchRejectedError
from ledgerflow.runtime import cached, create_local_df
from ledgerflow.sources import archive, csv_text
from ledgerflow.sources.csv_files import Delivery, Inbox, with_line_numbers
from ledgerflow.warehouse.loads import accepted_file
from tests.support.results import as_multiset

PROVIDERS = FEEDS["providers"]


def read_accepted_providers(spark, path) -> dict[int, str]:
    with accepted_file(spark, path, PROVIDERS) as accepted_df:
        return dict(accepted_df.collect())


def write(path, text: str):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def write_part_files(folder, text: str, lines_per_part: int):
    lines = [line + "\n" for line in text.split("\n")]
    for start in range(0, len(lines), lines_per_part):
        write(
            folder / f"piece {start:05}", "".join(lines[start : start + lines_per_part])
        )
    return folder


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("id,provider_name\n1,Acme", ["Acme"]),
        (
            '\N{BYTE ORDER MARK}"provider_name",id\r\nAcme,1\r\n\r\n"B, ""Inc""",2\r\n',
            ["Acme", 'B, "Inc"'],
        ),
        ('\n\nid,provider_name\n1,The "Best" One\n', ['The "Best" One']),
        ('id,provider_name\n"1",12" Slots\n2,7" Dice\n', ['12" Slots', '7" Dice']),
        ('id,provider_name\n"1","Ends in ""\n"""\n', ['Ends in "\n"']),
        (
            'id,provider_name\r\n1,"Two\r\n\r\nLines"\r\n2,back\\slash\r\n',
            ["Two\r\n\r\nLines", "back\\slash"],
        ),
        (
            'id,provider_name\n1,12" Slots\n2,"Two\nLines"\n',
            ['12" Slots', "Two\nLines"],
        ),
        ('id,provider_name\n1,"Looks like\n2,a record"\n', ["Looks like\n2,a record"]),
    ],
)
def test_parses_valid_files(spark, tmp_path, text, names):
    assert read_accepted_providers(spark, write(tmp_path / "a feed.csv", text)) == dict(
        enumerate(names, start=1)
    )


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("", r"header lacks \[id, provider_name\]"),
        ("id\n1\n", r"header lacks \[provider_name\]"),
        ("id,provider_name,note\n1,A,x\n", r"adds \[note\]"),
        ("ID,provider_name\n1,A\n", r"lacks \[id\] and adds \[ID\]"),
        ("id,id,note\n1,1,x\n", r"header repeats \[id\]"),
        ("id,provider_name\n\n", "no records after the header"),
        ("id,provider_name\nbad,A\n\n2,B,\n", "line 3: more fields than the header"),
        ('id,provider_name\n1,A\n2,"B\n3,C\n', "line 3: unclosed quote"),
        (
            "id,provider_name\n1,A\n\n2\n",
            "line 3, column provider_name: value is required",
        ),
        ("id,provider_name\n1,A\n  \n", "line 3, column id: expected integer"),
        (
            "id,provider_name\n1,A\nid,provider_name\n",
            "line 3, column id: expected integer",
        ),
        ('id,provider_name\n1,"A\nB"\n+01,C\n', "line 3, column id: repeats line 2"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, text, reason):
    with pytest.raises(BatchRejectedError, match=reason):
        read_accepted_providers(spark, write(tmp_path / "feed.csv", text))


def test_missing_file_or_folder_raises(spark, tmp_path):
    with pytest.raises(BatchRejectedError, match="there is no file"):
        read_accepted_providers(spark, tmp_path / "absent.csv")
    with pytest.raises(BatchRejectedError, match="there is no folder"):
        Inbox.scan(spark, tmp_path / "absent", [PROVIDERS])


def test_parses_long_field_with_many_escaped_quotes(spark, tmp_path):
    quoted = '"' + 'a"",' * 50_000 + '"'
    assert read_accepted_providers(
        spark, write(tmp_path / "feed.csv", f"id,provider_name\n1,{quoted}")
    ) == {1: 'a",' * 50_000}


def test_reads_gzip_file(spark, tmp_path):
    (tmp_path / "feed.csv.gz").write_bytes(gzip.compress(b"id,provider_name\n1,Acme\n"))
    assert read_accepted_providers(spark, tmp_path / "feed.csv.gz") == {1: "Acme"}


@pytest.mark.parametrize("in_pieces", [False, True])
def test_records_are_independent_of_input_splits(spark, tmp_path, settings, in_pieces):
    rng = Random(0)
    records = [
        (str(n), "".join(rng.choices(["name ", ",", '"', "\n"], k=rng.randrange(90))))
        for n in range(40)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [("id", "provider_name"), *records]
    )
    path = (
        write_part_files(tmp_path, buffer.getvalue(), 70)
        if in_pieces
        else write(tmp_path / "f.csv", buffer.getvalue())
    )

    settings({"spark.sql.files.maxPartitionBytes": "100"})
    actual_df = Delivery(spark, path, PROVIDERS).numbered_records()
    assert as_multiset(actual_df) == as_multiset(
        (line, *record) for line, record in enumerate(records, start=2)
    )


@pytest.mark.parametrize("in_pieces", [False, True])
def test_first_error_line_number_is_correct_across_splits(
    spark, tmp_path, settings, in_pieces
):
    def write_and_read(name: str, ids: list) -> dict:
        text = "id,provider_name\n" + "".join(
            f"{value},Name {n}\n" + "\n" * (n % 3) for n, value in enumerate(ids)
        )
        path = tmp_path / name
        return read_accepted_providers(
            spark, write_part_files(path, text, 150) if in_pieces else write(path, text)
        )

    settings({"spark.sql.files.maxPartitionBytes": "500"})
    ids = list(range(2, 300))
    assert sorted(write_and_read("sound", ids)) == ids
    with pytest.raises(
        BatchRejectedError, match="line 202, column id: repeats line 77"
    ):
        write_and_read("broken", [*ids[:200], 77, *ids[200:], "bad"])


def test_line_numbers_are_stable_after_cached_block_loss(spark, tmp_path, settings):
    path = write(
        tmp_path / "feed.csv",
        "id,provider_name\n" + "".join(f"{n},Name {n}\n" for n in range(2, 200)),
    )
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    with cached(Delivery(spark, path, PROVIDERS).lines_as_records()) as records_df:
        records_df.count()
        # Simulate executor loss: drop the cached blocks and change how the file would be split on recomputation.
        java_context = spark.sparkContext._jsc
        for rdd_id in java_context.getPersistentRDDs():
            java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        settings({"spark.sql.files.maxPartitionBytes": "700"})
        assert as_multiset(
            with_line_numbers(records_df).select("line", "id")
        ) == as_multiset((n, str(n)) for n in range(2, 200))


def test_assembles_long_fields_but_not_unclosed_fields_at_any_block_size(spark):
    long_record = "\n".join(['1,"opens', *["filler " * 100_000] * 100, 'closes"'])
    lines = ["a,b", *long_record.split("\n"), '2,"never', "x", "closed"]
    lines_df = create_local_df(spark, enumerate(lines), "position int, text string")
    for lines_per_block in (1, 1000):
        records_df = csv_text.assemble_records(
            lines_df.selectExpr("*", f"position DIV {lines_per_block} AS block")
        )
        assert dict(records_df.selectExpr("record_no", "length(text)").collect()) == {
            1: 3,
            2: len(long_record),
            3: None,
        }


def test_quote_starts_quoting_only_at_field_start(spark):
    rows, expected = [], []
    for file_id in range(150):
        lines = "".join(
            Random(file_id).choices(['"', '"', ",", "a", "\n"], k=80)
        ).split("\n")
        rows += [
            (file_id, n // (1 + file_id % 5), n, line)
            for n, line in enumerate(lines, start=1)
        ]
        reader = csv.reader(line + "\n" for line in lines)
        expected += [
            (file_id, record_no, reader.line_num)
            for record_no, _ in enumerate(filter(None, reader), start=1)
        ]
    lines = create_local_df(
        spark, rows, "file_id int, block int, position int, text string"
    )
    records_df = csv_text.assemble_records(lines, ["file_id"])
    assert as_multiset(
        records_df.select("file_id", "record_no", "last_position")
    ) == as_multiset(expected)


def test_inbox_reports_every_file(spark, tmp_path):
    file_contents = ["provider_name,id\nAcme,1\n", "", "id,provider_name\n1,A,B\n"]
    for file_id, text in enumerate(file_contents):
        write(tmp_path / f"feed=providers/file_id={file_id}/delivery.csv", text)
    write(tmp_path / "feed=games/file_id=9/delivery.csv", "not asked for")

    inbox = Inbox.scan(spark, tmp_path, [PROVIDERS])
    assert dict(inbox.files.select("file_id", "refusal").collect()) == {
        0: None,
        1: "header lacks [id, provider_name] and adds []",
        2: "line 2: more fields than the header",
    }
    assert inbox.accepted_records().select("file_id", "line", "fields").collect() == [
        (0, 2, ["Acme", "1"])
    ]


def test_large_archived_files_are_restored_as_ordered_part_files(
    spark, odd_dir, settings, monkeypatch
):
    def restore_and_scan():
        folder = archive.Archive(spark, odd_dir).restore_inbox(["games"])
        return as_multiset(Inbox.scan(spark, folder, [FEEDS["games"]]).records), len(
            spark.read.text(folder).inputFiles()
        )

    unsplit_records, file_count = restore_and_scan()
    monkeypatch.setattr(archive, "_LINES_PER_PIECE", 2)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    split_records, part_count = restore_and_scan()
    assert part_count > file_count and split_records == unsplit_records
