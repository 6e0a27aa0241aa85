"""Helpers for building small test corpora. All text is synthetic."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = "score threshold spans locator salt digest fingerprint kept row ids n_tokens document _metadata".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pi ro sü ta vo".split()
WORDS = [first + second for first in _SYLLABLES for second in _SYLLABLES]


def random_text(seed: int, num_words: int = 60) -> str:
    rng = Random(seed)
    return "".join(
        rng.choice(WORDS) + rng.choice([" "] * 12 + [", ", ".\n"])
        for _ in range(num_words)
    )


LONG_TEXT = random_text(-1, 220_000)
EDGE_CASE_ROWS = [
    (9001, None, "en"),
    (9002, "", None),
    (9003, " \t\r\n\v\f", "en"),
    (9004, "One", "en"),
    (9005, "🎲 宝箱\N{NO-BREAK SPACE} İß\x00 <|endoftext|> it's\n\n  two  ", "zz"),
    (9006, LONG_TEXT, "en"),
    (9007, random_text(9007), "en"),
    (9007, random_text(9007), "en"),
    (9007, random_text(9008), None),
    (None, random_text(9009), "en"),
    (None, None, None),
]


def make_documents(rows: list[tuple]) -> pa.Table:
    """Build a table from (doc_id, text[, lang]) rows, adding the other corpus columns and ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else "en" for row in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def write_parts(
    folder: Path, table: pa.Table, num_parts: int = 2, prefix: str = "part"
) -> str:
    """Distribute rows round-robin across Parquet part files and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for part in range(num_parts):
        row_indices = pa.array(range(part, len(table), num_parts), pa.int64())
        pq.write_table(table.take(row_indices), folder / f"{prefix}-{part}.parquet")
    return str(folder)


def expected_by_id(rows: list[tuple], reference_fn) -> Counter:
    """Return a multiset with one ``(doc_id, *reference_fn(text))`` tuple per row, treating null text as empty."""
    return Counter((row[0], *reference_fn(row[1] or "")) for row in rows)
