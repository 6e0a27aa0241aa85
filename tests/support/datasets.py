"""Builders for small test datasets. All names and corrupted values are synthetic."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow.catalog import FACTS, FEEDS, TABLES
from ledgerflow.sources.archive import SCHEMAS

STORED_AT = datetime(2025, 7, 2, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}
_COLUMNS = {
    **{name: spec.stored_columns for name, spec in TABLES.items()},
    **{
        name: dict(column.split() for column in schema.split(", "))
        for name, schema in SCHEMAS.items()
    },
}
_DEFAULTS = {
    "player_id": 1,
    "provider_id": 1,
    "game_id": 1,
    "game_name": "Game",
    "amount": "1.00",
    "currency": "USD",
    "rate_to_usd": "1",
    "registration_date": "2020-01-01",
    "registration_type": "standard",
    "country": "DE",
    "loaded_at": STORED_AT,
    "updated_at": STORED_AT,
}

_NAMES = (
    "Acme",
    'Big, "Bold" Games',
    "Straße",
    "Two\nLines",
    "Игры 宝箱 🎲",
    "ΟΔΟΣ",
    "x" * 255,
    "a\r\nb",
    "Plain",
)
_AMOUNTS = (
    "0.01",
    "1.00",
    "2.00",
    "7.35",
    "19.99",
    "450.50",
    "8999999.99",
    "9000000.01",
    "9999999999999999.99",
)
_RATES = (
    "0.000001",
    "0.912345",
    "1",
    "3",
    "78.500001",
    "24626.536840",
    "999999999999.999999",
)
_BAD_TEXT = (
    None,
    "",
    " ",
    "0",
    "-1",
    "1.0",
    "1e3",
    "1.500",
    "100e-3",
    "1e16",
    "NaN",
    "-Inf",
    "1e999999999999",
    "9" * 40,
    "5d",
    "4294967296",
    "2025",
    "2025-02-29",
    "0000-01-05",
    "2025-06-05T10",
    "JPY",
    "U1",
    "ß",
    '"',
    "١٢",
    "y" * 256,
)
_PADDING = ("", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}", "\n")


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty, and catalog tables use defaults for missing columns."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in _COLUMNS.items():
        records = [
            {**(_DEFAULTS if name in TABLES else {}), **row}
            for row in rows.get(name, [])
        ]
        arrays = {
            column: pa.array(
                [_coerce_value(row.get(column), data_type) for row in records],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in columns.items()
        }
        pq.write_table(pa.table(arrays), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with extreme and negative amounts, duplicates, orphans, gaps, mixed formats and malformed CSV."""
    return _EdgeCaseTableGenerator(Random(seed)).build()


def _coerce_value(value, data_type: str):
    if isinstance(value, str) and data_type == "date":
        return date.fromisoformat(value)
    return (
        Decimal(value)
        if value is not None and data_type.startswith("decimal")
        else value
    )


class _EdgeCaseTableGenerator:
    EARLY_DAYS = [
        date(2023, 11, 3),
        *(date(2024, 1, 25) + timedelta(days=n) for n in range(12)),
        date(2024, 12, 31),
    ]
    RECENT_DAYS = [
        date(2025, month, day) for month in (3, 4, 5, 6) for day in (1, 10, 20, 30)
    ] + [date(2025, 7, 4)]
    ARRIVALS = [
        STORED_AT + timedelta(days=day, hours=hour)
        for day, hour in ((1, 0), (2, 0), (2, 22), (3, 0), (4, 0))
    ]

    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice

    def build(self) -> dict[str, list[dict]]:
        currencies = ("USD", "EUR", "RUB")
        rate_keys = [
            (day, code)
            for day in self.EARLY_DAYS
            for code in currencies
            if self.random.random() < 0.7
        ]
        rate_keys += [(day, code) for day in self.RECENT_DAYS for code in currencies]
        tables = {
            "providers": [
                {"id": n + 1, "provider_name": name}
                for n, name in enumerate(_NAMES[:4])
            ],
            "games": [
                {"id": n, "game_name": self.pick(_NAMES), "provider_id": n % 4 + 1}
                for n in range(1, 16)
            ],
            "players": [self.player(n) for n in range(1, 15)],
            "exchange_rates": [
                {"rate_date": day, "currency": code, "rate_to_usd": self.pick(_RATES)}
                for day, code in rate_keys
            ],
            **{spec.name: self.stored_facts(spec.date_column) for spec in FACTS},
            "csv_lines": [
                line for file_id in range(1, 41) for line in self.csv_file(file_id)
            ],
        }
        for rate_row, invalid_rate in zip(tables["exchange_rates"], ("0", "-1.5")):
            rate_row["rate_to_usd"] = invalid_rate
        for batch_at in self.ARRIVALS:
            for table, records in self.delivery(batch_at):
                tables.setdefault(table, []).extend(records)
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def player(self, player_id: int) -> dict:
        return {
            "id": player_id,
            "registration_date": self.pick(
                [date(1582, 10, 10), date(2024, 1, 31), date(2025, 4, 10)]
            ),
            "registration_type": self.pick(["standard", "vip"]),
            "country": self.pick(["DE", "DE", "UK", "РУ"]),
        }

    def fact(self, fact_id: int, date_column: str) -> dict:
        """Generate a valid fact row. Its month is derived from its ID, so redelivery never changes its partition."""
        month = self.RECENT_DAYS[fact_id % len(self.RECENT_DAYS)].month
        return {
            "id": fact_id,
            "player_id": self.pick([1, 1, 1, *range(1, 13)]),
            date_column: self.pick(
                [day for day in self.RECENT_DAYS if day.month == month]
            ),
            "provider_id": self.pick([1, 1, 2]),
            "game_id": self.random.randint(1, 13),
            "amount": self.pick(_AMOUNTS),
            "currency": self.pick(["USD", "USD", "EUR", "RUB"]),
        }

    def stored_facts(self, date_column: str) -> list[dict]:
        anomalies = [
            {},
            {},
            {"player_id": -5},
            {"player_id": 2**63 - 1},
            {"provider_id": 77},
            {"game_id": 88},
            {"currency": "usd"},
            {"currency": ""},
            {"amount": "-7.35"},
            {"amount": "0.00"},
            {"amount": "-9999999999999999.99"},
        ]
        rows = [self.fact(n, date_column) for n in range(1, 120)]
        for n in range(200, 300):
            rows.append(
                {
                    **self.fact(n, date_column),
                    date_column: self.pick(self.EARLY_DAYS),
                    **self.pick(anomalies),
                }
            )
        earlier_loaded_at = STORED_AT.replace(month=3)
        duplicate_overrides = [
            {},
            {"amount": "3.33"},
            {"provider_id": 3},
            {"player_id": 9},
            {"loaded_at": earlier_loaded_at},
        ]
        rows += [
            {**self.pick(rows), **self.pick(duplicate_overrides)} for _ in range(60)
        ]
        return rows + [rows[0]] * 30

    def delivery(self, batch_at: datetime) -> list[tuple[str, list[dict]]]:
        def sample_ids(stop: int, count: int) -> list[int]:
            return self.random.sample(range(1, stop), count)

        game_names = self.random.sample(_NAMES, 3)
        provider_names = {
            n: _NAMES[n - 1] + self.pick(["", " Ltd"]) for n in sample_ids(7, 3)
        }
        if self.random.random() < 0.15:
            provider_names[9] = self.pick(["Acme", "STRASSE", "οδοσ"])
        providers = [
            {"id": n, "entry_name": name} for n, name in provider_names.items()
        ]
        provider_ids = [1, 2, 3, 4] * 5 + [5]
        games = [
            {"id": n, "entry_name": name, "provider_id": self.pick(provider_ids)}
            for n, name in zip(sample_ids(19, 3), game_names)
        ]
        rates = [
            {
                "rate_date": day,
                "currency": self.pick(["USD", "gbp", "руб"]),
                "rate_to_usd": self.pick(_RATES),
            }
            for day in self.random.sample(self.EARLY_DAYS + self.RECENT_DAYS, 15)
        ]
        batches = [
            (
                "catalog_feed",
                self.batch(providers, 0.1, batch_at=batch_at, feed="providers"),
            ),
            ("catalog_feed", self.batch(games, 0.1, batch_at=batch_at, feed="games")),
            (
                "player_feed",
                self.batch(
                    [self.player(n) for n in sample_ids(19, 8)], 0.15, batch_at=batch_at
                ),
            ),
            ("rate_feed", self.batch(rates, 0.15, batch_at=batch_at)),
        ]
        anomalies = [
            {},
            {},
            {},
            {},
            {"id": 205},
            {"player_id": 17},
            {"currency": "GBP"},
            {"game_id": 17},
            {"provider_id": 5},
            {"id": 500, "event_date": date(1, 1, 1)},
            {"id": 501, "event_date": date(9999, 12, 31)},
            {"id": 502, "event_date": date(2024, 2, 1)},
            {"event_date": date(2025, 5, 1)},
        ]
        for spec in FACTS:
            records = [self.fact(n, "event_date") for n in sample_ids(150, 30)]
            records[0].update(self.pick(anomalies))
            if self.random.random() < 0.95:
                batches.append(
                    (
                        "fact_feed",
                        self.batch(records, 0.3, batch_at=batch_at, feed=spec.name),
                    )
                )
        return batches

    def batch(self, rows: list[dict], corruption_prob: float, **metadata) -> list[dict]:
        return [
            {**record, **metadata, "line": 2 + 3 * n}
            for n, record in enumerate(self.as_text(rows, corruption_prob))
        ]

    def as_text(self, rows: list[dict], corruption_prob: float) -> list[dict]:
        records = [
            {column: self.spell(column, value) for column, value in row.items()}
            for row in rows
        ]
        if records and self.random.random() < corruption_prob:
            for _ in range(self.pick([0, 1, 1, 12])):
                record = self.pick(records)
                record[self.pick(list(record))] = self.pick(_BAD_TEXT)
            records += [self.pick(records)] * self.pick([0, 0, 1, 3])
            self.random.shuffle(records)
        return records

    def spell(self, column: str, value) -> str:
        text = str(value)
        if isinstance(value, int):
            text = self.pick(["", "", "+", "00"]) + text
        elif isinstance(value, date):
            text = self.pick([text, f"{value.year:04}-{value.month}-{value.day}"])
        elif column in ("amount", "rate_to_usd"):
            text = self.pick(
                [text, f"+{text}", f"{Decimal(text):E}", text.removeprefix("0")]
            )
        elif column in ("currency", "country", "registration_type"):
            text = self.pick([text, text.lower(), text.title()])
        return self.pick(_PADDING) + text + self.pick(_PADDING)

    def csv_file(self, file_id: int) -> list[dict]:
        feed = FEEDS[self.pick(["games", *(spec.name for spec in FACTS)])]
        header = self.random.sample(list(feed.headers), len(feed.headers))
        rows = [
            {
                **self.fact(n, feed.period_column or "date"),
                "game_name": self.pick(["Acme", 'A,\n\n"B"\n']),
            }
            for n in self.random.sample(range(1, 30), self.pick([0, 6, 6, 12, 12, 12]))
        ]
        csv_rows = [
            header,
            *([record[name] for name in header] for record in self.as_text(rows, 0.25)),
        ]
        corruption_case = self.random.randrange(16)
        malformed_headers = {
            0: header[1:],
            1: [*header, "id", "note"],
            2: [name.upper() for name in header],
            3: ["a\nb", ""],
        }
        malformed_last_rows = {4: [*csv_rows[-1], ""], 5: csv_rows[-1][:2], 6: ["  "]}
        csv_rows[-1] = malformed_last_rows.get(corruption_case, csv_rows[-1])
        csv_rows[0] = malformed_headers.get(corruption_case, csv_rows[0])

        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="\n",
            quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        buffer.write(self.pick(["", "\N{BYTE ORDER MARK}"]) + self.pick(["", "", "\n"]))
        for row in [] if corruption_case == 7 else csv_rows:
            writer.writerow(row)
            buffer.write(self.pick(["", "", "", "\n"]))
        line_step = self.pick([1, 1, 40_000])
        return [
            {
                "file_id": file_id,
                "feed": feed.name,
                "line_no": 1 + n * line_step,
                "line_text": line,
            }
            for n, line in enumerate(buffer.getvalue().split("\n"))
        ]
