"""Row-by-row Python reference implementation of the load rules, used to verify the Spark jobs."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

from ledgerflow.functions.periods import ALL_TIME, Period
from tests.support.results import read_table

DATE_COLUMNS = {
    "deposits": "deposit_date",
    "withdrawals": "withdrawal_date",
    "game_transactions": "game_date",
}
KEYS = {
    "providers": ["id"],
    "games": ["id"],
    "players": ["id"],
    "exchange_rates": ["rate_date", "currency"],
}


def whole_number(text: str, maximum: int = 2**63 - 1) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and 1 <= int(text) <= maximum
        else None
    )


def calendar_date(text: str) -> date | None:
    try:
        return date(
            *map(
                int,
                re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text).groups(),
            )
        )
    except (AttributeError, ValueError):
        return None


def parse_decimal(text: str, scale: int) -> Decimal | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?0*[0-9]{1,15})?", text
    ):
        return None
    number = Decimal(text)
    return (
        number
        if 0 < number < 10 ** (18 - scale) and -number.as_tuple().exponent <= scale
        else None
    )


def _parse_letter_code(text: str, length: int) -> str | None:
    return (
        text.upper() if len(text.upper()) == length and text.upper().isalpha() else None
    )


def _parse_choice(value: str, *allowed: str) -> str | None:
    return value if value in allowed else None


_FACT_FIELD_PARSERS = {
    "id": whole_number,
    "player_id": whole_number,
    "provider_id": lambda text: whole_number(text, 2**32 - 1),
    "amount": lambda text: parse_decimal(text, 2),
    "currency": lambda text: _parse_choice(text.upper(), "USD", "EUR", "GBP", "RUB"),
}
_FIELD_PARSERS = {
    "providers": {"id": whole_number, "provider_name": lambda text: text or None},
    "games": {
        "id": whole_number,
        "game_name": lambda text: text if 0 < len(text) <= 255 else None,
        "provider_id": whole_number,
    },
    "players": {
        "id": whole_number,
        "registration_date": calendar_date,
        "registration_type": lambda text: _parse_choice(
            text.lower(), "standard", "premium", "vip"
        ),
        "country": lambda text: _parse_letter_code(text, 2),
    },
    "exchange_rates": {
        "rate_date": calendar_date,
        "currency": lambda text: _parse_letter_code(text, 3),
        "rate_to_usd": lambda text: parse_decimal(text, 6),
    },
    "deposits": {**_FACT_FIELD_PARSERS, "deposit_date": calendar_date},
    "withdrawals": {**_FACT_FIELD_PARSERS, "withdrawal_date": calendar_date},
    "game_transactions": {
        **_FACT_FIELD_PARSERS,
        "game_date": calendar_date,
        "game_id": _FACT_FIELD_PARSERS["provider_id"],
    },
}


def parse_record(table: str, record: dict) -> dict:
    return {
        column: parse((record.get(column) or "").strip())
        for column, parse in _FIELD_PARSERS[table].items()
    }


@dataclass
class Load:
    outcome: str
    source_rows: int
    changes: tuple = (None, None, None)
    published: dict[date, int] = field(default_factory=dict)
    failed_month: date | None = None
    span: tuple = (None, None)


class ReferenceModel:
    """In-memory model of the stored tables and archived batches in a data directory."""

    def __init__(self, data_dir: str):
        self.tables = {name: read_table(data_dir, name) for name in _FIELD_PARSERS}
        self.batches = {name: defaultdict(list) for name in _FIELD_PARSERS}
        archives = {
            "catalog_feed": None,
            "player_feed": "players",
            "rate_feed": "exchange_rates",
            "fact_feed": None,
        }
        for archive, fixed_feed in archives.items():
            for record in read_table(data_dir, archive):
                record |= dict.fromkeys(
                    ("provider_name", "game_name"), record.get("entry_name")
                )
                record |= dict.fromkeys(DATE_COLUMNS.values(), record.get("event_date"))
                self.batches[fixed_feed or record["feed"]][record["batch_at"]].append(
                    record
                )

    def replay(
        self, table: str, get_period=lambda batch_at: ALL_TIME
    ) -> dict[datetime, Load]:
        return {
            batch_at: self.load(table, batch_at, get_period(batch_at))
            for batch_at in sorted(self.batches[table])
        }

    def run_all(self, period: Period = ALL_TIME) -> list[tuple]:
        """Simulate every daily run and return (batch time, task, outcome, row count) tuples."""
        run_log = []
        for batch_at in sorted(
            {batch_at for batches in self.batches.values() for batch_at in batches}
        ):
            succeeded = set()
            for task in _FIELD_PARSERS:
                dependencies = (
                    set(KEYS)
                    if task in DATE_COLUMNS
                    else {"providers"} if task == "games" else set()
                )
                if (
                    dependencies <= succeeded
                    and self.load(task, batch_at, period).outcome == "loaded"
                ):
                    succeeded.add(task)
                outcome = (
                    "success"
                    if task in succeeded
                    else "failed" if dependencies <= succeeded else "skipped"
                )
                run_log.append((batch_at, task, outcome, len(self.tables[task])))
            if succeeded < set(_FIELD_PARSERS):
                run_log.append((batch_at, "analytics", "skipped", None))
            else:
                row_count = len(self.summary())
                run_log.append(
                    (
                        batch_at,
                        "analytics",
                        "success" if row_count else "failed",
                        row_count or None,
                    )
                )
        return run_log

    def load(self, table: str, batch_at: datetime, period: Period = ALL_TIME) -> Load:
        parsed = [
            parse_record(table, record)
            for record in self.batches[table].get(batch_at, [])
        ]
        date_col = {**DATE_COLUMNS, "exchange_rates": "rate_date"}.get(table)
        rows = [
            row
            for row in parsed
            if not date_col
            or not row[date_col]
            or period.start <= row[date_col] <= period.end
        ]
        if table in KEYS:
            keys = [tuple(row[column] for column in KEYS[table]) for row in rows]
        else:
            keys = [row["id"] for row in parsed]
        is_valid = (
            rows
            and all(None not in row.values() for row in rows)
            and None not in keys
            and _all_distinct(keys)
        )
        if not is_valid:
            return Load("rejected", len(parsed))
        return (
            self._upsert(table, dict(zip(keys, rows)), batch_at)
            if table in KEYS
            else self._merge(table, rows, batch_at)
        )

    def summary(self) -> list[tuple]:
        countries = {row["id"]: row["country"] for row in self.tables["players"]}
        rates = {
            (row["rate_date"], row["currency"]): row["rate_to_usd"]
            for row in self.tables["exchange_rates"]
        }
        usd_micros = defaultdict(lambda: dict.fromkeys(DATE_COLUMNS, 0))
        for table, date_col in DATE_COLUMNS.items():
            for row in self.tables[table]:
                rate = rates.get((row[date_col], row["currency"]), 0)
                if rate > 0 and row["player_id"] in countries:
                    totals = usd_micros[
                        row[date_col].replace(day=1), countries[row["player_id"]]
                    ]
                    totals[table] += _divide_toward_zero(
                        int(row["amount"] * 100) * 10**10, int(rate * 10**6)
                    )
        return [
            (
                *key,
                *(
                    Decimal(_divide_toward_zero(value, 10**4)).scaleb(-2)
                    for value in totals.values()
                ),
            )
            for key, totals in usd_micros.items()
        ]

    def _upsert(self, table: str, rows: dict[tuple, dict], batch_at: datetime) -> Load:
        merged = {
            tuple(row[column] for column in KEYS[table]): row
            for row in self.tables[table]
        }
        new_keys = {key for key in rows if key not in merged}
        changed_keys = {
            key
            for key, row in rows.items()
            if key in merged and not row.items() <= merged[key].items()
        }
        for key in new_keys | changed_keys:
            merged[key] = {
                "loaded_at": batch_at,
                **merged.get(key, {}),
                **rows[key],
                "updated_at": batch_at,
            }

        if table == "providers" and not _all_distinct(
            [row["provider_name"] for row in merged.values()]
        ):
            return Load("rejected", len(rows))
        if table == "games" and not {
            row["provider_id"] for row in rows.values()
        } <= self._ids("providers"):
            return Load("rejected", len(rows))
        name_col = {"providers": "provider_name", "games": "game_name"}.get(table)
        if name_col and not _all_distinct(
            [row[name_col].casefold() for row in rows.values()]
        ):
            return Load("rejected", len(rows))
        self.tables[table] = list(merged.values())
        return Load(
            "loaded",
            len(rows),
            (
                len(new_keys),
                len(changed_keys),
                len(rows) - len(new_keys | changed_keys),
            ),
        )

    def _merge(self, table: str, rows: list[dict], batch_at: datetime) -> Load:
        date_col = DATE_COLUMNS[table]
        player_ids, provider_ids, game_ids = (
            self._ids(name) for name in ("players", "providers", "games")
        )
        rate_keys = {
            (row["rate_date"], row["currency"]) for row in self.tables["exchange_rates"]
        }

        def get_month(row: dict) -> date:
            return row[date_col].replace(day=1)

        def has_valid_foreign_keys(row: dict) -> bool:
            ids_exist = (
                row["player_id"] in player_ids and row["provider_id"] in provider_ids
            )
            return (
                ids_exist
                and (row[date_col], row["currency"]) in rate_keys
                and ("game_id" not in row or row["game_id"] in game_ids)
            )

        load = Load(
            "loaded",
            len(rows),
            span=(
                min(row[date_col] for row in rows),
                max(row[date_col] for row in rows),
            ),
        )
        for month in sorted(set(map(get_month, rows))):
            incoming = {
                row["id"]: {**row, "loaded_at": batch_at}
                for row in rows
                if get_month(row) == month
            }
            has_moved_ids = any(
                row["id"] in incoming and get_month(row) != month
                for row in self.tables[table]
            )
            merged = [
                row for row in self.tables[table] if row["id"] not in incoming
            ] + list(incoming.values())
            partition_rows = [row for row in merged if get_month(row) == month]
            if has_moved_ids or not all(map(has_valid_foreign_keys, partition_rows)):
                load.outcome, load.failed_month = "failed", month
                break
            self.tables[table], load.published[month] = merged, len(partition_rows)
        return load

    def _ids(self, table: str) -> set[int]:
        return {row["id"] for row in self.tables[table]}


def _all_distinct(values: list) -> bool:
    return len(set(values)) == len(values)


def _divide_toward_zero(dividend: int, divisor: int) -> int:
    """Divide two integers, truncating toward zero."""
    return abs(dividend) // divisor * (-1 if dividend < 0 else 1)
