"""A small, valid delivery of synthetic test data for all seven feeds."""

from pathlib import Path

from ledgerflow.catalog import FEEDS

_FILES = {
    "providers": ["id,provider_name", "1,Acme"],
    "games": ["id,game_name,provider_id", "1,Dice,1"],
    "players": [
        "id,registration_date,registration_type,country",
        "1,2024-05-01,VIP,de",
        "2,2024-05-01,standard,FR",
    ],
    "exchange_rates": [
        "date,currency,rate_to_usd",
        "2025-01-10,EUR,3",
        "2025-02-10,EUR,2",
    ],
    "deposits": [
        "id,player_id,deposit_date,provider_id,amount,currency",
        "1,1,2025-01-10,1,2.00,EUR",
        "2,2,2025-02-10,1,8,eur",
    ],
    "withdrawals": [
        "id,player_id,withdrawal_date,provider_id,amount,currency",
        "1,2,2025-02-10,1,1,EUR",
    ],
    "game_transactions": [
        "id,player_id,game_date,amount,currency,provider_id,game_id",
        "1,2,2025-02-10,5,EUR,1,1",
    ],
}


def write_delivery(delivery_dir: Path, **extra_lines: list[str]) -> Path:
    """Write one CSV file per feed, appending any extra lines given for that feed."""
    delivery_dir.mkdir(parents=True)
    for name, lines in _FILES.items():
        (delivery_dir / FEEDS[name].file_name).write_text(
            "\n".join([*lines, *extra_lines.get(name, [])]) + "\n", "utf-8"
        )
    return delivery_dir
