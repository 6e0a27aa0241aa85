"""The seven tables of the gaming warehouse and the feeds that load them."""

from decimal import Decimal

from ledgerflow.functions.rules import (
    DateRule,
    EnumRule,
    DecimalRule,
    LetterCodeRule,
    TextRule,
    IntegerRule,
)
from ledgerflow.specs import (
    Check,
    DimensionSpec,
    FactSpec,
    Feed,
    Field,
    ForeignKey,
    UniqueInBatch,
    Unique,
)

# Allowed values and limits from the data contract with upstream producers.
CURRENCIES = ("USD", "EUR", "GBP", "RUB")
REGISTRATION_TYPES = ("standard", "premium", "vip")
GAME_NAME_LENGTH = 255

ID = IntegerRule()
SHORT_ID = IntegerRule(maximum=2**32 - 1)
DATE = DateRule()
AMOUNT = DecimalRule(18, 2, minimum=Decimal("0.01"))
RATE = DecimalRule(18, 6, minimum=Decimal("0.000001"))
FACT_CURRENCY = EnumRule(CURRENCIES)
RATE_CURRENCY = LetterCodeRule(3, "Currency must be a three-letter code")
COUNTRY = LetterCodeRule(2, "Country must be a two-letter code")
REGISTRATION_TYPE = EnumRule(REGISTRATION_TYPES, upper=False)

PLAYER_FK = ForeignKey("player", ("player_id",), "players")
PROVIDER_FK = ForeignKey("provider", ("provider_id",), "providers")
GAME_FK = ForeignKey("game", ("game_id",), "games")


def _build_rate_fk(date_column: str) -> ForeignKey:
    return ForeignKey(
        "rate", (date_column, "currency"), "exchange_rates", ("rate_date", "currency")
    )


def _build_payment_spec(name: str, date_column: str) -> FactSpec:
    return FactSpec(
        name,
        {
            "id": "bigint",
            "player_id": "bigint",
            date_column: "date",
            "provider_id": "bigint",
            "amount": "decimal(18,2)",
            "currency": "string",
        },
        date_column,
        sort_key=(date_column, "player_id", "currency", "id"),
        foreign_keys=(PLAYER_FK, PROVIDER_FK, _build_rate_fk(date_column)),
        required=("player_id", "provider_id", "amount", "currency"),
    )


def _build_fact_feed(spec: FactSpec, file_name: str, *extra_fields: Field) -> Feed:
    common_checks = (
        Field("id", ID),
        UniqueInBatch("id"),
        Field(spec.date_column, DATE),
        Field("player_id", ID),
    )
    return Feed(
        spec.name,
        file_name,
        (*common_checks, *extra_fields),
        period_column=spec.date_column,
    )


PROVIDERS = DimensionSpec(
    "providers",
    {"id": "bigint", "provider_name": "string"},
    key=("id",),
    mutable=("provider_name",),
    checks=(Check("name_not_blank", "trim(provider_name) <> ''"),),
    uniques=(Unique("name_unique", "nullif(provider_name, '')"),),
)
GAMES = DimensionSpec(
    "games",
    {"id": "bigint", "game_name": "string", "provider_id": "bigint"},
    key=("id",),
    mutable=("game_name", "provider_id"),
    checks=(
        Check("name_not_blank", "trim(game_name) <> ''"),
        Check("name_length", f"length(game_name) <= {GAME_NAME_LENGTH}"),
        Check("provider_not_null", "provider_id IS NOT NULL"),
    ),
    foreign_keys=(PROVIDER_FK,),
)
PLAYERS = DimensionSpec(
    "players",
    {
        "id": "bigint",
        "registration_date": "date",
        "registration_type": "string",
        "country": "string",
    },
    key=("id",),
    mutable=("registration_date", "registration_type", "country"),
    checks=(
        Check("registration_date_not_null", "registration_date IS NOT NULL"),
        Check("registration_type_known", f"registration_type IN {REGISTRATION_TYPES}"),
        Check("country_length", "length(country) = 2"),
    ),
)
# rate_to_usd is in currency units per USD, so divide by it to convert to USD.
EXCHANGE_RATES = DimensionSpec(
    "exchange_rates",
    {"rate_date": "date", "currency": "string", "rate_to_usd": "decimal(18,6)"},
    key=("rate_date", "currency"),
    mutable=("rate_to_usd",),
    checks=(
        Check("currency_length", "length(currency) = 3"),
        Check("rate_positive", "rate_to_usd > 0"),
    ),
)
DEPOSITS = _build_payment_spec("deposits", "deposit_date")
WITHDRAWALS = _build_payment_spec("withdrawals", "withdrawal_date")
BETS = FactSpec(
    "game_transactions",
    {
        "id": "bigint",
        "player_id": "bigint",
        "game_date": "date",
        "amount": "decimal(18,2)",
        "currency": "string",
        "provider_id": "bigint",
        "game_id": "bigint",
    },
    "game_date",
    sort_key=("game_date", "player_id", "provider_id", "game_id", "currency", "id"),
    foreign_keys=(PLAYER_FK, PROVIDER_FK, GAME_FK, _build_rate_fk("game_date")),
    required=("player_id", "amount", "currency", "provider_id", "game_id"),
)

DIMENSIONS = (PROVIDERS, GAMES, PLAYERS, EXCHANGE_RATES)
FACTS = (DEPOSITS, WITHDRAWALS, BETS)
FACT_NAMES = tuple(spec.name for spec in FACTS)
TABLES = {spec.name: spec for spec in (*DIMENSIONS, *FACTS)}

_PROVIDER_FIELD = Field("provider_id", SHORT_ID)
_MONEY_FIELDS = (Field("amount", AMOUNT), Field("currency", FACT_CURRENCY))

# File names are set upstream: games.csv contains bets, and games_map.csv contains the game catalog.
_FEEDS = (
    Feed(
        PROVIDERS.name,
        "providers_map.csv",
        (
            Field("id", ID),
            Field("provider_name", TextRule()),
            UniqueInBatch("id"),
            UniqueInBatch("provider_name", caseless=True),
        ),
    ),
    Feed(
        GAMES.name,
        "games_map.csv",
        (
            Field("id", ID),
            Field("game_name", TextRule(GAME_NAME_LENGTH)),
            UniqueInBatch("id"),
            UniqueInBatch("game_name", caseless=True),
            Field("provider_id", ID),
        ),
    ),
    Feed(
        PLAYERS.name,
        "players.csv",
        (
            Field("id", ID),
            UniqueInBatch("id"),
            Field("registration_type", REGISTRATION_TYPE),
            Field("country", COUNTRY),
            Field("registration_date", DATE),
        ),
    ),
    Feed(
        EXCHANGE_RATES.name,
        "currency_rates.csv",
        (
            Field("rate_date", DATE, header="date"),
            Field("currency", RATE_CURRENCY),
            UniqueInBatch("currency", per=("rate_date",)),
            Field("rate_to_usd", RATE),
        ),
        period_column="rate_date",
    ),
    _build_fact_feed(DEPOSITS, "deposits.csv", _PROVIDER_FIELD, *_MONEY_FIELDS),
    _build_fact_feed(WITHDRAWALS, "withdrawals.csv", _PROVIDER_FIELD, *_MONEY_FIELDS),
    _build_fact_feed(
        BETS, "games.csv", *_MONEY_FIELDS, _PROVIDER_FIELD, Field("game_id", SHORT_ID)
    ),
)
FEEDS = {feed.name: feed for feed in _FEEDS}
