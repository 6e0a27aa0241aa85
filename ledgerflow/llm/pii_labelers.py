"""PII candidate patterns and labeling functions, which vote 1 (positive), -1 (negative) or 0 (abstain).

Regex labelers check a span's "format" and "validity", gazetteer labelers check whether it is "known" or "excluded", and
context labelers check for a preceding "cue" or "counter_cue".
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Gazetteers: common names, email providers, and terms that indicate a non-personal entity.
GIVEN_NAMES = """alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emma
    francisco françois hans isabel james javier jean jennifer john josé juan julia klaus laura linda lucía luis manuel
    maria marie mary maría michael michel mohammed nathalie nicolas patricia paul peter petra pierre richard robert
    sabine sarah sophie stefan susan thomas ursula wei william wolfgang""".split()
FAMILY_NAMES = """becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    hoffmann johnson jones khan kim lee leroy lópez martin martínez meyer miller moreau müller nguyen patel petit pérez
    rodríguez schmidt schneider schulz singh smith sánchez taylor wagner wang weber williams wilson""".split()
NON_PERSON_WORDS = """avenue bank church city college company corporation foundation gmbh hotel inc institute license ltd
    museum new north public river road saint san school south street the university""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
# Major card network prefixes, common country calling codes and common IBAN country codes.
CARD_PREFIXES = "2[2-7] 34 35 37 4 5[1-5] 6011 65".split()
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
# Loopback, private and broadcast networks, which do not identify a person.
LOCAL_NETWORKS = r"0 10 127 169\.254 172\.(?:1[6-9]|2[0-9]|3[01]) 192\.168 255".split()

_TITLES = "mr|mrs|ms|dr|prof|dear|herr|frau|monsieur|madame|señor|señora"
_REFERENCE_KEYWORDS = "order|invoice|serial|isbn|sku|version|build|ticket|tracking|rechnung|commande|pedido"


@dataclass(frozen=True)
class PiiKind:
    """Candidate pattern and labelers for one kind of PII.

    ``needs`` is a prefilter regex: texts that don't match it have no candidates. Candidates that satisfy ``certain``
    are reported regardless of the votes.
    """

    name: str
    pattern: str
    needs: str
    labelers: Mapping[str, Labeler]
    certain: Labeler = lambda match: F.lit(False)


def _build_alternation(words: list[str]) -> str:
    return f"(?iu:{'|'.join(words)})"


def _vote_by_predicate(predicate: Labeler) -> Labeler:
    return lambda match: F.when(predicate(match), 1).otherwise(-1)


def _vote_if_matches(pattern: str, vote: int = 1) -> Labeler:
    return lambda match: F.when(match.value.rlike(pattern), vote).otherwise(0)


def _vote_if_preceded_by(keywords: str, vote: int = 1, within: int = 20) -> Labeler:
    """Build a labeler that votes if a keyword precedes the span by at most ``within`` characters on the same line."""
    pattern = rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,{within}}}\z"
    return lambda match: F.when(match.before.rlike(pattern), vote).otherwise(0)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match.value, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match.value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(match: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.reverse(F.regexp_extract_all(match.value, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(reversed_digits, weight_digit),
        F.lit(0),
        lambda acc, value: acc + value,
    )
    return F.length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rearranged = F.regexp_extract_all(
        F.regexp_replace(match.value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    values = F.transform(
        rearranged, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


_MAIL_CUE = _vote_if_preceded_by("e-?mail|mail|contact|write|kontakt|courriel|correo")
_PHONE_CUE = _vote_if_preceded_by(
    "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)
_REFERENCE_CUE = _vote_if_preceded_by(_REFERENCE_KEYWORDS, -1)
_NAME = r"\p{Lu}\p{Ll}{1,24}+"

# Possessive quantifiers prevent regex stack overflows on long runs. Patterns that begin with a repeated character class
# are anchored to the start of the run or the end of the previous match, which finds the same matches in linear time.
KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        {
            "format": _vote_if_matches(r"\.[A-Za-z]{2,}+$"),
            "known": _vote_if_matches(rf"@{_build_alternation(MAIL_PROVIDERS)}\."),
            "excluded": _vote_if_matches(f"^{_build_alternation(ROLE_MAILBOXES)}@", -1),
            "cue": _MAIL_CUE,
        },
        lambda match: F.lit(True),
    ),
    PiiKind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        {
            "validity": _vote_by_predicate(_is_ip),
            "excluded": _vote_if_matches(
                rf"^{_build_alternation(LOCAL_NETWORKS)}\.", -1
            ),
            "cue": _vote_if_preceded_by("ip|address|client|login"),
            "counter_cue": _REFERENCE_CUE,
        },
        _is_ip,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "[0-9]",
        {
            "format": _vote_if_matches(
                r"^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"
            ),
            "validity": _vote_by_predicate(_is_card),
            "known": _vote_if_matches(f"^{_build_alternation(CARD_PREFIXES)}"),
            "cue": _vote_if_preceded_by(
                "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
            ),
            "counter_cue": _REFERENCE_CUE,
        },
        _is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "[0-9]",
        {
            "format": _vote_if_matches(r"^\+[0-9]{1,3}[\x20(.-]++[0-9]"),
            "validity": _vote_by_predicate(_is_phone),
            "known": _vote_if_matches(rf"^\+{_build_alternation(CALLING_CODES)}\x20"),
            "cue": _PHONE_CUE,
        },
        _is_phone,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.)-])(?<![0-9)]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-]?[0-9]{3,4}"
        r"(?![\x20.-]?[0-9])",
        "[0-9]",
        {
            "format": _vote_if_matches(
                r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"
            ),
            "cue": _PHONE_CUE,
            "counter_cue": _REFERENCE_CUE,
        },
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
        {
            "validity": _vote_by_predicate(
                lambda match: ~match.value.rlike("^(?:000|666|9)|-00-|0000$")
            ),
            "cue": _vote_if_preceded_by("ssn|social security|taxpayer"),
            "counter_cue": _REFERENCE_CUE,
        },
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        "[0-9]",
        {
            "validity": _vote_by_predicate(_is_iban),
            "known": _vote_if_matches(f"^{_build_alternation(IBAN_COUNTRIES)}"),
            "cue": _vote_if_preceded_by("iban|account|konto|compte|cuenta"),
            "counter_cue": _REFERENCE_CUE,
        },
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?:\x20{_NAME}){{2,4}}",
        "[0-9]",
        {
            "known": _vote_if_matches(
                r"\x20(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Rue|Calle)(?!\p{L})"
            ),
            "cue": _vote_if_preceded_by(
                "address|lives at|resides at|ship to|adresse|dirección"
            ),
            "counter_cue": _REFERENCE_CUE,
        },
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_TITLES}|call|contact|ask)\x20){_NAME}(?:[\x20-]{_NAME}){{1,2}}(?!\p{{L}})",
        r"\x20",
        {
            "known_family": _vote_if_matches(
                rf"[\x20-]{_build_alternation(FAMILY_NAMES)}(?!\p{{L}})"
            ),
            "known": _vote_if_matches(
                rf"(?<!\p{{L}}){_build_alternation(GIVEN_NAMES)}[\x20-]"
            ),
            "excluded": _vote_if_matches(
                rf"(?<!\p{{L}}){_build_alternation(NON_PERSON_WORDS)}(?!\p{{L}})", -1
            ),
            "cue": _vote_if_preceded_by(
                f"{_TITLES}|name|name is|signed|regards|nombre|nom", within=3
            ),
        },
    ),
)

# Additional candidate features for the span classifier, alongside the kind and the labeler votes.
TRAITS: Mapping[str, Labeler] = {
    "after_label": lambda match: match.before.rlike(r"[:=]\x20*+\z"),
    "starts_sentence": lambda match: match.before.rlike(r"(?:\A|\n|[.!?]\x20)\z"),
    "ends_clause": lambda match: match.after.rlike(r"\A(?:[\n.,;]|\z)"),
    "long": lambda match: F.length(match.value) > 30,
}
