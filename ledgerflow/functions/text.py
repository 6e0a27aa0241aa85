"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
DOTLESS_I = "\N{LATIN SMALL LETTER DOTLESS I}"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace, treating null as an empty string.

    Most values start and end with visible ASCII characters, and checking for that is much cheaper than trimming.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    )


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def casefold_key(text: Column) -> Column:
    """Return a key that is equal for two strings if and only if their full Unicode case foldings are equal.

    Lowercasing and then uppercasing gives the same equivalences as case folding (e.g. U+00DF, U+1E9E and "SS"),
    except that it would also equate the dotless i with "i", so that letter is left unchanged.
    """
    segments = F.transform(
        F.split(text, DOTLESS_I), lambda segment: F.upper(F.lower(segment))
    )
    return F.array_join(segments, DOTLESS_I)
