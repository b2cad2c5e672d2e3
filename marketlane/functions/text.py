"""String rules of the shop: price literals, search terms, emails and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A floating-point literal as the catalog accepts it: optional sign, digits with
# single underscores between them, optional fraction and exponent, or
# inf / infinity / nan in any case; surrounding white space is allowed.
_DIGITS = r"\d(?:_?\d)*"
_EXP = rf"(?:[eE][+-]?{_DIGITS})"
FLOAT_LITERAL = (
    rf"^[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}{_EXP}?|{_DIGITS}\.?{_EXP}?|(?i:inf|infinity|nan))$"
)

# The registration email pattern, matched from the first character only.
EMAIL_PATTERN = r"^\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b"

# A wallet address: optional 0x, then 40 hexadecimal digits, any case.
ADDRESS_PATTERN = r"^(0[xX])?[0-9a-fA-F]{40}\z"
ZERO_ADDRESS = "0x" + "0" * 40


def strip_space(s: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def float_literal(s: Column) -> Column:
    """The DOUBLE a price text denotes, or NULL when it is not a float literal."""
    t = strip_space(s)
    is_nan = t.rlike(r"^[+-]?(?i:nan)$")
    cleaned = F.regexp_replace(t, "_", "")
    return (
        F.when(~t.rlike(FLOAT_LITERAL), F.lit(None).cast("double"))
        .when(is_nan, F.lit(float("nan")))
        .otherwise(cleaned.try_cast("double"))
    )


def like_contains(value: Column, term: str) -> Column:
    """``lower(value) LIKE lower('%' || term || '%')`` with only % and _ special.

    The default LIKE escape character is a backslash, so backslashes in the
    term are doubled to keep them literal.
    """
    return like_contains_col(value, F.lit(term))


def like_contains_col(value: Column, term: Column) -> Column:
    """``like_contains`` with the term taken from a column."""
    pattern = F.concat(F.lit("%"), F.replace(F.lower(term), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return F.like(F.lower(value), pattern)


def normalize_address(addr: Column) -> Column:
    """Lower-case an address and give it a leading 0x when it lacks one."""
    low = F.lower(addr)
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def is_valid_address(addr: Column) -> Column:
    return F.coalesce(addr.rlike(ADDRESS_PATTERN), F.lit(False))


def sha256_hex(s: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``s``."""
    return F.sha2(s, 256)
