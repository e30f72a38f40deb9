"""Column expressions for parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java, \s and \d match ASCII only.
_NUMERAL = r"\A\s*[+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d++)?\s*\z"
# An exponent of five digits or more would take minutes to expand.
_HUGE_EXPONENT = r"[eE][+-]?0*+\d{5}"
_MAX_PLAIN_DIGITS = 18


def has_only_digits(text: Column) -> Column:
    """Check that ``text`` has only digits. Use as a cheap guard, since a failed cast incurs exception overhead."""
    return F.ltrim(text, F.lit("0123456789")) == ""


def parse_canonical_integer(text: Column) -> Column:
    """Parse a canonical integer string as BIGINT. Anything else, such as ``07``, ``+7`` or ``7.0``, yields null."""
    return F.when(text.rlike(r"\A(0|-?[1-9]\d{0,18})\z"), text.try_cast("long"))


def parse_positive_integer(text: Column) -> Column:
    """Parse a canonical positive integer of up to 18 digits, or return null.

    Cheaper than ``parse_canonical_integer``.
    """
    is_canonical = (
        (F.octet_length(text) <= _MAX_PLAIN_DIGITS)
        & (text >= "1")
        & has_only_digits(text)
    )
    return F.when(is_canonical, text.try_cast("long"))


def whole_number(value: Column) -> Column:
    """Parse an integer in decimal or scientific notation as BIGINT: ``12``, ``12.0`` and ``1.2E+01`` all yield 12.

    Returns null for fractional, out-of-range or non-numeric values. The result must have the same
    significant digits as the input, so a fractional part is never silently rounded away.
    """
    text = value.cast("string")
    parsed = text.try_cast("decimal(20,0)").try_cast("long")
    significant_digits = F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    return (
        F.when((text != "") & has_only_digits(text), text.try_cast("long"))
        .when(~text.rlike(_NUMERAL), None)
        .when(significant_digits == "", 0)
        .when(text.rlike(_HUGE_EXPONENT), None)
        .when(significant_digits == F.btrim(parsed.cast("string"), F.lit("-0")), parsed)
    )
