"""Built-in Column expressions for reading untrusted feed text.

Feed fields arrive as text. Numbers are recognised by pattern before they are
cast, so text such as ``12 units`` never raises under ANSI mode and never turns
into a number by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An ISO calendar date written with four, two and two digits.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Whitespace trimmed around numbers: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\u000b\f\r"
# The only characters a decimal number can hold.
DECIMAL_CHARS = "0123456789.eE+-"
INTEGER_CHARS = "0123456789+-"

STATUS_SEVERITY = ("REJECT", "QUARANTINE", "ACCEPT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; an unknown predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def trim_blanks(c: Column | str) -> Column:
    """Text without surrounding whitespace."""
    return F.btrim(_col(c), F.lit(BLANKS))


def _only(c: Column, chars: str) -> Column:
    return F.length(F.translate(c, chars, "")) == 0


def _decimal(c: Column) -> Column:
    # Restricted to digits, point, exponent and signs, the cast accepts exactly
    # DECIMAL_TEXT: its other spellings (NaN, Infinity, 1d, hex) need other characters.
    return F.when(_only(c, DECIMAL_CHARS), c.try_cast("double"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, as is, is a decimal number (DECIMAL_TEXT)."""
    return _decimal(_col(c)).isNotNull()


def is_bigint_text(c: Column | str) -> Column:
    """True when the text, as is, is a whole number within the 64-bit range (INTEGER_TEXT)."""
    c = _col(c)
    return _only(c, INTEGER_CHARS) & c.try_cast("bigint").isNotNull()


def decimal_value(c: Column | str) -> Column:
    """The number the text holds once trimmed of blanks, else NULL."""
    return _decimal(trim_blanks(c))


def iso_date_value(c: Column | str) -> Column:
    """The date of a strict ``yyyy-MM-dd`` text, else NULL (no other spelling)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def business_key(*cols: str) -> Column:
    """The key as one struct value; NULL parts compare equal when grouping and joining."""
    return F.struct(*[F.col(c) for c in cols])


def severity_rank(status: Column | str) -> Column:
    """0 for REJECT, 1 for QUARANTINE, 2 for ACCEPT: the order reports list statuses."""
    status = _col(status)
    rank = F.lit(len(STATUS_SEVERITY))
    for i, name in reversed(list(enumerate(STATUS_SEVERITY))):
        rank = F.when(status == name, F.lit(i)).otherwise(rank)
    return rank
