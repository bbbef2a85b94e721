"""Column expressions shared by the operators (all JVM-side built-ins)."""

from feedgate.functions.columns import (
    business_key,
    decimal_value,
    flag,
    is_bigint_text,
    is_decimal_text,
    iso_date_value,
    severity_rank,
    trim_blanks,
    utc_date,
)

__all__ = [
    "business_key",
    "decimal_value",
    "flag",
    "is_bigint_text",
    "is_decimal_text",
    "iso_date_value",
    "severity_rank",
    "trim_blanks",
    "utc_date",
]
