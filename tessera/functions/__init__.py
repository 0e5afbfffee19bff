"""Column-expression helpers shared by the readers and the reports."""

from tessera.functions.columns import (
    DECIMAL_PATTERN,
    fixed_field,
    is_yyyymmdd,
    parse_decimal,
    pearson,
    safe_ratio,
    strip_suffixes,
)

__all__ = [
    "DECIMAL_PATTERN",
    "fixed_field",
    "is_yyyymmdd",
    "parse_decimal",
    "pearson",
    "safe_ratio",
    "strip_suffixes",
]
