"""Scalar and aggregate column expressions.

All of them stay inside Spark's generated code: no Python UDFs. They are written
to be safe under ANSI mode, where a bad cast or a division by zero would fail the
whole job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_field(line: str | Column, start: int, length: int) -> Column:
    """Trimmed text at 1-based ``start`` of ``length`` characters.

    Positions past the end of a short line give an empty string.
    """
    return F.trim(F.substring(_col(line), start, length))


def parse_decimal(text: str | Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_yyyymmdd(text: str | Column) -> Column:
    """True when the text is exactly eight digits forming a real calendar date."""
    t = _col(text)
    return t.rlike("^[0-9]{8}$") & F.try_to_date(t, "yyyyMMdd").isNotNull()


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null under two such rows or when either variance is zero (where Spark's
    ``corr`` would divide by zero).
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xb, yb = F.when(both, xc), F.when(both, yc)
    n = F.count(F.when(both, F.lit(1)))
    cov = F.covar_pop(xb, yb)
    den = F.stddev_pop(xb) * F.stddev_pop(yb)
    r = F.when((n >= 2) & (den > 0), F.try_divide(cov, den))
    # Rounding can push a perfect correlation a hair past 1.
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def strip_suffixes(text: str | Column, suffixes: Sequence[str]) -> Column:
    """Removes one trailing suffix (the first in the list that matches), then trims."""
    t = _col(text)
    out = t
    for s in reversed(list(suffixes)):
        cut = t.substr(F.lit(1), F.length(t) - F.lit(len(s)))
        out = F.when(t.endswith(s), cut).otherwise(out)
    return F.trim(out)


def as_list(values) -> list:
    """A parameter that may be one value or several, as a list (a string is one value)."""
    if values is None:
        return []
    if isinstance(values, (str, bytes, int, float)):
        return [values]
    return list(values)
