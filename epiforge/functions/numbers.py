"""Numeric parsing and scaling on Columns.

Feed cells arrive as text. Spark 4 runs with ANSI mode on, where a plain
cast of junk raises; every parser here uses ``try_cast`` so that one bad
cell becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any 64-bit integer part plus 18 fractional digits.
_DECIMAL_TEXT = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c) -> Column:
    """Lenient count parser: text -> bigint.

    The cell is stripped of spaces, read as a decimal number and truncated
    toward zero. NULL, empty text, junk, NaN, thousands separators and values
    outside the 64-bit range all give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    # Plain integers (the common case) cast directly; only the rest pay for decimal parsing.
    return F.coalesce(text.try_cast("bigint"), text.try_cast(_DECIMAL_TEXT).try_cast("bigint"))


def parse_money(c, strict: bool = True) -> Column:
    """Money text to double: ``$`` and ``,`` are removed first.

    Numbers and NULL pass through. With ``strict`` junk raises an error,
    as the country route does; otherwise it becomes NULL.
    """
    cleaned = F.translate(_col(c).cast("string"), "$,", "")
    parsed = F.trim(cleaned).try_cast("double")
    if not strict:
        return parsed
    return F.when(cleaned.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a money value: "), _col(c).cast("string")))
    )


def billions_to_dollars(c) -> Column:
    """GDP in billions to dollars, rounded half up to cents (decimal(18,2)).

    Exact decimal arithmetic: the double is first taken as a decimal so that
    ``0.25`` billion is exactly 250000000.00.
    """
    dollars = _col(c).cast("decimal(27,11)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.round(dollars, 2).try_cast("decimal(18,2)")
