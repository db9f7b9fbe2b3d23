"""String functions on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_name(c) -> Column:
    """Strip Unicode white space at both ends, then lower-case; accents are kept."""
    return F.lower(strip_unicode(c))


def title_case(c) -> Column:
    """Capitalise the first letter of every maximal run of letters, lower-case the rest.

    After a space, hyphen, apostrophe or digit a new run starts, so
    ``guinea-bissau`` becomes ``Guinea-Bissau`` (``initcap`` would give
    ``Guinea-bissau``).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def is_csv_member(c) -> Column:
    """True for archive members whose name ends in ``.csv`` (case-sensitive)."""
    return _col(c).endswith(".csv")


def is_empty(c) -> Column:
    """NULL or the empty string."""
    return _col(c).isNull() | (_col(c) == "")
