"""Date parsing on Columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; any other shape or an impossible date gives NULL."""
    text = _col(c).cast("string")
    # A cast is much faster than a date pattern. It would also take a line break at the end, which ``$`` lets pass.
    return F.when((F.length(text) == 10) & text.rlike(_ISO_DATE_SHAPE), text.try_cast("date"))


def as_of_literal(as_of) -> Column:
    """A run date as a literal; ``None`` means today's date at execution."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def parse_date_or_default(c, as_of=None) -> Column:
    """Parse an ISO date; missing or invalid values become the run date."""
    return F.coalesce(parse_iso_date(c), as_of_literal(as_of))
