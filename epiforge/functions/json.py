"""JSON rendering of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_record(*cols: str) -> Column:
    """One JSON object per row with every listed column as a member.

    NULLs are written as ``null`` rather than dropped, dates as
    ``yyyy-MM-dd``; decimal(p,0) counts render as JSON integers.
    """
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
