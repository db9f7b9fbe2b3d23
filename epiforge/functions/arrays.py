"""Array helpers on Columns (1-based, never raising on short arrays)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_element(c) -> Column:
    """First element, NULL for a NULL or empty array."""
    return F.try_element_at(_col(c), F.lit(1))


def pair_element(c, i: int) -> Column:
    """Element ``i`` (1 or 2) of a pair; NULL unless the array has at least two items.

    Both coordinates of a one-element ``latlng`` are therefore NULL.
    """
    arr = _col(c)
    return F.when(F.size(arr) >= 2, F.try_element_at(arr, F.lit(i)))
