"""Aggregations used by the feed roll-ups and dictionary-style lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL.

    Written as ``isNotNull`` predicates (rather than ``dropna``) so that the
    optimizer can turn an outer join below it into an inner join.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def sum_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact sums of each measure per key, as decimal(38, 0); repeated input rows are summed, not removed.

    Spark plans a partial aggregate before the shuffle, so a key holding a
    large share of the rows is combined map-side. Sums may pass 64 bits on the way to
    a total that fits again; :func:`to_counts` converts the final ones.
    """
    kinds = dict(df.dtypes)
    return df.groupBy(*keys).agg(*[(_sum_of_longs(m) if kinds[m] == "bigint" else F.sum(F.col(m).cast("decimal(38,0)"))).alias(m) for m in measures])


def _sum_of_longs(c: str) -> Column:
    """Upper and lower halves summed apart: as exact as decimals and much faster for many rows."""
    upper, lower = F.sum(F.shiftright(c, 32)), F.sum(F.col(c).bitwiseAND(F.lit((1 << 32) - 1)))
    return (upper.cast("decimal(27,0)") * F.lit(1 << 32).cast("decimal(10,0)") + lower).cast("decimal(38,0)")


def to_counts(measures: Sequence[str]) -> list[Column]:
    """Final sums as 64-bit integers; one that doesn't fit is NULL."""
    return [F.col(m).try_cast("bigint").alias(m) for m in measures]


def last_wins_by_key(df: DataFrame, key: str, value_cols: Sequence[str], position: str) -> DataFrame:
    """Keep, per key, the values of the row with the highest position.

    This is what building a dictionary from an ordered list does.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    out = df.groupBy(key).agg(F.max_by(packed, F.col(position)).alias("_last"))
    return out.select(key, *[F.col("_last")[c].alias(c) for c in value_cols])
