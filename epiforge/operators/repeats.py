"""Repeated rows, found by a hash of each row first, so that tasks don't hold whole tables of distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiforge.session import bounded_broadcast, materialize


def _by_hash(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` with a hash of every row, and the hashes that occur more than once."""
    hashed = df.withColumn("_row", F.xxhash64(*df.columns))
    often = hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row")
    return hashed, bounded_broadcast(materialize(often))


def count_repeated(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, each with its number ``n``; nulls equal nulls.

    Different rows may share a hash, so rows with a repeated one are then compared in every column.
    """
    hashed, often = _by_hash(df)
    return hashed.join(often, "_row", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def drop_repeated(df: DataFrame) -> DataFrame:
    """What ``df.distinct()`` gives; only rows with a repeated hash are compared."""
    hashed, often = _by_hash(df)
    once = hashed.join(often, "_row", "left_anti").select(*df.columns)
    return once.unionByName(hashed.join(often, "_row", "left_semi").select(*df.columns).distinct())
