"""Time-series operators over running totals (one row per series and report date).

Every window is partitioned by the series key (disease, country), so a
partition holds one series - at most one row per calendar day - however
large the feeds grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def increments(df: DataFrame, series: Sequence[str], date_col: str, measures: dict[str, str]) -> DataFrame:
    """Change of each running total since the series' previous report date.

    ``measures`` maps a total column to its output column. The first report
    and NULL totals give NULL; gaps are not filled, so an increment can span
    several days; negative values (corrections) are kept.
    """
    w = Window.partitionBy(*series).orderBy(date_col)
    out = df
    for total, name in measures.items():
        out = out.withColumn(name, (F.col(total) - F.lag(total).over(w)).cast("bigint"))
    return out


def trailing_days_mean(df: DataFrame, series: Sequence[str], date_col: str, value: str,
                       days: int, mean_col: str, count_col: str) -> DataFrame:
    """Mean and count of non-NULL ``value`` over the ``days`` calendar days ending at each row."""
    day_no = F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*series).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return df.withColumn(mean_col, F.avg(value).over(w)).withColumn(
        count_col, F.count(value).over(w).cast("int")
    )


def date_gaps(df: DataFrame, series: Sequence[str], date_col: str) -> DataFrame:
    """Runs of missing days between consecutive report dates of each series."""
    w = Window.partitionBy(*series).orderBy(date_col)
    prev = df.select(*series, date_col, F.lag(date_col).over(w).alias("_prev"))
    gaps = prev.filter(F.datediff(F.col(date_col), F.col("_prev")) > 1)
    return gaps.select(
        *series,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub(date_col, 1).alias("gap_end"),
        (F.datediff(F.col(date_col), F.col("_prev")) - 1).cast("int").alias("days"),
    )


def latest_per_series(df: DataFrame, series: Sequence[str], date_col: str,
                      values: Sequence[str], last_col: str = "last_date") -> DataFrame:
    """The values of each series' latest report (an aggregate, no sort of the series)."""
    packed = F.struct(*[F.col(v) for v in values])
    out = df.groupBy(*series).agg(
        F.max(date_col).alias(last_col), F.max_by(packed, F.col(date_col)).alias("_v")
    )
    return out.select(*series, last_col, *[F.col("_v")[v].alias(v) for v in values])


def top_n_per_group(df: DataFrame, group: Sequence[str], order, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (a list of sort Columns, ties broken by it)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
