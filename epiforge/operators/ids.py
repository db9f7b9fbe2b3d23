"""Consecutive ids (1, 2, 3, ...) without moving all rows into one task.

``row_number()`` over a global window sorts everything in a single task and
``monotonically_increasing_id`` leaves gaps. Both methods here number rows in
parallel and add per-block offsets computed from a tiny count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiforge.session import materialize

# Inputs proven to hold at most this many rows are numbered in one task.
SINGLE_TASK_ROWS = 200_000


def _running_offsets(counts: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Offset of each block = rows in all earlier blocks.

    ``counts`` has one row per block (partitions or groups), so this window
    is over a small table.
    """
    before = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def assign_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    start: int | Column = 1,
    group_cols: Sequence[str] | None = None,
    id_type: str = "bigint",
    bound: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order_cols`` (a total order).

    With ``group_cols`` (a non-null prefix of the order whose groups are
    bounded, such as disease and date for facts) rows are counted per group,
    the counts turned into offsets, and ``row_number`` runs inside each group.
    Without it the rows are range-partitioned on the order and sorted within
    partitions; each row's partition and position are recorded in the same
    stage and written to the shared folder, partitions are counted, and each
    row gets its partition's offset plus its position.
    ``start`` may be a scalar Column (for example the next free id).

    ``bound`` is a proven upper bound on the rows (such as the row count of
    the seed input); up to ``SINGLE_TASK_ROWS`` one ordered window numbers
    them in a single task, which is cheaper than either distributed method.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    order_cols = list(order_cols)
    if bound is not None and bound <= SINGLE_TASK_ROWS:
        ordered = Window.orderBy(*order_cols)
        return df.withColumn(id_col, (start_col + F.row_number().over(ordered) - 1).cast(id_type))
    if group_cols:
        group_cols = list(group_cols)
        rest = [c for c in order_cols if c not in group_cols]
        counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        # No forced broadcast: the offsets' size is only known at run time, so
        # adaptive execution picks the join; the join's hash partitioning on
        # the group keys is reused by the window below (one shuffle).
        offsets = _running_offsets(counts, group_cols).drop("_n")
        within = Window.partitionBy(*group_cols).orderBy(*rest)
        numbered = df.join(offsets, group_cols, "inner").withColumn(
            id_col, (start_col + F.col("_off") + F.row_number().over(within) - 1).cast(id_type)
        )
        return numbered.drop("_off")

    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("bigint")
    # Partition and position are taken in the same stage as the range shuffle
    # and stored as data, so they stay valid however the files are read back.
    tagged = materialize(
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", part)
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(part, 33))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(_running_offsets(counts, ["_part"]).drop("_n"))
    numbered = tagged.join(offsets, "_part", "inner").withColumn(
        id_col, (start_col + F.col("_off") + F.col("_idx")).cast(id_type)
    )
    return numbered.drop("_part", "_idx", "_off")
