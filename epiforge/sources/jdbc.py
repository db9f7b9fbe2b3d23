"""JDBC scans and appends for warehouses kept in a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read chosen columns of a table, optionally split into parallel range reads.

    Filters on the result are pushed into the database's WHERE clause by
    Spark; the column list becomes its SELECT list.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    properties: dict | None = None,
    truncate_first: bool = False,
) -> None:
    """Append rows by column name (absent columns become NULL in the database).

    With ``truncate_first`` the table is emptied and reloaded in one write
    (``TRUNCATE`` keeps the table definition), so reruns do not duplicate.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batchsize))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if truncate_first:
        writer.option("truncate", "true").mode("overwrite").save()
    else:
        writer.mode("append").save()
