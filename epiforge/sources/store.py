"""Versioned Parquet tables in a shared folder.

Parquet files cannot be updated in place, and overwriting a folder that the
same plan reads destroys it. A table is therefore a folder of immutable
versions ``<root>/<table>/v=<run id>``; a write stages a new version and the
newest version holding Spark's ``_SUCCESS`` marker is the table. Replacing a
table never deletes the previous version, a half-written version is never
read, and a rerun that writes the same rows gives an identical table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiforge.session import new_run_id, warehouse_root


class TableStore:
    """Read and replace warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    # Hadoop FileSystem access through the JVM works for local, HDFS and object stores.
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def versions(self, table: str) -> list[str]:
        """Committed versions of ``table``, oldest first."""
        fs, p = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
        return sorted(names)

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def path_of(self, table: str) -> str:
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        return f"{self.root}/{table}/{versions[-1]}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(table))

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> str:
        """Stage ``df`` as a new version of ``table``; returns its folder."""
        path = f"{self.root}/{table}/v={new_run_id()}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace(self, table: str, df: DataFrame, **kwargs) -> DataFrame:
        """Write a new version and return it read back (lineage cut)."""
        path = self.write(table, df, **kwargs)
        return self.spark.read.parquet(path)
