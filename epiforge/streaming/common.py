"""Shared pieces of the streaming jobs: stable locations and idempotent keyed upserts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from epiforge.session import checkpoint_root
from epiforge.sources.store import TableStore


def stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder of one stream over one source: its checkpoint and its result table.

    The same stream over the same source always resumes from the same
    checkpoint, so a restart neither loses nor repeats rows.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/epiforge-streams/{name}-{digest}"


def table_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder to stream a landed table from, and the file name to pick there if the table is one file."""
    name = f"{table}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{data_dir.rstrip('/')}/{name}", None
    return data_dir.rstrip("/"), name


def upsert_batch(store: TableStore, table: str, keys: list[str], updates: DataFrame) -> None:
    """Replace the rows of ``keys`` present in ``updates`` by the update rows.

    Used from ``foreachBatch`` with an update-mode aggregation, whose rows
    carry the full running value of each key: re-running a batch after a
    failure writes the same rows again, so the upsert is idempotent.
    """
    if store.exists(table):
        current = store.read(table)
        merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = updates
    store.write(table, merged)
