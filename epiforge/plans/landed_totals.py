"""Sums per date and place that grow file by file, so that a late file only adds its own part.

Every landed feed file is summed once. Its sums are kept with a mark that changes when the file does; the facts add up the sums of the files
that are there now. A file that was rewritten is read again, and one that was removed no longer counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiforge.plans.context import Inputs
from epiforge.plans.feeds import FEED_MEASURES, FEEDS, parsed_rows, sum_accepted
from epiforge.schemas import INPUT_SCHEMAS
from epiforge.session import new_run_id, warehouse_root
from epiforge.sources.store import TableStore


def _file_mark() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")


def _all_versions(store: TableStore, table: str, schema: str) -> DataFrame:
    """Every batch ever written to ``table``, not only the newest."""
    paths = [f"{store.root}/{table}/{version}" for version in store.versions(table)]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def landed_place_totals(inputs: Inputs) -> DataFrame:
    """Sums per feed, source, date and place text over the feed files of ``inputs``; reads only files not summed before.

    ``source`` is the archive member or table, ``raw_rows`` the number of rows summed. A key may have a row for each batch of files. A batch counts once it is listed, after its sums are written, so a
    stopped run leaves nothing that counts twice.
    """
    spark, folder = inputs.spark, inputs.data_dir.rstrip("/")
    store = TableStore(spark, f"{warehouse_root(spark)}/landed-source-totals/{hashlib.sha256(folder.encode()).hexdigest()[:16]}")
    paths = {spec.table: f"{folder}/{spec.table}.parquet" for spec in FEEDS}
    listing = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.lit(table).alias("table"), _file_mark().alias("file"), F.col("_metadata.file_path").alias("path"))
               for table, path in paths.items()]
    landed = listing[0]
    for part in listing[1:]:
        landed = landed.unionByName(part)
    landed = landed.where(F.col("path").endswith(".parquet"))

    listed = _all_versions(store, "files", "file long, batch string")
    new = landed.join(listed, "file", "left_anti").select("table", "path", "file").collect()  # names only
    if new:
        batch, fresh = new_run_id(), Inputs(spark, folder)
        feeds = [spec for spec in FEEDS if any(row.table == spec.table for row in new)]
        for spec in feeds:
            fresh._tables[spec.table] = spark.read.schema(INPUT_SCHEMAS[spec.table]).parquet(*(row.path for row in new if row.table == spec.table))
        sums = sum_accepted(parsed_rows(fresh, feeds, file=_file_mark()), ["file", "feed", "source", "_date", "place"])
        store.write("sums", sums.withColumn("batch", F.lit(batch)))
        store.write("files", spark.createDataFrame([(row.file, batch) for row in new], "file long, batch string").coalesce(1))
        listed = _all_versions(store, "files", "file long, batch string")
    kinds = ", ".join(f"{m} decimal(38,0)" for m in ("raw_rows", *FEED_MEASURES))
    sums = _all_versions(store, "sums", f"file long, feed string, source string, _date date, place string, {kinds}, batch string")
    return sums.join(listed.join(landed.select("file"), "file", "left_semi"), ["file", "batch"], "left_semi").drop("file", "batch")
