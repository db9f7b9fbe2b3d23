"""Token counts of the documents in flat files of token ids.

Such files hold nothing but ids, with a separator after each document and no index. They are
read in blocks by many tasks; each block finds its separators in one vectorised search. A document may begin many
blocks before the one that ends it, so a running maximum over the blocks of a file carries the last separator
forward, and a running sum numbers the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiforge.session import materialize


def _find_ends(separator: int, width: int):
    """Task function: rows of ``path, offset, tokens, is_last`` gain the separators' places in the block."""
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, open_end = [], []
            for path, offset, tokens, is_last in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file:///") else path)
                with store.open_input_file(place) as file:
                    ids = np.frombuffer(file.read_at(tokens * width, offset * width), kind)
                found = np.flatnonzero(ids == separator) + 1
                cut_off = bool(is_last and (not len(found) or found[-1] < tokens))
                ends.append(np.append(found, tokens) if cut_off else found)
                open_end.append(cut_off)
            yield batch.append_column("ends", pa.array(ends, pa.list_(pa.int64()))).append_column("open_end", pa.array(open_end))

    return run


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = 1 << 22) -> DataFrame:
    """``path, document, start, tokens, terminated``: one row per document of the files in ``path``.

    Ids are little-endian and unsigned, ``width`` bytes each. Documents count from 0 in each file; ``start`` is the position of
    the first id and ``tokens`` leaves the separator out. Two separators in a row hold an empty document. Ids after
    the last separator are a document that is not ``terminated``; a trailing part of an id is ignored. Empty files give no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", F.floor(F.col("length") / width).alias("ids"))
    offsets = F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_tokens).cast("long"))
    blocks = files.where("ids > 0").select("path", "ids", F.explode(offsets).alias("offset"))
    left = F.col("ids") - F.col("offset")
    blocks = blocks.select("path", "offset", F.least(left, F.lit(block_tokens)).alias("tokens"), (left <= block_tokens).alias("is_last"))
    tasks = max(1, blocks.count())
    schema = "path string, offset long, tokens long, is_last boolean, ends array<long>, open_end boolean"
    scanned = materialize(blocks.repartition(tasks, "path", "offset").mapInArrow(_find_ends(separator, width), schema))

    before = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("path", "offset", F.size("ends").alias("documents"), (F.col("offset") + F.try_element_at("ends", F.lit(-1))).alias("last_end"))
    carried = summary.select("path", "offset", F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("first"), F.coalesce(F.max("last_end").over(before), F.lit(0)).alias("open_start"))
    ends = scanned.where(F.size("ends") > 0).join(carried, ["path", "offset"]).select("*", F.posexplode("ends").alias("place", "end"))
    start = F.when(F.col("place") == 0, F.col("open_start")).otherwise(F.col("offset") + F.get("ends", F.col("place") - 1))
    terminated = ~(F.col("open_end") & (F.col("place") == F.size("ends") - 1))
    return (ends.select("path", (F.col("first") + F.col("place")).alias("document"), start.alias("start"), (F.col("offset") + F.col("end")).alias("end"), terminated.alias("terminated"))
            .select("path", "document", "start", (F.col("end") - F.col("start") - F.col("terminated").cast("int")).alias("tokens"), "terminated"))
