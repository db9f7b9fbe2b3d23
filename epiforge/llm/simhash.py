"""Near-duplicate groups by SimHash fingerprints.

Documents get a 64-bit fingerprint of their word shingles. Two fingerprints
that differ in few bits agree on most of their blocks (the pigeonhole
principle), so they meet in a join on those blocks and are then verified by
their Hamming distance. Buckets that many different fingerprints share are not joined
pair by pair: their members meet at the values half-way between them, which
finds the same links with a number of rows in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiforge.llm.components import connected_components
from epiforge.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text, as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased, words are split at ASCII blanks, a text
    shorter than a shingle is one shingle. A bit is set if more than half of
    the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - width + 1
    for part in batched(zip(*(words[i:] for i in range(width))), 1 << 16):
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(shingle), 42) for shingle in part])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, print`` for every row; null and blank texts get print 0."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def _block_keys(max_distance: int, shared: int = 3) -> Column:
    """For each choice of ``shared`` among ``max_distance + shared`` blocks: its number and the fingerprint's bits there."""
    edges = np.linspace(0, BITS, max_distance + shared + 1).astype(int)
    blocks = [sum(1 << int(i) for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)))


def _meeting_points(max_distance: int) -> Column:
    """Values that two fingerprints have in common exactly if they differ in at most ``max_distance`` bits."""
    single = F.array(*(F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)))
    points = F.array(F.col("print"))
    for _ in range(max_distance // 2):
        points = F.array_distinct(F.flatten(F.transform(points, lambda p: F.concat(F.array(p), F.transform(single, lambda b: p.bitwiseXOR(b))))))
    if max_distance % 2:  # one more bit may differ: leave it out, and name it
        return F.flatten(F.transform(points, lambda p: F.transform(single, lambda b: F.struct(b.alias("left_out"), p.bitwiseAND(F.bitwise_not(b)).alias("rest")))))
    return points


def close_prints(prints: DataFrame, max_distance: int, crowd: int = 64) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints at most ``max_distance`` bits apart.

    Buckets of up to ``crowd`` fingerprints are joined and verified. Members of larger
    ones are linked through their meeting points, each held by few fingerprints.
    """
    keys = prints.select("print").distinct().select("print", F.explode(_block_keys(max_distance)).alias("k")).select("print", "k.*")
    sizes = keys.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(keys.join(sizes, ["choice", "bits"]))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    few = shared.where(F.col("members") <= crowd)
    links = (few.withColumnRenamed("print", "a").join(few.select("choice", "bits", F.col("print").alias("b")), ["choice", "bits"])
             .where((F.col("a") < F.col("b")) & near).select("a", "b"))
    crowded = shared.where(F.col("members") > crowd).select("print").distinct()
    met = (crowded.select("print", F.explode(_meeting_points(max_distance)).alias("point"))
           .groupBy("point").agg(F.sort_array(F.collect_set("print")).alias("near")).where(F.size("near") > 1)
           .select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, 2**31 - 1)).alias("b")))
    return links.unionByName(met)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ in at
    most ``max_distance`` bits (equal ones included). Null, empty and blank texts have
    print 0 and link like any other. Repeated rows share their group. An empty table
    gives an empty result. Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("low"))
    roots = connected_components(close_prints(prints, max_distance)).withColumnRenamed("node", "print")
    rooted = materialize(first.join(roots, "print", "left").select("print", "low", F.coalesce("root", "print").alias("root")))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", "print", "component_id")
