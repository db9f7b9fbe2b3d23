"""Exact deduplication that no single popular text can slow down.

Copies are combined in three steps, each comparing the whole normalised text
and not only its digest: within every input partition (the partial aggregate),
then per digest and salt, then across the salts of a digest. Only digests
that hold more than a thousandth of all rows are salted, so ordinary texts
move through one exchange and the last step sees a bounded number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiforge.llm.text import collapse_blanks
from epiforge.session import materialize


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = 32, hot_digests: int = 1000) -> DataFrame:
    """Label every row of ``docs`` with the copy that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: one row per
    input row. ``keep_id`` is the smallest id among equal texts, ``kept`` tells
    whether the row carries it. Runs of ASCII blanks count as one space, null texts as empty. Null ids count in
    ``group_size`` and never win against a number; rows repeated with one id share
    its verdict. An empty table gives an empty result. Other columns of ``docs`` are ignored.

    At most ``hot_digests`` digests, each held by more than that fraction of
    the rows, are spread over ``salts`` groups.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), collapse_blanks(F.col(text_col)).alias("content"))
    digest = F.sha2("content", 256)
    # With the digest, these two tell texts apart once the merge has compared them in full.
    traits = [F.xxhash64("content").alias("check"), F.octet_length("content").alias("size")]
    marks = materialize(rows.select("doc_id", digest.alias("digest"), *traits))

    threshold = max(1, marks.count() // hot_digests)
    hot = [r.digest for r in marks.groupBy("digest").count().where(F.col("count") > threshold).select("digest").collect()]
    is_hot = F.col("digest").isin(hot) if hot else F.lit(False)

    def merged(source: DataFrame, *salt: Column) -> DataFrame:
        return source.groupBy("digest", "content", *salt).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    rows = rows.withColumn("digest", digest)
    cold_groups = merged(rows.where(~is_hot)).select("digest", *traits, "keep_id", "group_size")
    result = marks.where(~is_hot).join(cold_groups, ["digest", "check", "size"])
    if hot:
        salted = merged(rows.where(is_hot), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        hot_groups = salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        # One row for each hot digest, so the broadcast is bounded by hot_digests.
        small = F.broadcast(hot_groups.select("digest", *traits, "keep_id", "group_size"))
        result = result.unionByName(marks.where(is_hot).join(small, ["digest", "check", "size"]))
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
