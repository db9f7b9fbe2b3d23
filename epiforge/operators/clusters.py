"""Clusters of near-identical texts: connected components under edit distance <= 2.

Short texts are linked without comparing any pair. Each emits *wildcard keys*: the
text with up to two edit slots replaced by a wildcard character, where a slot
either covers one character (substitution or deletion) or none (insertion).
Two texts share a key exactly when their edit distance (single Unicode code
points) is at most 2, so every key is a clique of linked texts and the
components of the text graph are the components of the bipartite
text-key graph. Those are found by min-label propagation: each round is two
grouped aggregations (keys take the smallest label of their texts, texts the
smallest label of their keys), written to the shared folder to cut lineage,
until no label changes. Keys held by a single text are dropped up front.

The number of wildcard keys grows with the square of a text's length, so longer texts are linked through *segments*: two edits leave
one third of a text as it is, moved by two characters at most. Texts that share such a third are compared. A pair of texts
within reach of each other is either short or long as a whole, as the two groups overlap by two characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiforge.session import materialize

# Wildcard: a control character that does not occur in place names.
WILDCARD = "\u0001"
_REST = 1 << 30
EDITS = 2
SHORT = 24  # characters; a third of a longer text is telling enough to compare the texts that share it


def one_slot_keys(k: Column) -> Column:
    """The text itself, each character replaced by the wildcard, and the wildcard inserted anywhere."""
    n = F.length(k)
    w = F.lit(WILDCARD)
    subst = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda p: F.concat(F.substring(k, F.lit(1), p - 1), w, F.substring(k, p + 1, F.lit(_REST))),
    )
    insert = F.transform(
        F.sequence(F.lit(1), n + 1),
        lambda p: F.concat(F.substring(k, F.lit(1), p - 1), w, F.substring(k, p, F.lit(_REST))),
    )
    return F.concat(F.array(k), subst, insert)


def wildcard_keys(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, key) rows: every key reachable with at most two wildcard slots."""
    base = texts.select(F.col(text_col).alias("text"))
    two = F.array_distinct(F.flatten(F.transform(one_slot_keys(base["text"]), one_slot_keys)))
    return base.select(base["text"], F.explode(two).alias("key"))


def segment_links(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, other) rows: every two different texts at edit distance <= 2, ``other`` being no longer than ``text``.

    Each text emits its three segments, and what it holds at the places where a text of its length or up to two
    characters less would have them. Segments are matched by hash, then the texts compared in full.
    """
    base = texts.select(F.col(text_col).alias("text"), F.length(text_col).alias("n"))
    numbered = F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("segment")
    third = F.floor(F.col("length") / (EDITS + 1)).cast("int")
    size = F.when(F.col("segment") == EDITS, F.col("length") - EDITS * third).otherwise(third)
    hashed = lambda start: F.xxhash64(F.substring("text", start, size)).alias("hash")
    own = base.select("text", F.col("n").alias("length"), numbered)
    own = own.select(F.col("text").alias("other"), "length", "segment", hashed(F.col("segment") * third + 1))
    found = base.select("text", "n", F.explode(F.sequence(F.col("n") - EDITS, "n")).alias("length")).select("*", numbered)
    found = found.select("*", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("moved")).withColumn("start", F.col("segment") * third + 1 + F.col("moved"))
    found = found.where((F.col("start") >= 1) & (F.col("start") + size - 1 <= F.col("n"))).select("text", "length", "segment", hashed(F.col("start")))
    pairs = found.join(own, ["length", "segment", "hash"]).where("text != other").select("text", "other").distinct()
    return pairs.where(F.levenshtein("text", "other", EDITS) >= 0)


def near_duplicate_components(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Connected components of texts under edit distance <= 2.

    Output: text, cluster (the smallest text of its component in binary
    order), cluster_size.
    """
    distinct = texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct()
    keys = wildcard_keys(distinct.where(F.length("text") <= SHORT + EDITS))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    links = segment_links(distinct.where(F.length("text") > SHORT))
    linked = links.select(F.explode(F.array("text", "other")).alias("text"), F.col("other").alias("key")).distinct()
    edges = materialize(keys.join(shared, "key", "left_semi").select("text", "key").unionByName(linked))
    labels = materialize(distinct.select("text", F.col("text").alias("label")))
    while True:
        key_label = edges.join(labels, "text").groupBy("key").agg(F.min("label").alias("label"))
        via_keys = edges.join(key_label, "key").select("text", "label")
        new = materialize(
            labels.unionByName(via_keys).groupBy("text").agg(F.min("label").alias("label"))
        )
        changed = new.join(labels.withColumnRenamed("label", "_old"), "text").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "text", F.col("label").alias("cluster"), F.col("cluster_size").cast("bigint")
    )
