"""From raw documents to packed training windows, stage by stage.

Every stage gets the session, the documents that the stage before it kept, and the folder
of the landed tables. It returns documents with the columns it got; the last
returns the packed pieces. ``run`` writes each stage's result to the shared
folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.llm import exact_dedup, mixing, queries, simhash, toxicity, window_packing
from epiforge.session import materialize


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, since ids may be null or repeated, and that column's name.

    It is written before anything reads it: numbers given anew by each scan might differ.
    """
    key = _free_name(docs, "_row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id())), key


def _chosen(keyed: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The documents whose key is the ``doc_id`` of one of ``rows``, without the key."""
    return keyed.join(rows.select(F.col("doc_id").alias(key)), key, "left_semi").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, docs.text) < queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    keyed, key = _keyed(docs)
    return _chosen(keyed, key, exact_dedup.label_copies(keyed, id_col=key).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicate_groups(keyed, id_col=key, shingle_words=3, max_distance=2)
    return _chosen(keyed, key, groups.where("doc_id = component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    keyed, key = _keyed(docs)
    copies = _free_name(docs, "_copies")
    taken = mixing.mix_sources(keyed, id_col=key).where("copies > 0").select(F.col("doc_id").alias(key), F.sequence(F.lit(1), F.col("copies")).alias(copies))
    return keyed.join(taken, key).withColumn(copies, F.explode(copies)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training windows of 1024 tokens, with the ids of every piece."""
    return window_packing.pack_in_order(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
