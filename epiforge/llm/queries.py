"""Jobs over the landed tables: each applies one operator to a whole table and returns its full result.

Every job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.llm import collocations, exact_dedup, fit_packing, language_id, mixing, neighbours, simhash, toxicity, url_filter, window_packing

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The 50k byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: the score and the verdict from 0.3 on, with the held-out quarter marked."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def label_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest id with the same text, the number of copies and the text's digest."""
    return exact_dedup.label_copies(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document, so that sources meet their targets."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training windows of 1024 tokens, with a checksum of its ids."""
    pieces = window_packing.pack_in_order(_table(spark, data_dir, "documents"), tokenizer_path(), size=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


URL_RULES = [
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address; what the rules decide is also what the classifier learns from."""
    pages = _table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.labels_from_rules(pages, URL_RULES), URL_RULES)


def pack_id_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as a matrix of token ids 1024 wide, with segment ends and restarting positions."""
    return fit_packing.pack_best_fit(_table(spark, data_dir, "documents"), tokenizer_path())


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id, among all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def rank_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words bind each other most, with the counts behind their scores."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"), least=30, longest=4, top=2000)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out quarter.

    Every text with a letter gets the nearest language; ``rejected`` tells which are unlike all texts of that language.
    """
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.identify_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
