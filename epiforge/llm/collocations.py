"""Phrases whose words stand together more often than their parts do, mined as relations.

The relation of level k holds every occurrence of a phrase of k words, sorted by piece of text and position. The next
level is its merge-join with the words that follow at the adjacent position, after a semi-join with
the phrases that are frequent enough: no phrase can be more frequent than one it contains. Counting
the groups of a level gives its frequent phrases.

Most pairs of frequent words are rare. So the groups are first counted by a hash alone, and only phrases with a frequent hash
are written out and counted exactly. Both semi-joins go through bitmaps of fixed size: what passes by chance costs time, not correctness.

A relation is stored in blocks of whole pieces. In a block, positions run on through all pieces, an empty one stands
between two pieces, and phrases are numbered; so joining adjacent positions means shifting an array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiforge.session import checkpoint_root, new_run_id

BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# words: number of the word at each position; groups: number of the phrase that starts there; -1 for none.
BLOCK = "lang string, words binary, vocabulary array<string>, groups binary, phrases array<string>, counts array<long>"
FILTER_BITS = 1 << 26
ROW_GROUP_BYTES = 1 << 24
BATCH_BYTES = 1 << 23
PLACE_SHIFT = 24  # phrases are counted by the other 40 bits of their hash
Batches = Iterator[pa.RecordBatch]


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(lang: str, words: np.ndarray, vocabulary: pa.Array, groups: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({
        "lang": pa.array([lang], pa.string()), "words": pa.array([words.astype("<i4").tobytes()]), "vocabulary": _list(vocabulary),
        "groups": pa.array([groups.astype("<i4").tobytes()]), "phrases": _list(phrases), "counts": _list(pa.array(counts, pa.int64())),
    })


def _parts(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The texts' bytes, a break after each text, in parts of about ``size`` that hold whole pieces."""
    held, length = [], 0
    for text in texts:
        held.append(text.as_buffer())
        length += held[-1].size + 1
        if length >= size:
            yield from _cut(held, size)
            held, length = [], 0
    yield from _cut(held, size)


def _cut(texts: list[pa.Buffer], size: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    breaks = np.flatnonzero(KINDS[data] == BREAK)
    start = 0
    while start < len(data):
        stop = int(breaks[min(np.searchsorted(breaks, start + size), len(breaks) - 1)]) + 1
        yield data[start:stop]
        start = stop


def _words(part: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Numbers of the words in turn, with -1 before every piece and at the end, and the distinct words."""
    kinds = KINDS[part]
    inside = kinds == 0
    change = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[part[inside]])]).dictionary_encode()
    opens = np.diff(np.cumsum(kinds == BREAK)[starts], prepend=-1) > 0
    numbers = np.full(len(starts) + int(opens.sum()) + 1, -1, np.int32)
    numbers[np.arange(len(starts)) + np.cumsum(opens)] = words.indices.to_numpy()
    return numbers, words.dictionary


def _read_words(size: int) -> Callable[[Batches], Batches]:
    """Task function: documents (``lang, text``) to the relation of single words."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                for part in _parts(batch.column(1).filter(pc.equal(langs.indices, number)), size):
                    numbers, words = _words(part)
                    if len(words):  # as phrases of one word; a second list of the words would only repeat them
                        yield _block(lang, numbers[:0], words[:0], numbers, words, np.bincount(numbers[numbers >= 0], minlength=len(words)))

    return run


def _hashes(phrases: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(phrase, seed) for phrase in phrases.to_pylist()), np.uint64, len(phrases))


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(len(bitmap) * 8)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


@dataclass
class _Join:
    """One block of a relation joined with the words that follow: positions, and the distinct pairs of phrase and next word."""

    row: dict[str, pa.Scalar]
    length: int  # of the longer phrases
    frequent: np.ndarray

    def __post_init__(self) -> None:
        self.lang = self.row["lang"].as_py()
        self.groups, words = (np.frombuffer(self.row[name].as_buffer(), "<i4") for name in ("groups", "words"))
        self.phrases, self.vocabulary = self.row["phrases"].values, self.row["vocabulary"].values
        if self.length == 2:
            words, self.vocabulary = self.groups, self.phrases
        seed = xxhash.xxh64_intdigest(self.lang, 42)
        hashes = _hashes(self.phrases, seed)
        alive = np.append(_passes(self.frequent, hashes), False)[self.groups]  # the last is for -1
        self.at = np.flatnonzero(alive[:-1] & alive[1:])
        following, self.next_word = np.unique(words[self.at + self.length - 1], return_inverse=True)
        self.vocabulary = self.vocabulary.take(pa.array(following))
        pairs, self.pair_at, self.counts = np.unique(self.groups[self.at] * np.int64(len(following)) + self.next_word, return_inverse=True, return_counts=True)
        self.first, self.last = np.divmod(pairs, max(1, len(following)))
        mixed = (hashes[self.first] * np.uint64(0x9E3779B97F4A7C15) + _hashes(self.vocabulary, seed)[self.last]) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.hashes = mixed >> np.uint64(PLACE_SHIFT)


def _joins(batches: Batches, length: int, frequent: np.ndarray) -> Iterator[_Join]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield _Join({name: batch.column(name)[row] for name in batch.schema.names}, length, frequent)


def _count_places(length: int, frequent: np.ndarray) -> Callable[[Batches], Batches]:
    """Task function: how often each hash of a phrase of ``length`` words occurs in a block."""
    def run(batches: Batches) -> Batches:
        for join in _joins(batches, length, frequent):
            yield pa.record_batch([_list(pa.array(join.hashes.astype(np.int64))), _list(pa.array(join.counts, pa.int64()))], ["places", "counts"])

    return run


def _extend(length: int, frequent: np.ndarray, likely: np.ndarray) -> Callable[[Batches], Batches]:
    """Task function: the relation of ``length - 1`` words to that of ``length``, without phrases whose hash is rare."""
    def run(batches: Batches) -> Batches:
        for join in _joins(batches, length, frequent):
            kept = _passes(likely, join.hashes)
            at = np.flatnonzero(kept[join.pair_at])
            words, groups = np.full(len(join.groups), -1, np.int32), np.full(len(join.groups), -1, np.int32)
            words[join.at[at] + length - 1] = join.next_word[at]
            groups[join.at[at]] = (np.cumsum(kept) - 1)[join.pair_at[at]]
            phrases = pc.binary_join_element_wise(join.phrases.take(pa.array(join.first[kept])), join.vocabulary.take(pa.array(join.last[kept])), " ")
            yield _block(join.lang, words, join.vocabulary, groups, phrases, join.counts[kept])

    return run


def _persist(relation: DataFrame) -> DataFrame:
    """Write a relation to the shared folder, well compressed, and read it back.

    Parquet holds a row group in memory and by default first looks at its size after 100 rows. A block of a relation is a row of
    many megabytes, so the size is looked at from the first row on, and a task holds a few blocks however many it writes or reads.
    """
    path = f"{checkpoint_root(relation.sparkSession)}/epiforge-stage/{new_run_id()}"
    relation.write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}).parquet(path)
    return relation.sparkSession.read.parquet(path)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand a few blocks at a time to their Python functions; Spark and Python each hold what is handed over."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every hash of the one column is set; few others are."""
    place = F.pmod(hashes[0], F.lit(FILTER_BITS)).alias("place")
    bit = F.expr("shiftleft(1, CAST(place & 7 AS INT))")
    held = hashes.select(place).groupBy(F.shiftright("place", 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[held["byte"].to_numpy()] = held["bits"].to_numpy()
    return bitmap


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text", lang_col: str = "lang",
                     block_bytes: int = 1 << 21) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's number of words.

    The first table has ``lang, phrase, length, f``, the second ``lang, n``. Both count whole texts: pieces end at
    ``. , ; : ! ?`` and line ends, words at spaces and tabs, and A to Z count as lower case. Null texts are empty, and a null language is
    ``und``. Repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    relation = _persist(texts.mapInArrow(_read_words(block_bytes), BLOCK))
    totals = relation.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)).alias("n"))
    levels = []
    for length in range(1, longest + 1):
        if length > 1:
            frequent = _bitmap(levels[-1].select(F.xxhash64("lang", "phrase")))
            places = relation.mapInArrow(_count_places(length, frequent), "places array<long>, counts array<long>")
            places = places.select(F.explode(F.arrays_zip("places", "counts")).alias("at")).groupBy("at.places").agg(F.sum("at.counts").alias("f"))
            relation = _persist(relation.mapInArrow(_extend(length, frequent, _bitmap(places.where(F.col("f") >= least).select("places"))), BLOCK))
        groups = relation.select("lang", F.explode(F.arrays_zip("phrases", "counts")).alias("group")).select("lang", "group.*")
        counted = groups.groupBy("lang", F.col("phrases").alias("phrase")).agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
        levels.append(_persist(counted.select("lang", "phrase", F.lit(length).alias("length"), "f")))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found, totals


def _runs(words: Column, length: Column, shortest: int, longest: Column) -> Column:
    """All runs of ``shortest`` to ``longest`` words as phrases."""
    starts = lambda size: F.transform(F.sequence(F.lit(1), length - size + 1), lambda start: F.array_join(F.slice(words, start, size), " "))
    return F.flatten(F.transform(F.sequence(F.lit(shortest), longest), starts))


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered_percent: int = 80,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``, is cut in two where its parts, which
    occur ``l`` and ``r`` times, bind it least; ``score`` is then 2,000,000 a / (l + r), rounded down. A phrase is left out
    if ``covered_percent`` of its occurrences or more lie inside one longer phrase. Ties go to the more
    frequent phrase, then by bytes. ``n`` is the language's number of words. See :func:`frequent_phrases` for what counts as
    a word and for odd rows. An empty table gives an empty result.
    """
    with _small_batches(docs.sparkSession):
        frequent, totals = frequent_phrases(docs, least, longest, text_col, lang_col)
    words = F.split("phrase", " ", -1)
    long = frequent.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"))

    cut = long.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cut = cut.withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ")).withColumn("rest", F.array_join(F.slice(words, F.col("cut") + 1, F.col("length")), " "))
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(frequent.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    inner = frequent.where("length > 2").select("lang", "f", F.explode(_runs(words, F.col("length"), 2, F.col("length") - 1)).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    covered = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {covered_percent} * CAST(a AS DECIMAL(20, 0))")
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).select("lang", "phrase", "a", "weakest.*")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
