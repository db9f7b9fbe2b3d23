"""Language of a text by the nearest centroid.

A text is a vector of letter runs of one to three letters, weighted by how few texts hold them (TF-IDF) and scaled to length 1.
Each language has several centroids, since its texts differ in kind. The language of the centroid with the
largest cosine is the text's, unless the text lies further from it than any text it was made from.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiforge.session import materialize

BINS = 1 << 14
SLICE = 1 << 20  # characters of a text looked at together
MIXERS = [np.uint32(n) for n in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]  # odd numbers that spread hashes


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_runs(text: str | None) -> np.ndarray | None:
    """How often the text holds each run of up to three letters, by hash; word ends count as a letter. None without letters."""
    counts, found = np.zeros(BINS), False
    for start in range(0, len(text or ""), SLICE):
        codes = np.frombuffer(text[start : start + SLICE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter()[codes]
        if not letter.any():
            continue
        found = True
        codes = np.where(letter, codes, 0)
        codes = np.concatenate([[0], codes[letter | np.append(False, letter[:-1])], [0]]).astype(np.uint32)  # one blank after each word
        hashes = np.zeros(len(codes), np.uint32)
        for length, mixer in enumerate(MIXERS):
            hashes = (hashes[: len(codes) - length] ^ codes[length:]) * mixer
            hashes ^= hashes >> np.uint32(15)
            counts += np.bincount(hashes & np.uint32(BINS - 1), minlength=BINS)
    return counts if found else None


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of all languages, the weight of each letter run, and how far a centroid's own texts lie from it."""

    weights: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    reach: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language of the nearest centroid, the cosine to it, and whether the text is too far from it."""
        cosines = self.centroids @ _scaled(np.sqrt(counts) * self.weights)
        best = int(np.argmax(cosines))
        cosine = float(np.clip(cosines[best], 0, 1))
        return self.langs[best], cosine, cosine < self.reach[best]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector with length 1, in single precision; zero stays zero."""
    length = np.sqrt((vectors**2).sum(axis=-1, keepdims=True))
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def _cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the vectors by cosine, and the smallest cosine of a member to each. Starts from vectors far from each other."""
    chosen = [_scaled(vectors.sum(axis=0))]
    for _ in range(clusters - 1):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen)
    for _ in range(steps):
        cosines = vectors @ centroids.T
        nearest = cosines.argmax(axis=1)
        held = np.unique(nearest)
        new = np.array([_scaled(vectors[nearest == i].sum(axis=0)) for i in held])
        if new.shape == centroids.shape and np.allclose(new, centroids, atol=1e-6):
            break
        centroids = new
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    return centroids, np.array([cosines[nearest == i, i].min(initial=1) for i in range(len(centroids))])


def fit_languages(texts: list[tuple[str, np.ndarray]], clusters: int = 4) -> LanguageModel:
    """Fit on pairs of language and letter runs."""
    names = sorted({lang for lang, _ in texts})
    counts = np.array([runs for _, runs in texts], np.float32).reshape(-1, BINS)
    weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _scaled(np.sqrt(counts) * weights)
    groups = [_cluster(vectors[[i for i, (lang, _) in enumerate(texts) if lang == name]], clusters) for name in names]
    return LanguageModel(
        weights, np.concatenate([np.zeros((0, BINS), np.float32), *(centroids for centroids, _ in groups)]),
        [name for name, (centroids, _) in zip(names, groups) for _ in centroids], np.concatenate([[], *(reach for _, reach in groups)]),
    )


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 2000,
                    clusters: int = 4, most_languages: int = 200) -> LanguageModel:
    """Learn from the texts of ``docs`` with a language, whole texts each.

    About ``sample`` texts are learnt from, equally many of each language where there are enough, chosen by a hash of their id. Of more than ``most_languages``
    languages the most frequent are learnt. These bounds hold for training only; they let one task fit the
    centroids. Texts without letters teach nothing. Without any other text the model knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    share = F.least(F.lit(1.0), F.lit(sample) / F.count(F.lit(1)).over(Window.partitionBy()) / F.col("count"))
    shares = counts.select("lang", share.alias("share"))
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < F.col("share") * (1 << 32))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, letter_runs(text)) for lang, text in zip(*(column.to_pylist() for column in batch.columns))]
            found = [(lang, runs.astype("<f4").tobytes()) for lang, runs in found if runs is not None]
            yield pa.record_batch([pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.binary()))], ["lang", "runs"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield pa.record_batch([pa.array([pickle.dumps(fit_languages([(lang, np.frombuffer(runs, "<f4")) for lang, runs in rows], clusters))])], ["model"])

    vectors = materialize(chosen.select("lang", "text").mapInArrow(read, "lang string, runs binary"))
    trained = vectors.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(trained.model) if trained else fit_languages([])


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Language of every whole text, as a struct of ``lang, score, rejected``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1, and ``rejected`` tells that the text is
    further from it than any text it was made from, so that its language may be none of those learnt. Null texts, texts without letters and all texts
    under a model that knows no language get ``und``, 0 and true.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        runs = (letter_runs(text.as_py()) if model.langs else None for text in texts)
        return pa.array([dict(zip(("lang", "score", "rejected"), ("und", 0.0, True) if counts is None else model.nearest(counts))) for counts in runs], kind)

    return identify(text)
