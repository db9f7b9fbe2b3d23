"""Toxicity scores from a subsequence string kernel.

Insults are recognised letter by letter, so that gaps ("i d i o t") and inserted
characters ("id.iot", "idxiot") matter little. The kernel of two words counts the four-letter
subsequences they share, within a short span and weighted down for each letter skipped. A support vector
machine is trained on labelled sentences in the space that a set of landmark words spans (the
Nyström method). Each landmark is a weighted list of subsequences, so the trained machine folds
into one table of weights per subsequence, and scoring a text is a few passes over its letters.
"""

from __future__ import annotations

import pickle
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 5  # letters from the first to the last of a subsequence
DECAY = 0.5  # weight of each letter skipped
SHAPES = [(a, b, c, DECAY ** (c - 3)) for a, b, c in combinations(range(1, SPAN), 3)]
BLANK, CLASSES = 1, 32
SLICE = 1 << 20  # letters of a text looked at together


def _letter_classes() -> np.ndarray:
    """Class of each character: 0 is ignored, 1 a blank, a to z have their own, other letters share the rest."""
    table = np.zeros(1 << 16, np.intp)
    for code in range(1 << 16):
        char = chr(code)
        if char.isspace():
            table[code] = BLANK
        elif "a" <= char <= "z":
            table[code] = 2 + ord(char) - ord("a")
        elif char.isalpha():
            table[code] = 28 + code % (CLASSES - 28)
    return table


CLASS_OF = _letter_classes()


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of the text, a blank before each word, and the positions of these blanks.

    Words of a single letter that follow each other become one word, as in "i d i o t".
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = CLASS_OF[np.minimum(codes, 0xFFFF)]
    letters = letters[letters > 0]
    blanks = np.flatnonzero(letters == BLANK)
    lengths = np.diff(blanks) - 1
    empty = lengths == 0
    single = lengths == 1
    joined = np.concatenate([[False], single[1:] & single[:-1]])
    keep = np.ones(len(letters), bool)
    keep[blanks[:-1][empty | joined]] = False
    keep[blanks[-1]] = False
    letters = letters[keep]
    return letters, np.flatnonzero(letters == BLANK)


def _subsequences(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: the codes of the subsequences from each position on, which of them stay in one word, and their weight."""
    ends = np.append(starts[1:], len(letters))
    room = np.repeat(ends, ends - starts) - np.arange(len(letters))
    pairs = {gap: letters[:-gap] * CLASSES + letters[gap:] for gap in range(1, SPAN - 2)}
    for a, b, c, weight in SHAPES:
        if len(letters) > c:
            size = len(letters) - c
            yield pairs[a][:size] * CLASSES**2 + pairs[c - b][b : b + size], room[:size] > c, weight


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequences, taking them all as different; short words count as of seven letters."""
    return np.sqrt(sum((np.maximum(lengths, 8) - c) * weight**2 for *_, c, weight in SHAPES))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights per subsequence, and how a text's worst words make its score."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray  # of the traits that text_traits() gives, and a constant

    def word_margins(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(letters), np.float32)
        for codes, inside, weight in _subsequences(letters, starts):
            sums[: len(codes)] += np.take(self.weights, codes) * (inside * np.float32(weight))
        lengths = np.diff(np.append(starts, len(letters)))
        return np.add.reduceat(sums, starts) / _norms(lengths) + self.bias

    def text_traits(self, text: str | None) -> tuple[float, float]:
        """Largest margin of a word (between -1 and 1) and the logarithm of the number of toxic words, over the whole text."""
        worst, toxic = -1.0, 0
        for part in _slices(text or ""):
            letters, starts = _words(part)
            if len(starts):
                margins = self.word_margins(letters, starts)
                worst, toxic = max(worst, float(margins.max())), toxic + int((margins > 0).sum())
        return min(worst, 1.0), float(np.log1p(toxic))

    def score(self, text: str | None) -> float:
        """Between 0 and 1; texts without words get the score of a text without toxic ones."""
        return float(1 / (1 + np.exp(-np.dot(self.calibration, (*self.text_traits(text), 1.0)))))


def _slices(text: str) -> Iterator[str]:
    """The text in parts of bounded size, cut at blanks where there are any."""
    start = 0
    while start < len(text):
        end = start + SLICE
        if end < len(text):
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end), start) + 1
            end = start + SLICE if end == start + 1 else end
        yield text[start:end]
        start = end


def _features(words: list[str], columns: np.ndarray) -> np.ndarray:
    """Normalised vectors of the words over the given subsequence codes."""
    letters, starts = _words(" ".join(words))
    lengths = np.diff(np.append(starts, len(letters)))
    word_at = np.repeat(np.arange(len(words)), lengths)
    out = np.zeros((len(words), len(columns)), np.float32)
    for codes, inside, weight in _subsequences(letters, starts):
        place = np.minimum(np.searchsorted(columns, codes), len(columns) - 1)
        known = inside & (columns[place] == codes)
        np.add.at(out, (word_at[: len(codes)][known], place[known]), weight)
    return out / _norms(lengths)[:, None].astype(np.float32)


def _train_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-3, steps: int = 40) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        wrong = y * (x @ w.astype(np.float32)) < 1
        hessian, target = ridge * np.eye(len(w)), np.zeros(len(w))
        for rows in np.array_split(np.flatnonzero(wrong), 1 + wrong.sum() // 4000):
            active = x[rows].astype(np.float64)
            hessian += active.T @ (cost[rows, None] * active)
            target += active.T @ (cost[rows] * y[rows])
        new = np.linalg.solve(hessian, target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, with a little shrinkage."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = x.T @ ((p * (1 - p))[:, None] * x) + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(h, x.T @ (p - y) + 1e-2 * w)
    return w


def _new_words(text: str, seen: set[int]) -> set[str]:
    """Words of the text's sentences other than those in ``seen``, which they then join."""
    words: set[str] = set()
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        if (key := hash(sentence)) not in seen:
            seen.add(key)
            words.update(sys.intern(word) for word in re.findall(r"[^\W\d_]+", sentence) if len(word) > 1)
    return words


def _pieces(words: Iterable[str]) -> set[str]:
    """The words between blanks, and all runs of four to six letters in these."""
    marked = {f" {word} " for word in words}
    return marked | {word[i : i + n] for word in marked for n in (4, 5, 6) for i in range(len(word) - n + 1)}


def _telling(texts: list[tuple[set[str], int]], totals: list[int]) -> set[str]:
    """Pieces held by far more toxic texts than chance would have it, in one word or in several.

    A run of letters that a clean text holds now and then still tells if toxic texts hold it in several words.
    """
    share = totals[1] / sum(totals)
    pieces: dict[str, set[str]] = {}
    toxic = [words for words, label in texts if label]
    for words in toxic:
        pieces.update((word, _pieces([word])) for word in words if word not in pieces)
    found = Counter(piece for words in toxic for piece in set().union(*(pieces[word] for word in words)))
    evidence = np.log(len(found) + 1) + 4  # nats; more pieces give chance more opportunities
    wanted = {piece for piece, n in found.items() if n * -np.log(share) > evidence}  # enough if no clean text held it
    pieces = {word: held & wanted for word, held in pieces.items()}
    counts = [Counter(), Counter()]
    for words, label in texts:
        held: Counter[str] = Counter()
        for word in words:
            if word not in pieces:
                pieces[word] = _pieces([word]) & wanted
            held.update(pieces[word])
        counts[label].update((piece, times) for piece, n in held.items() for times in range(1, min(n, 2) + 1))
    telling = set()
    for (piece, times), n in counts[1].items():
        clean = counts[0][piece, times]
        part = n / (n + clean)
        if part * (1 - share) > 8 * (1 - part) * share:
            surprise = n * np.log(part / share) + (clean * np.log((1 - part) / (1 - share)) if clean else 0)
            if surprise > evidence:
                telling.add(piece)
    return telling


def fit_toxicity(labelled: Iterable[tuple[str | None, int]], landmarks: int = 400, negatives: int = 24_000) -> ToxicityModel:
    """Train on pairs of text and label (1 is toxic).

    A toxic text has many harmless sentences. A word in its sentences counts as toxic if it, or a run of letters in it, is
    far more frequent there than in clean texts; other words of clean texts' sentences are harmless.
    The harmless words that a machine finds most toxic join the landmarks of the next.
    Two thirds of the texts train the machine, the others turn margins into scores.
    Without texts of both labels every score is the share of toxic ones (0.5 without any).
    """
    labelled = [(text or "", int(label)) for text, label in labelled]
    toxic_share = (sum(label for _, label in labelled) + 1) / (len(labelled) + 2)
    model = ToxicityModel(np.zeros(CLASSES**4, np.float32), -1.0, np.array([0.0, 0.0, np.log(toxic_share / (1 - toxic_share))]))
    train = [row for i, row in enumerate(labelled) if i % 3]
    sentences: list[set[int]] = [set(), set()]  # copied passages are one piece of evidence, not many
    words = [(_new_words(text, sentences[label]), label) for text, label in train]
    known = [Counter(), Counter()]
    for found, label in words:
        known[label].update(found)
    telling = _telling(words, [max(1, sum(label == side for _, label in train)) for side in (0, 1)])
    toxic = [w for w in known[1] if known[0][w] <= known[1][w] // 8 and not telling.isdisjoint(_pieces([w]))]
    harmless = set(known[0]).difference(toxic)
    toxic, harmless = (sorted(side, key=lambda w: (-count[w], w)) for side, count in ((toxic, known[1]), (harmless, known[0])))
    if not toxic or not harmless:
        return model
    spread = lambda words, n: words[:: max(1, len(words) // n)][:n]
    common, toxic = harmless[: negatives // 2] + spread(harmless[negatives // 2 :], negatives // 2), toxic[:2000]
    frequent = landmarks // 4
    chosen = toxic[:frequent] + spread(toxic[frequent:], landmarks // 4) + spread(common, landmarks // 4)
    # Words count by how many texts hold them; rare harmless ones keep a say, since most words are rare.
    texts = np.array([known[1][w] for w in toxic], float)
    clean_texts = np.sqrt([known[0][w] for w in common])
    cost = np.concatenate([texts / texts.sum() / 4, clean_texts / clean_texts.sum()]) * len(common)
    for _ in range(3):
        columns = np.unique(np.concatenate([codes[inside] for word in chosen for codes, inside, _ in _subsequences(*_words(word))]))
        base = _features(chosen, columns).astype(np.float64)
        values, vectors = np.linalg.eigh(base @ base.T)
        large = values > 1e-6 * values[-1]
        root = base.T @ (vectors[:, large] / np.sqrt(values[large]))  # subsequences to Nyström coordinates
        x = np.vstack([_features(part[i : i + 500], columns) @ root.astype(np.float32) for part in (toxic, common) for i in range(0, len(part), 500)])
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        y = np.repeat([1.0, -1.0], [len(toxic), len(common)])
        w = _train_svm(x, y, cost)
        weights = np.zeros(CLASSES**4, np.float32)
        weights[columns] = root @ w[:-1]
        model = replace(model, weights=weights, bias=float(w[-1]))
        margins = x[len(toxic):] @ w.astype(np.float32)
        chosen = list(dict.fromkeys(chosen + [common[i] for i in np.argsort(-margins)[: landmarks // 4]]))
    held = labelled[::3]
    y = np.array([label for _, label in held], float)
    if 0 < y.sum() < len(y):
        traits = np.array([(*model.text_traits(text), 1.0) for text, _ in held])
        model = replace(model, calibration=_calibrate(traits, y))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   toxic_texts: int = 1500, clean_texts: int = 4000) -> ToxicityModel:
    """Train on at most so many texts of each label, chosen by a hash of their id; rows without id or label are left out.

    These bounds hold for training only. They let one task train the model, and the driver gets nothing but its weights.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("doc_id IS NOT NULL")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("label") == label).orderBy(*order).limit(most) for label, most in ((1, toxic_texts), (0, clean_texts))]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        rows.sort(key=lambda row: (row[0], row[1] or ""))
        yield pa.record_batch([pa.array([pickle.dumps(fit_toxicity([row[1:] for row in rows]))])], ["model"])

    trained = sample.repartition(1).mapInArrow(fit, "model binary").first()  # none without rows
    return pickle.loads(trained.model) if trained else fit_toxicity([])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of every whole text, from 0 to 1; null and empty texts get that of a text without toxic words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score(text)
