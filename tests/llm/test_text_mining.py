"""Phrases, conversation repair and language identification against brute force, held-out texts and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epiforge.llm import collocations, language_id
from epiforge.llm.conversation_repair import Grammar, repair_turns, summarise_repairs

# ----------------------------------------------------------------------- phrases


def _brute_collocations(rows, least, longest, top, percent):
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        counts, n = Counter(), 0
        for text in [text or "" for found, text in rows if (found or "und") == lang]:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            inside = lambda long: any(long[i : i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
            if any(len(long) > len(phrase) and 100 * f >= percent * a and inside(long) for long, f in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 22, 40])
def test_collocations_match_brute_force(spark, block_bytes, monkeypatch):
    random = np.random.default_rng(5)
    words = ["Ab", "ab", "çà", "b,", "ab.", "c", "d\t", "e!\n", "f", "x;y", " ", "🙂", "g\r", " "]
    rows = [(["en", "fr", None][i % 3], " ".join(random.choice(words, int(random.integers(0, 60))))) for i in range(90)]
    rows += [("en", None), ("en", ""), (None, " \t\n.,"), ("de", "alone"), ("und", "ab c ab c"), ("en", "c d f " * 400)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, f int, phrase string").repartition(4)
    if block_bytes == 40:  # a filter that lets nearly everything pass must not change the result
        monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    whole = collocations.mine_collocations
    found = [tuple(row) for row in whole(frame, least=4, longest=4, top=25, covered_percent=80).collect()]
    assert sorted(found) == _brute_collocations(rows, 4, 4, 25, 80)


def test_a_task_holds_few_blocks_of_a_relation_at_a_time(spark):
    blocks = spark.range(40).coalesce(1).select(F.expr("CAST(array_join(transform(sequence(1, 60000), i -> uuid()), '') AS BINARY)").alias("words"))
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in collocations._persist(blocks).inputFiles()]
    groups = [file.row_group(i) for file in files for i in range(file.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 40
    assert max(group.total_byte_size for group in groups) < 3 * collocations.ROW_GROUP_BYTES


def test_collocations_of_nothing(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# ----------------------------------------------------------------------- conversations


def _cheapest(symbols: str) -> tuple[int, str]:
    """Cost and audit by trying every edit of every turn, with up to two insertions before it."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(maxsize=None)
    def best(i: int, state: str, inserted: int) -> tuple[float, str]:
        ways = [(0, "")] if i == len(symbols) and state in ("", "a") else []
        fitting = "a" if state == "u" else "u"
        add = lambda cost, letter, rest: ways.append((cost + rest[0], letter + rest[1]))
        if inserted < 2:
            add(2, "I", best(i, fitting, inserted + 1))
        if i < len(symbols):
            add(3, "D", best(i + 1, state, 0))
            late = symbols[i].isupper()
            if symbols[i] != "x":
                add(2 + late, "R", best(i + 1, fitting, 0))
                if (state, symbols[i].lower()) in after:
                    add(late, "K", best(i + 1, after[state, symbols[i].lower()], 0))
        return min(ways, default=(float("inf"), ""))

    return best(0, "", 0)


def test_audits_match_all_edits_tried():
    random = np.random.default_rng(3)
    sequences = ["", "x", "s", "ua" * 40, "sua" * 9, "uuuaaa"] + ["".join(random.choice(list("suaoSUAxua"), int(random.integers(1, 14)))) for _ in range(400)]
    grammar = Grammar()
    for part in (sequences[:200], sequences[200:]):  # the second part meets rules made for the first
        found = grammar.audits(part)
        assert found == {symbols: _cheapest(symbols)[1] for symbols in part}
    assert grammar.rules


def test_repairs_of_odd_conversations(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "cut sho"), (2, 4, "system", "Late."),
        (3, None, None, None), (3, 5, "user", " \n"),
        (4, 0, "tool", "Data."), (4, 1, "assistant", "Long. " * 50_000),
        (None, 7, "assistant", "No id."),
    ]
    frame = spark.createDataFrame([(*row, "x", 0) for row in turns], "conv_id long, turn long, role string, text string, symbols string, number int").repartition(3)
    repaired = repair_turns(frame)
    found = {row.conv_id: row for row in summarise_repairs(repaired).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes!"))
    assert tuple(found[2])[1:] == (2, 0, 1, 1, 2, 7, "KDKD", digest("user:Hi.", "assistant:cut sho"))
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 6, "DD", digest())
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 1, 2, "RK", digest("user:Data.", "assistant:" + "Long. " * 50_000))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:No id."))
    assert [row.role for row in repaired.where("conv_id IS NULL").orderBy("place").collect()] == ["user", "assistant"]
    assert summarise_repairs(repair_turns(frame.limit(0))).collect() == []


# ----------------------------------------------------------------------- languages

SYLLABLES = {"aa": "ka mo ti ru sen", "bb": "blu dro fli grau pfe", "cc": "жа мо ни тро ве"}


def _sentence(random, lang: str) -> str:
    return " ".join("".join(random.choice(SYLLABLES[lang].split(), 3)) for _ in range(int(random.integers(1, 30)))) + "."


def test_languages_of_held_out_texts(spark):
    random = np.random.default_rng(8)
    rows = [(i, lang := "aabbcc"[2 * (i % 3) :][:2], _sentence(random, lang)) for i in range(600)]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, lang string, text string, score double")
    model = language_id.train_languages(docs.where("doc_id < 400"), sample=300)
    assert model.centroids.shape[0] > 3  # several for a language
    odd = [(1000, None, None), (1001, None, ""), (1002, None, "12 + 3 = !"), (1003, None, "漢字仮名"), (1004, "aa", "KAMOTI " * 300_000), (None, None, "kamoti")]
    both = docs.where("doc_id >= 400").union(spark.createDataFrame([(*row, 0.5) for row in odd], docs.schema))
    found = {row.doc_id: row for row in both.select("doc_id", "lang", language_id.identify_language(model, both.text).alias("found")).collect()}
    assert sum(row.found.lang == row.lang for i, row in found.items() if i and i < 1000) >= 198
    assert all(tuple(found[i].found) == ("und", 0.0, True) for i in (1000, 1001, 1002))
    assert found[1003].found.rejected and found[1003].found.lang in SYLLABLES
    assert found[1004].found.lang == "aa" and found[None].found.lang == "aa"
    assert all(0 <= row.found.score <= 1 for row in found.values())


def test_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, None, "text"), (2, "aa", "123")], "doc_id long, lang string, text string")
    model = language_id.train_languages(docs)
    assert [tuple(row[0]) for row in docs.select(language_id.identify_language(model, docs.text)).collect()] == [("und", 0.0, True)] * 2


def test_python_gets_a_few_blocks_at_a_time(spark, monkeypatch):
    setting, persist, seen = "spark.sql.execution.arrow.maxBytesPerBatch", collocations._persist, set()
    before = spark.conf.get(setting)
    monkeypatch.setattr(collocations, "_persist", lambda relation: seen.add(spark.conf.get(setting)) or persist(relation))
    docs = spark.createDataFrame([("en", "a b. a b")], "lang string, text string")
    assert [row.phrase for row in collocations.mine_collocations(docs, least=2).collect()] == ["a b"]
    assert seen == {str(collocations.BATCH_BYTES)} and spark.conf.get(setting) == before
