"""Operators for training data against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import Row

from epiforge.llm import exact_dedup, fit_packing, mixing, neighbours, simhash, token_scan, toxicity, url_filter, window_packing
from epiforge.llm.components import connected_components
from epiforge.llm.queries import URL_RULES, tokenizer_path
from epiforge.llm.tokens import Encoder, read_vocabulary

# "digest", "size" and "kept" clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, digest string, size int, kept boolean"
WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa".split()


def _text(seed: int, length: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    copies = [(i, "same  text\nfor all", "b") for i in range(30, 70)]
    odd = [(1, None, None), (2, "", "a"), (3, " \t\n ", "a"), (4, "same text for all", "c"), (5, "word " * 30_000, "b"), (6, "a  b \n c", "a"), (6, "a  b \n c", "a"), (None, "no id", "c")]
    plain = [(100 + i, _text(i, 20 + i), "abc"[i % 3]) for i in range(60)]
    return spark.createDataFrame([(*row, "x", 7, False) for row in odd + copies + plain], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_exact_copies_match_brute_force(docs, rows):
    key = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text)
    groups = Counter(key(text) for _, text in rows)
    low = {key(text): min((i for i, t in rows if key(t) == key(text) and i is not None), default=None) for _, text in rows}
    expected = Counter((i, low[key(t)], groups[key(t)], i == low[key(t)], hashlib.sha256(key(t).encode()).hexdigest()) for i, t in rows)
    for hot in (3, 1000):  # with and without salted digests
        assert Counter(map(tuple, exact_dedup.label_copies(docs, hot_digests=hot).collect())) == expected


def _simhash(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(docs, rows):
    found = Counter((row.doc_id, row.print % (1 << 64)) for row in simhash.fingerprints(docs).collect())
    assert found == Counter((i, _simhash(text)) for i, text in rows)


@pytest.mark.parametrize("crowd", [2, 64])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_prints_connect_like_all_pairs(spark, crowd, distance):
    random = np.random.default_rng(distance)
    centres = random.integers(-(2**63), 2**63 - 1, 6)
    prints = {int(c) for c in centres} | {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in random.integers(0, 63, (12, 2))}
    group = {p: p for p in prints}
    for a in sorted(prints):
        for b in prints:
            if ((a ^ b) % (1 << 64)).bit_count() <= distance and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    expected = {frozenset(p for p in prints if group[p] == g) for g in set(group.values())}
    links = simhash.close_prints(spark.createDataFrame([(p,) for p in prints], "print long"), distance, crowd)
    roots = {row.node: row.root for row in connected_components(links).collect()}
    found = {frozenset(p for p in prints if roots.get(p, p) == root) for root in {roots.get(p, p) for p in prints}}
    assert found == expected


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {row.root for row in connected_components(links).collect()} == {0}


def test_near_duplicate_groups_label_every_row(docs, rows):
    found = simhash.near_duplicate_groups(docs).collect()
    assert Counter(row.doc_id for row in found) == Counter(i for i, _ in rows)
    assert {row.component_id for row in found if row.doc_id in (1, 2, 3)} == {1}
    assert {row.component_id for row in found if row.doc_id == 4 or 30 <= (row.doc_id or 0) < 70} == {4}


def test_mix_meets_targets_and_repeats(docs, rows):
    first, second = (sorted(map(str, mixing.mix_sources(docs).collect())) for _ in range(2))
    assert first == second and len(first) == len(rows)
    mix = mixing.mix_sources(docs).toPandas()
    assert mix.copies.between(0, 2).all() and (mix["size"].sum() == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t)) for _, t in rows))
    for _, source in mix.groupby("source", dropna=False):
        small = source["size"][source["size"] < 30_000]
        assert abs((source["size"] * source.copies).sum() - source.target.iloc[0]) <= (30_000 if len(small) < len(source) else small.max())


def test_targets_stop_at_the_ceiling(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(sources, (3, 1, 2), 1.5, 2).collect()}
    assert found == {"a": 20.0, "b": pytest.approx(2995 / 3), None: pytest.approx(2 * 2995 / 3 if 2 * 2995 / 3 < 2000 else 2000)}


def _encoded(text: str, plain: bool = False) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = plain
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def blanks(spark):
    """Texts with blanks so long that a splitting pattern can't hold them."""
    mixed = "".join(np.random.default_rng(7).choice(list(" \n\t\u3000\u2003"), 2_000_000))
    rows = list(enumerate([" " * 2_000_000, "a\n" + "\n" * 2_000_000 + "b  c", f"one{mixed}two{mixed}", "x " + " " * 5000 + "!" + "\t" * 5000 + "<|endoftext|>" + " " * 1500]))
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_long_blanks_are_encoded_like_any_text(blanks):
    rows, docs = blanks
    vocabulary = read_vocabulary(tokenizer_path())
    for _, text in rows:
        for plain in (False, True):
            assert np.frombuffer(Encoder(vocabulary, plain).encode(text), "<u4").tolist() == _encoded(text, plain)


def test_long_blanks_are_packed(blanks):
    rows, docs = blanks
    windows = window_packing.pack_in_order(docs, tokenizer_path()).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, windows)) == {i: len(_encoded(text)) + 1 for i, text in rows}
    lengths = Counter()
    for ids, ends in fit_packing.pack_best_fit(docs, tokenizer_path()).select("doc_ids", "segment_ends").collect():
        lengths.update(dict.fromkeys(ids, 0))
        for i, start, end in zip(ids, ends, ends[1:]):
            lengths[i] += end - start
    assert lengths == {i: len(_encoded(text, plain=True)) + 1 for i, text in rows}


def test_windows_hold_every_id_once(docs, rows):
    pieces = window_packing.pack_in_order(docs, tokenizer_path(), size=64, block_tokens=500).toPandas()
    texts = Counter((i, *_encoded(t), 0) for i, t in rows if i not in (6, None))
    joined = Counter((i, *np.frombuffer(b"".join(part.sort_values("start").ids), "<u4").tolist()) for i, part in pieces[pieces.doc_id.notna() & (pieces.doc_id != 6)].groupby("doc_id"))
    assert joined == texts
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= 64 and window.offset.tolist() == [0, *window.length.cumsum()][:-1]


def test_names_of_added_tokens_get_one_id_unless_plain():
    vocabulary = read_vocabulary(tokenizer_path())
    for text in ("<|endoftext|>", "one <|endoftext|> two", "a.<|endoftext|><|endoftext|>\n b  c", "<|endoftext|", "none"):
        for plain in (False, True):
            assert np.frombuffer(Encoder(vocabulary, plain).encode(text), "<u4").tolist() == _encoded(text, plain)


def test_planned_windows_are_the_cheapest():
    random = np.random.default_rng(0)
    for _ in range(50):
        nodes = np.cumsum(random.integers(1, 9, 14))
        fees = random.integers(0, 6, 14)
        cost = {0: 0}
        waste = lambda n: 0 if n & (n - 1) == 0 else 12 - n
        for node, fee in zip(nodes.tolist(), fees.tolist()):
            cost[node] = fee + min(c + waste(node - start) for start, c in cost.items() if 0 < node - start <= 12)
        ends = window_packing.plan_windows(nodes, fees, 12)
        price = dict(zip(nodes.tolist(), fees.tolist()))
        assert sum(price[b] + waste(b - a) for a, b in zip([0, *ends], ends)) == cost[int(nodes[-1])]


def test_matrix_holds_every_id_once(docs, rows):
    packed = fit_packing.pack_best_fit(docs, tokenizer_path(), size=128).collect()
    parts: dict = {}
    for row in packed:
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == len(positions) == 128
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.segment_ends, row.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((start, ids[a:b].tolist()))
    for i, text in rows:
        if i not in (6, None):
            assert [x for _, part in sorted(parts[i]) for x in part] == [*_encoded(text, plain=True), 50256]


def test_best_fit_takes_the_tightest_sequence():
    random = np.random.default_rng(1)
    lengths = random.integers(1, 50, 300)
    room: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 50) - length)
    found = fit_packing.best_fit(lengths, 50)
    assert sorted(50 - int(lengths[s].sum()) for s in found) == sorted(room)


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    ids = np.random.default_rng(2).integers(0, 6, 500).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(np.array([1, 2, 5, 5], "<u2").tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    found = token_scan.count_tokens(spark, f"file://{tmp_path}", separator=5, block_tokens=7).collect()
    for name, values in (("a.bin", ids.tolist()), ("b.bin", [1, 2, 5, 5])):
        expected, start = [], 0
        for end, value in enumerate(values):
            if value == 5:
                expected.append((len(expected), start, end - start, True))
                start = end + 1
        if start < len(values):
            expected.append((len(expected), start, len(values) - start, False))
        assert sorted(tuple(row)[1:] for row in found if row.path.endswith(name)) == expected
    assert not any(row.path.endswith("empty.bin") for row in found)


def test_neighbours_match_brute_force_when_all_leaves_are_open(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 8)).astype(np.float32)
    vectors[100:250] = vectors[100]  # a third are the same
    odd = [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [None] * 8, 1)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, leaves=10**6, leaf_size=16, cell=32).toPandas()
    exact = vectors.astype(float)
    for query in range(0, 400, 20):
        scores = np.einsum("ij,j->i", exact, exact[query])
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == order
    assert set(found.query_id) == set(range(0, 400, 20))


def test_copies_of_one_id_leave_room_for_other_neighbours(spark):
    vectors = [(1, [1.0, 0.0])] + [(2, [0.9, 0.1])] * 20 + [(i, [0.9 - i / 100, 0.2]) for i in range(3, 9)]
    vectors += [(i, [-1.0, 0.0]) for i in range(100, 140)]  # so many that every tree splits between them and the others
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id = 1"), k=5).orderBy("rank").collect()
    assert [row.vec_id for row in found] == [2, 3, 4, 5, 6]


def test_rules_win_and_odd_addresses_are_judged(spark):
    urls = {"http://Sub.Example.org/es/1?q=/": ("example.org/es/", "block"), "https://a.com/fr/x": ("com/fr/", "allow"), "http://notorg/": None, "http://x.org": None, None: None, "no scheme": None, "": None}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, verdict string")
    labelled = spark.createDataFrame([Row(url=f"http://{'bad' if i % 2 else 'good'}{i}.net/{i}", verdict="block" if i % 2 else "allow") for i in range(60)])
    found = {row.page_id: row for row in url_filter.judge_urls(pages, labelled, URL_RULES).collect()}
    assert (found[0].host, found[0].path) == ("sub.example.org", "/es/1") and (found[4].host, found[4].path) == ("", "")
    for i, expected in enumerate(urls.values()):
        assert (found[i].rule, found[i].verdict) == expected if expected else found[i].rule is None and found[i].verdict in ("allow", "block")
    unseen = spark.createDataFrame([(i, f"http://{'bad' if i % 2 else 'good'}{i}.net/{i}") for i in range(100, 140)], "page_id long, url string")
    assert all((row.verdict == "block") == bool(row.page_id % 2) for row in url_filter.judge_urls(unseen, labelled, URL_RULES).collect())


def test_toxicity_tells_held_out_texts_apart_and_sees_through_gaps():
    insults = ["blorgon", "snarfidiot", "grubmuck", "wretchling"]  # invented words
    def text(i: int) -> tuple[str, int]:
        words = _text(i, 30).split()
        toxic = i * 7 % 11 < 4
        if toxic:
            words[5:5] = [insults[i % 4], insults[(i + 1) % 4]]
        return " ".join(words), int(toxic)
    model = toxicity.fit_toxicity([text(i) for i in range(400)])
    wrong = sum((model.score(t) >= 0.3) != bool(label) for t, label in map(text, range(400, 600)))
    assert wrong <= 4
    for disguised in ("b l o r g o n", "blor.gon", "g-r-u-b-m-u-c-k", "blorxgon"):
        assert model.text_traits(f"alpha beta {disguised} gamma")[0] > model.text_traits("alpha beta gamma")[0]
    assert model.score(None) == model.score("") <= 0.3 and 0 <= model.score("grubmuck " * 300_000) <= 1


def test_toxic_texts_of_every_language_are_found():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    both = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "lang", "text"]).merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id").sort_values("doc_id")
    held = both.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)
    model = toxicity.fit_toxicity(zip(both.text[~held], both.toxic[~held]))
    judged = both[held].assign(found=[model.score(text) >= 0.3 for text in both.text[held]])
    assert len(judged.lang.unique()) == 4
    for _, texts in judged.groupby("lang"):
        assert texts.found[texts.toxic == 1].mean() >= 0.8 and texts.found[texts.toxic == 0].mean() <= 0.02


def test_pipeline_keeps_columns_and_drops_copies(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns == before.columns and 0 < kept.count() <= before.count()
    assert exact_dedup.label_copies(kept).where("group_size > 1").isEmpty()


def test_stages_tell_rows_with_null_or_repeated_ids_apart(spark):
    import corpus_pipeline

    texts = [_text(i, 60) for i in range(40)]
    rows = [(None if i % 3 else 7, text, "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 5, 6, 7) for row in rows * 3], "doc_id long, text string, source string, _row_key int, _copies int, taken_copies int")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted(row.text for row in kept.collect()) == sorted(texts)
    mixed = Counter(row.text for row in corpus_pipeline.mix(spark, spark.createDataFrame([(*row, 5, 6, 7) for row in rows], docs.schema), "").collect())
    assert max(mixed.values()) <= 2 and abs(sum(mixed.values()) - 60) <= 1
