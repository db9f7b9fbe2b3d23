"""Near-duplicate clustering against a brute-force edit-distance computation."""

import itertools
import random

from epiforge.operators.clusters import near_duplicate_components


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(texts):
    parent = {t: t for t in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(texts, 2):
        if levenshtein(a, b) <= 2:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for t in texts:
        comps.setdefault(find(t), []).append(t)
    return {t: (min(c), len(c)) for c in comps.values() for t in c}


def test_components_match_brute_force(spark):
    # Made-up spellings: chains of small edits, swaps, accents, short and empty-ish texts.
    texts = ["ostgorsa", "ostgorza", "ostgorzaa", "ostgrsa", "tuvo", "tuva", "tuvin", "xx", "x", "ab", "ba",
             "écosse", "ecosse", "ecossee", "republic of tuvo", "republic of tuva", "zzzzzz", "saint loraan",
             "st loraan", "st. loraan", "a", "abcd", "cdab"]
    df = spark.createDataFrame([(t,) for t in texts + texts[:3]], "text string")
    got = {r["text"]: (r["cluster"], r["cluster_size"]) for r in near_duplicate_components(df).collect()}
    assert got == brute_force(sorted(set(texts)))


def test_long_texts_match_brute_force(spark):
    """Made-up texts around the length at which the method changes, and one as long as a paragraph, each with 0 to 3 edits."""
    pick = random.Random(7)
    texts = set()
    for length in [*range(22, 30)] * 3 + [300, 1000]:
        original = "".join(pick.choices("abcdé 😀", k=length))
        for edits in (0, 1, 2, 2, 3, 3) if length < 1000 else (0, 2, 3):
            text = list(original)
            for _ in range(edits):
                at = pick.randrange(len(text))
                text[at : at + pick.choice([0, 1, 1])] = pick.choice(["", "x", "y"])
            texts.add("".join(text))
    got = near_duplicate_components(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["text"]: (r["cluster"], r["cluster_size"]) for r in got.collect()} == brute_force(sorted(texts))
