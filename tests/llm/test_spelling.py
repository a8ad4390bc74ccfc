"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from relata.llm import spelling
from relata.llm.spelling import counted_words, disjoint_grams, one_edit_apart, spelling_variants


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(counts, least_length=5, least_count=3):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= least_length and n >= least_count}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if abs(len(a) - len(b)) < 2 and edits(a, b) == 1:
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b is not None and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_one_edit_and_disjoint_grams():
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(150)]
    assert all(one_edit_apart(a, b) == (edits(a, b) == 1) for a in words for b in words)
    for _ in range(200):
        places = rng.sample(range(12), 7)
        grams = [(rng.randint(0, 9), "xx", i) for i in places]
        for count in (2, 3):
            sets = [c for c in combinations(sorted(grams, key=lambda g: g[2]), count) if all(b[2] - a[2] > 1 for a, b in zip(c, c[1:]))]
            if sets:
                assert sum(g[0] for g in disjoint_grams(grams, count)) == min(sum(g[0] for g in c) for c in sets)


@pytest.mark.parametrize("at_once", [3, 4000])
def test_matches_brute_force(spark, monkeypatch, at_once):
    """Few different letters and repeated grams; with small parts, common keys are dealt over several tasks."""
    monkeypatch.setattr(spelling, "_PIVOTS_AT_ONCE", at_once)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randint(3, 9))): rng.randint(1, 40) for _ in range(500)}
    counts |= {"a" * n: 2**n for n in range(4, 12)} | {"z" * 3000: 9, "z" * 2999: 20, "stræte": 5, "stræt": 50, "alone": 3}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 5)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    found = {(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()}
    assert found == brute_force(counts)


def test_words_of_documents(spark):
    texts = ["One oNE don't", None, "", "Çé-é×x 3a3 ÀB ÿ", "one " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    expected = Counter()
    for text in texts:
        expected.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = Counter()
    for r in counted_words(docs).collect():
        found[r["word"]] += r["n"]
    assert found == expected
    upper = {r["word"] for r in counted_words(docs, change=lambda i: lambda w: f"{i}{w}").collect()}
    assert {"0one", "0don", "4one"} <= upper


def test_empty_tables_and_short_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), least_length=3)
