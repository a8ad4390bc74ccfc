"""Item windows found in documents, against a plain search of all windows."""

import random
import re

import pytest

from relata.llm.decontamination import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize(
    ("window", "most_words", "most_bytes"), [(4, 1000, 1 << 20), (4, 12, 1 << 20), (4, 60, 1), (10, 1000, 1 << 20)]
)
def test_matches_brute_force(spark, window, most_words, most_bytes):
    rng = random.Random(window + most_words)

    def text(least, most, letters="abcd"):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(letters, k=rng.randint(least, most)))

    items = [(i, text(window, 3 * window)) for i in range(8)] + [(20, "a É9"), (21, None), (22, "--"), (None, "x y z q x y z q x y")]
    items += [items[0], (9, "b c q"), (10, "q")]
    texts = [None, "", "?!", "A é9 a É9 a", "x Y z q x y z q x y"]
    texts += [text(0, 40, "abcdefq") + " " + text(0, 12) for _ in range(60)]
    texts += [" z ".join([text(1, 9, "efg"), items[2][1].upper(), items[3][1]]), texts[9]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    items_table = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(docs, items_table, window=window, most_words=most_words, most_bytes=most_bytes)
    for row in found.collect():
        assert (row["n_words"], row["n_hit"], row["items"]) == expected(texts[row["id"]], items, window), texts[row["id"]]
        assert len(words_of(row["clean_text"])) == row["n_words"] - row["n_hit"]


def test_cut_text_keeps_the_rest_as_it_was(spark):
    docs = spark.createDataFrame([(1, "Já, so: One two THREE four!  End\n"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("t", "one, two. three four")], "item_id string, text string")
    found = {r["id"]: r["clean_text"] for r in find_items(docs, items, window=3).collect()}
    assert found == {1: "Já, so: !  End\n", 2: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in find_items(docs, items).collect()] == [(1, 2, 0, [])]
    assert find_items(docs.limit(0), items).count() == 0
