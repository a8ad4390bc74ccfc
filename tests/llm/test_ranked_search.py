"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from relata.llm import ranked_search
from relata.llm.ranked_search import build_index, item_search, search
from relata.sources.store import materialize

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    n_docs, length = len(bags), sum(n for _, _, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if df[t]}
        scored = []
        for i, bag, n in bags:
            m = 100 - 90 + 90 * n * n_docs // length
            score = sum(w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t, w in weights.items() if t in bag)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("k", [1, 10])
def test_matches_brute_force(spark, monkeypatch, k):
    """Small segments and blocks, so that bounds reject terms, blocks and documents."""
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 150)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "x-y", "Z9", "日本"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(64)], k=rng.choice([1, 5, 40, 300]))) for _ in range(400)]
    docs = [(i * 3 % 401, t) for i, t in enumerate(texts)] + [(None, texts[0]), (900, None), (901, ""), (902, "w1 " * 70_000)]
    docs += [(903 + i, texts[5]) for i in range(15)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(30)] + [(30, None), (31, "unheard"), (3, "w3 W3"), (None, "w4")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    index = materialize(spark, build_index(frame), "index")
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in search(index, queries, k=k).collect()]
    assert sorted(found, key=repr) == sorted(brute_force(docs, items, k), key=repr)


def test_blocks_of_non_essential_terms_stay_compressed():
    """A query with a good result doesn't decompress a common term's blocks again."""
    import numpy as np
    import pyarrow as pa

    texts = ["rare common"] * 20 + ["common " + "filler " * 50] * 2000
    table = pa.table({"id": pa.array(range(len(texts))), "text": texts})
    rows = pa.Table.from_batches(ranked_search._segment(0, table))
    words, _ = ranked_search.terms_of(pa.array(["rare common"]))
    length = sum(len(t.split()) for t in texts)
    segment = ranked_search.Segment(rows.sort_by("term"), len(texts), length)
    order = np.argsort(words)
    query = ranked_search.Query(words[order], np.array([5000, 1])[order])
    query.best = [(4_000_000, ranked_search._Last(-1))]
    segment.search(query, 1)
    assert len(segment.terms) > 32 and len(segment.read) == 2
    assert query.best[0][1].value == 0


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs), items).count() == 0
    index = materialize(spark, build_index(docs.union(spark.createDataFrame([("d", "a b"), ("e", "c")], docs.schema))), "index")
    assert search(index, items.limit(0)).count() == 0
    assert [r["id"] for r in search(index, items).collect()] == ["d"]


def test_all_items_of_a_data_folder(spark, small_dir):
    read = {t: [tuple(r)[:2] for r in spark.read.parquet(f"{small_dir}/{t}.parquet").collect()] for t in ("documents", "benchmark")}
    found = [tuple(r) for r in item_search(spark, small_dir).collect()]
    assert sorted(found) == sorted(brute_force(read["documents"], read["benchmark"], 10))
