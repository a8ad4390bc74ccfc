"""Passage removal and language-model scores against plain Python over whole small corpora."""

import math
import random
from collections import Counter

import pytest

from relata.llm.language_model import score_documents
from relata.llm.repeated_passages import remove_repeated_passages

ODD_TEXTS = [None, "", " \n\t ", "one", "été ▁ \U0001f600 a b", "x " * 90, "x " * 90, "y " * 7]


def corpus(seed: int) -> list[tuple]:
    """Made-up texts from a few words, with shared passages, copies and odd rows."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choices("abcdef", k=rng.randint(4, 25))) for _ in range(5)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        parts = [" ".join(rng.choices("abcdefghijklmnopq", k=rng.randint(0, 30)))]
        parts += rng.sample(shared, rng.randint(0, 2)) + [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 9)))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += texts[20:24]
    return [(None if i == 3 else i, t, "other") for i, t in enumerate(texts)]


def words_of(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("window", [1, 5, 8])
def test_repeated_passages_match_brute_force(spark, window):
    rows = corpus(window)
    starts = Counter(tuple(w[i : i + window]) for _, t, _ in rows for w in [words_of(t)] for i in range(len(w) - window + 1))
    expected = []
    for doc_id, text, _ in rows:
        words = words_of(text)
        gone = {
            j
            for i in range(len(words) - window + 1)
            if starts[tuple(words[i : i + window])] > 1
            for j in range(i, i + window)
        }
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        expected.append((doc_id, len(words), len(gone), kept))
    docs = spark.createDataFrame(rows, "key long, body string, bucket string")
    found = remove_repeated_passages(docs, "key", "body", window).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_brute_force(spark, order):
    rows = corpus(11)
    counts = Counter(tuple(w[i : i + n]) for _, t, _ in rows for w in [words_of(t)] for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(c for gram, c in counts.items() if len(gram) == 1)

    def score(history: tuple) -> float:
        if len(history) == 1:
            return counts[history] / total
        if counts[history] >= 2:
            return counts[history] / counts[history[:-1]]
        return 0.4 * score(history[1:])

    expected = {}
    for doc_id, text, _ in rows:
        w = words_of(text)
        expected[doc_id] = (len(w), sum(math.log(score(tuple(w[max(0, i - order + 1) : i + 1]))) for i in range(len(w))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    found = score_documents(docs, order=order).collect()
    assert len(found) == len(rows)
    for row in found:
        n, log_score = expected[row["id"]]
        assert row["n_words"] == n and row["log_score"] == pytest.approx(log_score, abs=1e-6)
        assert row["mean_log_score"] is None if n == 0 else row["mean_log_score"] == pytest.approx(log_score / n)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert score_documents(docs).count() == 0
