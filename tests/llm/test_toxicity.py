"""N-grams against a plain loop, and accuracy on held-out documents."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from relata.llm.toxicity import SIZES, fit, score_texts, subwords, toxicity_scores


def test_subwords_stay_within_words_and_texts():
    texts = ["Ab, abc", None, "", "?", "abcdef"]
    grams, bounds = subwords(pa.array(texts))
    counts = []
    for text in texts:
        plain = "".join(c.lower() if c.isalnum() else " " for c in f" {text or ''} ")
        found = [plain[i : i + n] for n in SIZES for i in range(len(plain) - n + 1)]
        counts.append(Counter(g for g in found if " " not in g[1:-1]))
    assert [b - a for a, b in zip(bounds, bounds[1:])] == [sum(c.values()) for c in counts]
    assert len(set(grams[bounds[0] : bounds[1]].tolist())) == len(counts[0])
    assert set(subwords(pa.array(["abc"]))[0].tolist()) <= set(grams[: bounds[1]].tolist())


def test_unseen_misspellings_score_higher(spark):
    """Made-up words stand for insults: the classifier has never seen the misspelt ones."""
    rng = random.Random(0)
    plain = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    rude = ["zukwarrel", "vexiquont"]

    def text(extra):
        words = rng.choices(plain, k=60) + extra
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, text(rng.choices(rude, k=2) if i % 3 == 0 else []), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, "x", 1), (9000, None, None)], "doc_id long, text string, score int")
    model = fit(docs, docs, "doc_id", "text", "score")
    tests = [(1, text(["zukwarel", "vexiquontt"])), (2, text([])), (3, None), (3, ""), (None, text(["zukwarrels"] * 2))]
    found = score_texts(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    scores = [r["score"] for r in found]
    assert min(scores[0], scores[4]) > 10 * scores[1], scores
    assert scores[2] == scores[3]
    assert score_texts(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one"), (1, "two"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, None)], "doc_id long, toxic int")
    for name, rows, known in (("one-class", docs, labels), ("unlabelled", docs, labels.limit(0)), ("empty", docs.limit(0), labels)):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        known.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found = toxicity_scores(spark, f"{tmp_path}/{name}").collect()
        assert [(r["score"], r["predicted"]) for r in found] == [(0.5, 0)] * rows.count()


def test_held_out_accuracy(spark, data_root):
    scores = toxicity_scores(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    counts = Counter(map(tuple, scores.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()))
    assert counts[1, 1] > 0.6 * (counts[1, 1] + counts[0, 1]), counts
    assert counts[1, 1] > 0.7 * (counts[1, 1] + counts[1, 0]), counts
    assert scores.select(F.min("score") >= 0, F.max("score") <= 1).first() == (True, True)
