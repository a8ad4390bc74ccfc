"""Stages on documents with missing or repeated ids, clashing columns and very long texts, and on none."""

import random

import pytest

from corpus_pipeline import STAGES, benchmark_decontamination, line_dedup, piece_encoding, quality_rules, simhash_near_dedup

SCHEMA = "doc_id long, text string, n_chars long"
LINE = "a line that is long enough to be compared"


def texts(docs):
    return sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())


def test_lines_go_only_from_the_row_that_repeats_them(spark):
    rows = [(None, f"{LINE}\nfirst"), (None, f"{LINE}\nsecond"), (None, "third\nfourth"), (7, "same"), (7, "same")]
    found = line_dedup(spark, spark.createDataFrame(rows, SCHEMA.replace(", n_chars long", "")).coalesce(1), "")
    assert texts(found) == [(0, f"{LINE}\nfirst"), (0, "second"), (0, "third\nfourth"), (7, "same")]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(None, "rain falls on the hills", 0), (None, "rain falls on the hills", 0), (None, "", 0), (5, "", 0), (5, "", 0)]
    rows += [(9, "an entirely different text about ships", 0)]
    assert texts(simhash_near_dedup(spark, spark.createDataFrame(rows, SCHEMA), "")) == [
        (0, "rain falls on the hills"), (5, ""), (9, "an entirely different text about ships")
    ]


def test_each_contaminated_row_is_cleaned_once(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rest = " ".join("abcdefghijklmnop")
    rows = [(i, f"{item} {rest}", 0) for i in (None, None, 3, 3)] + [(3, rest, 0), (None, None, 0), (4, item, 0)]
    found = benchmark_decontamination(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").strip()) for r in found) == [(0, ""), (0, rest), (0, rest), (3, rest), (3, rest), (3, rest)]


CLASHING = ("_row", "_id", "_lines", "_doc", "_most", "measures", "kept", "id", "share", "others", "component", "a.b")
WIDE = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def wide_rows(texts):
    return [(i, text, "en", None, len(text or ""), *[f"{c} {i}" for c in CLASHING]) for i, text in enumerate(texts)]


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("items"))
    items = [(1, "a question that none of the documents in this test has in it"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]], ids=[name for name, _ in STAGES[:-1]])
def test_stages_hand_all_columns_on(spark, benchmark_dir, stage):
    rng = random.Random(3)
    rows = wide_rows([*[prose(rng, 80) for _ in range(6)], prose(rng, 150_000)])
    docs = spark.createDataFrame(rows, WIDE)
    found = stage(spark, docs, benchmark_dir)
    assert found.dtypes == docs.dtypes
    assert sorted(tuple(r) for r in found.collect()) == rows
    assert stage(spark, docs.limit(0), benchmark_dir).collect() == []


def test_quality_rules_drop_short_and_repetitive_documents(spark, benchmark_dir):
    rng = random.Random(5)
    good = [prose(rng, 90) for _ in range(8)]
    rows = wide_rows([*good, None, "", "too short", "buy it now " * 40])
    found = quality_rules(spark, spark.createDataFrame(rows, WIDE), benchmark_dir)
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(good)))


def test_encoded_texts_are_restored(spark, benchmark_dir):
    rng = random.Random(7)
    rows = wide_rows([None, "", " two  spaces\n\ttab \U0001f600", prose(rng, 20_000)])
    docs = spark.createDataFrame(rows, WIDE)
    found = {r["doc_id"]: r for r in piece_encoding(spark, docs, benchmark_dir).collect()}
    assert len(found) == len(rows) and all(r["restored"] for r in found.values())
    assert found[0]["pieces"] is None and found[1]["pieces"] == [] and found[3]["n_pieces"] > 20_000
    assert piece_encoding(spark, docs.limit(0), benchmark_dir).collect() == []
