import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from relata.llm.shards import document_shards, place, shard_of, write_shards


def shares(spark, weights, n=40_000):
    rows = spark.range(n).select("id", shard_of(F.col("id"), weights).alias("shard")).collect()
    return dict(map(tuple, rows))


def test_weights_decide_the_shares_and_few_records_move(spark):
    before = shares(spark, {0: 1.0, 1: 1.0, 2: 2.0})
    counts = Counter(before.values())
    assert [counts[s] / 40_000 for s in range(3)] == pytest.approx([0.25, 0.25, 0.5], abs=0.01)
    grown = shares(spark, {0: 1.0, 1: 1.0, 2: 2.0, 7: 4.0})
    moved = {i for i in before if before[i] != grown[i]}
    assert {grown[i] for i in moved} == {7} and len(moved) / 40_000 == pytest.approx(0.5, abs=0.01)
    heavier = shares(spark, {0: 1.5, 1: 1.0, 2: 2.0})
    assert {heavier[i] for i in before if before[i] != heavier[i]} == {0}
    fewer = shares(spark, {0: 1.0, 2: 2.0})
    assert {before[i] for i in before if before[i] != fewer[i]} == {1}
    with pytest.raises(ValueError):
        shares(spark, {0: 1.0, 1: 0.0})


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 if i % 7 else None, "text", i % 3) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, first long")
    placed = place(frame, "doc_id", {3: 1.0, 5: 2.0}).collect()
    assert Counter(tuple(r)[:3] for r in placed) == Counter(rows)
    for shard in (3, 5):
        slots = sorted((r["slot"], r["doc_id"] is not None, r["doc_id"]) for r in placed if r["shard"] == shard)
        assert [s[0] for s in slots] == list(range(len(slots)))
        assert [s[1:] for s in slots] == sorted((s[1:] for s in slots), key=lambda x: (x[0], x[1] or 0))
    assert len({r["shard"] for r in placed if r["doc_id"] is None}) == 1
    assert place(frame.limit(0), "doc_id", {0: 1.0}).count() == 0


def test_written_shards(spark, tmp_path):
    frame = spark.range(1000).withColumn("text", F.lit("x"))
    write_shards(frame, "id", {0: 1.0, 1: 1.0}, f"{tmp_path}/out", files=3)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert {tuple(r) for r in back.select("id", "shard").collect()} == set(shares(spark, {0: 1.0, 1: 1.0}, 1000).items())
    assert all(1 < len([f for f in (tmp_path / "out" / f"shard={s}").iterdir() if f.suffix == ".parquet"]) <= 3 for s in (0, 1))


def test_documents(spark, data_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()))
    found = document_shards(spark, data_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 8)
