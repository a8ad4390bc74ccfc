"""Encoding against the SentencePiece library and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from relata.llm.unigram_codec import DoubleArray, Encoder, decode_documents, default_vocabulary, encode_documents

TEXTS = [
    "The quick brown fox, it's 3.14 times quicker!\n\n  Indented\tline ",
    "Überraschung: l'été à Málaga — Привет, 世界 \U0001f600\U0001f600",
    "   three spaces", " ", "\n", "a", "x" * 5000, "mixed\r\nends ▁ marker", "ééé" * 40,
]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def unigram_library(vocabulary):
    """The library's own unigram encoder over the same pieces and log scores."""
    model = model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for number, _, score in vocabulary.pieces:
        model.pieces[number].score = score
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_double_array_finds_all_keys():
    rng = random.Random(0)
    keys = sorted({bytes(rng.choices(b"abc\xe2", k=rng.randint(1, 6))) for _ in range(200)})
    data = bytes(rng.choices(b"abc\xe2d", k=500))
    found = DoubleArray(keys).matches(np.frombuffer(data, np.uint8), np.full(500, 500))
    found = {(int(a), int(b), keys[n]) for s, e, k in found for a, b, n in zip(s, e, k, strict=True)}
    assert found == {(i, i + len(k), k) for k in keys for i in range(500) if data.startswith(k, i)}


def test_pieces_match_the_library(vocabulary, unigram_library):
    rng = random.Random(1)
    texts = [t for t in TEXTS if "▁" not in t]
    texts += ["".join(rng.choices("etaoin shrdlu é世.\n", k=rng.randint(1, 200))) for _ in range(200)]
    scores = {i: s for i, _, s in vocabulary.pieces}
    same = 0
    for text, found in zip(texts, Encoder(vocabulary).encode(texts), strict=True):
        expected = unigram_library.encode(text)
        same += found.tolist() == expected
        # Other pieces of the same total score are as good.
        own, other = (sorted(i for i in ids if i not in scores) for ids in (found.tolist(), expected))
        assert own == other, text
        total = [sum(scores.get(i, 0) for i in ids) for ids in (found.tolist(), expected)]
        assert total[0] == pytest.approx(total[1], rel=1e-6), text
    assert same > 0.8 * len(texts)


def test_round_trip(spark, vocabulary):
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, None, "", TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    encoded = encode_documents(docs, vocabulary)
    assert all(r["restored"] for r in encoded.collect())
    assert {tuple(r) for r in decode_documents(encoded, vocabulary).collect()} == {r[:2] for r in rows}
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
