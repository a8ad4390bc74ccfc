"""Toxicity scores from character n-grams, trained on labelled documents.

Every n-gram of a word's characters has a vector; a text is the average of
its n-grams' vectors, and a linear softmax on top gives the two classes.
Vectors and softmax are trained together.  Misspelt or inflected words share
most n-grams with words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.text_arrays import byte_class, mixed, slices, utf8

SIZES = (3, 4, 5)
BUCKET_BITS = 17
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[~byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))] = 32


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts, in the order of texts, and the n + 1 places between texts.

    N-grams run over lower-cased bytes and may take in the space on either
    side of a word, but none inside.
    """
    data, offsets = utf8(texts)
    # A space on both sides of every text keeps n-grams within it.
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded = np.full(len(data) + 2 * (len(offsets) - 1), 32, np.uint8)
    padded[np.arange(len(data)) + 2 * owner + 1] = _PLAIN[data]
    bounds = offsets + 2 * np.arange(len(offsets))
    space = padded == 32
    spaces = np.concatenate([[0], np.cumsum(space)])
    codes = padded.astype(np.uint64)
    gram, found, places = codes, [], []
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        if size in SIZES and len(gram):
            # No space strictly inside.
            at = np.flatnonzero(spaces[size - 1 : size - 1 + len(gram)] == spaces[1 : len(gram) + 1])
            found.append(mixed(gram[at] + np.uint64(size)) >> np.uint64(64 - BUCKET_BITS))
            places.append(at)
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(bounds))[np.concatenate(places)]
    order = np.argsort(text.astype(np.uint16) if len(offsets) <= 1 << 16 else text, kind="stable")
    counts = np.bincount(text, minlength=len(offsets) - 1)
    return np.concatenate(found).astype(np.int32)[order], np.concatenate([[0], np.cumsum(counts)])


@dataclass
class Model:
    """The trained classifier, reduced to each n-gram's share in the difference of the two classes."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class; a text without n-grams scores by the bias alone."""
        grams, bounds = subwords(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[grams], dtype=np.float64)])
        mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def train(texts: list[str | None], labels: list[int], steps: int = 160, width: int = 4, rate: float = 0.06, scale: float = 1000.0) -> Model:
    """Fit vectors and softmax by Adam on batches of texts.

    ``scale`` multiplies the average: a few telling words among hundreds move it very little.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, width)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    y = np.eye(2, dtype=np.float32)[np.array(labels, int)]
    bags = []
    for begin in range(0, len(texts), 256):
        grams, bounds = subwords(pa.array(texts[begin : begin + 256], pa.string()))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own, counts = np.unique(grams[a:b], return_counts=True)
            bags.append((own, (counts * scale / max(b - a, 1)).astype(np.float32)))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
    step = 0
    while step < steps:
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 256)):
            step += 1
            own = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            means = np.stack([np.bincount(row, share * vectors[own, d], len(batch)) for d in range(width)], 1)
            logits = means @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - y[batch]) / len(batch)
            back = (error @ softmax.T).astype(np.float32)
            slope = np.stack([np.bincount(own, share * back[row, d], len(vectors)) for d in range(width)], 1)
            for p, g, (m, v) in zip((vectors, softmax, bias), (slope, means.T @ error, error.sum(0)), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model((scale * vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(labelled: DataFrame, docs: DataFrame, id_col: str, text_col: str, label_col: str, most_rows: int = 3000) -> Model:
    """Train on up to ``most_rows`` labelled documents of each class, picked by a hash of their ids.

    The score is then shifted as if both classes were equally frequent, so
    that it tells how much the text itself speaks for either.  Rows with a
    null id or label are passed over.  Of texts that share an id, the first in
    order counts.  Without documents of both classes there is nothing to
    learn, and every text scores 0.5.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct()
    picked = [rows.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(most_rows) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(picked[0].union(picked[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    found = found.orderBy("id", "label").collect()
    labels = [r["label"] for r in found]
    toxic = sum(labels)
    if not 0 < toxic < len(labels):
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    model = train([r["text"] for r in found], labels)
    model.bias -= float(np.log(toxic / (len(labels) - toxic)))
    return model


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)``: the probability that each text is toxic.

    Null and empty texts score like a text without any telling n-gram;
    repeated rows score the same.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per n-gram bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text", 1 << 20)):
            yield pa.record_batch([batch["id"], pa.array(shared.value.score(batch["text"]))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document with a classifier trained on the labels outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(labels.where(~held_out(F.col("doc_id"))), docs, "doc_id", "text", "toxic")
    return score_texts(docs, model).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
