"""Stupid-backoff scores of documents under the n-gram counts of their own corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.corpus_counts import bucket_totals, in_buckets, totals_of
from relata.llm.text_arrays import NOT_SPACE, gram_hashes, inside_one_text, utf8, word_hashes, word_spans


# A larger bucket repeats fewer n-grams of other buckets, and its sorted hashes lie closer together.
BUCKET_BYTES = 12 << 20


class _Words:
    """The words of a bucket's texts; n-grams of one length at a time are made from them, to save memory."""

    def __init__(self, texts: pa.ChunkedArray):
        data, offsets = utf8(texts)
        starts, ends, self.first = word_spans(data, offsets, NOT_SPACE)
        self.hashes = word_hashes(data, starts, ends)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where n-grams of ``size`` words end, and their hashes."""
        found = gram_hashes(self.hashes, size)
        at = np.flatnonzero(inside_one_text(self.first, size, len(found))).astype(np.uint32)
        return at + np.uint32(size - 1), found[at]

    def often(self, size: int, counts: pa.Table, least_count: int) -> np.ndarray:
        """By the word in which they end: n-grams of ``size`` words that occur at least ``least_count`` times."""
        last, hashes = self.grams(size)
        if size > 2:
            kept = _has_common_parts(last, self.often(size - 1, counts, least_count))
            last, hashes = last[kept], hashes[kept]
        out = np.zeros(len(self.hashes), bool)
        out[last[_totals_in_order(hashes, counts, size) >= least_count]] = True
        return out


def _has_common_parts(last: np.ndarray, common: np.ndarray) -> np.ndarray:
    return common[last] & common[last - 1]


def _totals_in_order(hashes: np.ndarray, counts: pa.Table, size: int) -> np.ndarray:
    """The corpus-wide count of every n-gram, whose distinct ones ``counts`` has by ascending hash."""
    order = np.argsort(hashes).astype(np.uint32)
    hashes = hashes[order]
    place = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0, dtype=np.uint32)
    out = np.empty(len(order), np.float64)
    out[order] = totals_of(counts, size)[place]
    return out


def score_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    least_count: int = 2,
    backoff: float = 0.4,
) -> DataFrame:
    """Sum of the log stupid-backoff scores of each document's words.

    A word's score is count(n-gram) / count(its first n - 1 words) for the
    longest n-gram of up to ``order`` words that ends in the word, lies in
    the document and occurs at least ``least_count`` times in the corpus;
    each step to a shorter n-gram multiplies it by ``backoff``.  Single words
    always count, relative to all words.  Counts cover all texts, each row's
    own included, which is why n-grams seen once are passed over.

    Returns ``id``, ``n_words``, ``log_score`` and ``mean_log_score``.
    Null and empty texts have no words, a score of 0 and a null mean.
    Repeated rows count each time.  Other columns are not read.

    The count tables are partitioned by hash and matched with the documents'
    n-grams as described in :mod:`corpus_counts`.  An n-gram cannot occur
    more often than its parts, so beyond pairs only those are counted whose
    two shorter n-grams both occur often enough.
    """
    rows, buckets = in_buckets(docs, id_col, text_col, BUCKET_BYTES)

    def short_grams(texts: pa.ChunkedArray) -> dict[int, np.ndarray]:
        words = _Words(texts)
        # The empty sequence occurs before every word: its total is the corpus size.
        empty = np.zeros(len(words.hashes), np.uint64)
        return {0: empty} | {size: words.grams(size)[1] for size in range(1, min(order, 2) + 1)}

    totals = bucket_totals(rows, buckets, short_grams)
    for size in range(3, order + 1):

        def longer(texts: pa.ChunkedArray, counts: pa.Table, size: int = size) -> dict[int, np.ndarray]:
            words = _Words(texts)
            common = words.often(size - 1, counts, least_count)
            last, hashes = words.grams(size)
            return {size: hashes[_has_common_parts(last, common)]}

        totals = totals.union(bucket_totals(rows, buckets, longer, totals))

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        words = _Words(table["text"])
        n = len(words.hashes)
        shorter = np.full(n + 1, float(totals_of(counts, 0)[0]) if n else 1.0)  # count of the context, by the place after it
        scores, common = np.zeros(n), np.ones(n, bool)
        for size in range(1, order + 1):
            last, hashes = words.grams(size)
            scores[last] += math.log(backoff)
            if size > 2:
                counted = _has_common_parts(last, common)
                last, hashes = last[counted], hashes[counted]
            count = _totals_in_order(hashes, counts, size)
            seen = count >= (least_count if size > 1 else 1)
            scores[last[seen]] = np.log(count[seen] / shorter[last[seen]])
            common, shorter = np.zeros(n, bool), np.ones(n + 1)
            common[last[count >= least_count]] = True
            shorter[last + 1] = count
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        first = words.first
        return pa.table(
            [table["id"], pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]])],
            ["id", "n_words", "log_score"],
        )

    schema = f"id {dict(rows.dtypes)['id']}, n_words bigint, log_score double"
    scored = rows.groupBy("bucket").cogroup(totals.groupBy("bucket")).applyInArrow(score, schema)
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are under trigram counts of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs).withColumnRenamed("id", "doc_id")
