"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from bisect import bisect_right

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.corpus_counts import bucket_totals, in_buckets, totals_of
from relata.llm.text_arrays import NOT_SPACE, gram_hashes, inside_one_text, utf8, word_hashes, word_spans

_SCHEMA = "id {id}, n_words bigint, n_removed bigint, text string"


def _windows(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, and where windows start with their hashes."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends)
    found = gram_hashes(words, size)
    at = np.flatnonzero(inside_one_text(first, size, len(found)))
    return words, first, at, found[at]


def _passages(ids: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """Join windows that start at consecutive words into passages."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    runs = np.split(starts, breaks)
    return [ids[run[0] : run[-1] + size] for run in runs]


class PassageFinder:
    """Finds every stretch of at least ``size`` words that lies inside a given passage.

    An Aho-Corasick automaton over word numbers holds the passages cut into
    pieces of half a window.  A stretch of a whole window contains at least
    one such piece, and comparing words to both sides of it finds its extent.
    """

    def __init__(self, passages: list[np.ndarray], size: int):
        self.size, self.piece = size, (size + 1) // 2
        self.text = np.concatenate([np.zeros(0, np.int64), *passages])
        self.ends = np.cumsum([len(p) for p in passages]).tolist()
        places: dict[tuple, list[int]] = {}
        begin = 0
        for passage in passages:
            words = passage.tolist()
            for i in range(0, len(words) - self.piece + 1, self.piece):
                places.setdefault(tuple(words[i : i + self.piece]), []).append(begin + i)
            begin += len(words)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, at in places.items():
            self.automaton.add_word(key, at)
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def covered(self, words: np.ndarray) -> np.ndarray:
        """Which words lie in a stretch of at least ``size`` words of a passage."""
        out = np.zeros(len(words), bool)
        if self.empty or len(words) < self.size:
            return out
        compared: dict[tuple[int, int], int] = {}
        for last, places in self.automaton.iter(tuple(words.tolist())):
            at = last - self.piece + 1
            for place in places:
                run = bisect_right(self.ends, place)
                if compared.get((run, at - place), -1) > at:
                    continue
                low = self.ends[run - 1] if run else 0
                back = _alike(words[:at][::-1], self.text[low:place][::-1])
                ahead = _alike(words[at:], self.text[place : self.ends[run]])
                compared[run, at - place] = at + ahead
                if back + ahead >= self.size:
                    out[at - back : at + ahead] = True
        return out


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items are equal."""
    most, step, done = min(len(a), len(b)), 64, 0
    while done < most:
        high = min(most, done + step)
        other = np.flatnonzero(a[done:high] != b[done:high])
        if len(other):
            return done + int(other[0])
        done, step = high, 2 * step
    return most


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that start anywhere else too.

    Words are separated by ASCII white space.  All occurrences go, also the
    first one, and windows are judged on the input, not on what is left.
    Returns one row per input row: ``id``, ``n_words``, ``n_removed`` and
    ``text``, the remaining words joined by single spaces.  Null and empty
    texts have no words and return an empty text; texts shorter than a window
    return all their words; repeated rows are occurrences like any other.
    Other columns are not read.

    Windows are counted over the whole corpus first (:mod:`corpus_counts`).
    Each bucket of documents then takes one example of each window that
    recurs, joins the examples into passages, compiles them into its own
    automaton and runs all its documents through it, so an automaton never
    holds more than one bucket's text.
    """
    rows, buckets = in_buckets(docs, id_col, text_col)
    totals = bucket_totals(rows, buckets, lambda texts: {0: _windows(texts, window)[3]})

    def clean(table: pa.Table, counts: pa.Table) -> pa.Table:
        words, first, at, hashes = _windows(table["text"], window)
        _, example = np.unique(hashes, return_index=True)
        recurring = totals_of(counts, 0) > 1
        numbers = np.unique(words, return_inverse=True)[1]
        finder = PassageFinder(_passages(numbers, np.sort(at[example[recurring]]), window), window)
        texts, removed = [], []
        for i, text in enumerate(table["text"]):
            gone = finder.covered(numbers[first[i] : first[i + 1]])
            kept = (text.as_py() or "").encode().split()
            if gone.any():
                kept = [w for w, out in zip(kept, gone.tolist(), strict=True) if not out]
            texts.append(b" ".join(kept).decode())
            removed.append(int(gone.sum()))
        return pa.table(
            [table["id"], pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["id", "n_words", "n_removed", "text"],
        )

    schema = _SCHEMA.format(id=dict(rows.dtypes)["id"])
    return rows.groupBy("bucket").cogroup(totals.groupBy("bucket")).applyInArrow(clean, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words recur elsewhere in passages of 35 words, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
