"""Ranked search for many queries over an inverted index in compressed blocks.

The index is a table.  Documents form segments of bounded size, and a term's
documents within a segment form blocks.  A block tells the most occurrences
and the shortest text among its documents, so the best score it can give is
known before it is decompressed.

A query keeps its best results so far; the last of them is the score to beat.
Terms whose best scores together can't beat it are not essential: documents
that have only such terms are never looked at.  The documents of the
essential terms are scored, and are followed into the blocks of the other
terms only while the best that those blocks can add may still be enough.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.text_arrays import slices, utf8, word_hashes, word_spans
from relata.operators.graphs import top_per_item
from relata.session import parallelism
from relata.sources.store import materialize

BLOCK = 128
SEGMENT_BYTES = 16 << 20
SEGMENT_DOCS = 1 << 16  # a place in a segment takes two bytes
TERMS_AT_ONCE = 1_000_000
# ASCII letters and digits, and every byte of other characters.
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_POSTING = np.dtype([("gap", "<u2"), ("count", "u1")])
_MANY = 255  # counts from here on are listed apart


def terms_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, repeats included, and each text's first term (n + 1 entries)."""
    data, offsets = utf8(texts)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, _IN_TERM)
    return word_hashes(data, starts, ends).view(np.int64), first


def _segment(number: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The index rows of some documents: one that lists them, then one per block."""
    table = table.take(pc.sort_indices(table, [("id", "ascending")], null_placement="at_end"))
    terms, first = terms_of(table["text"])
    doc = np.repeat(np.arange(table.num_rows), np.diff(first))
    order = np.argsort(terms, kind="stable")
    terms, doc = terms[order], doc[order]
    begins = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])])) if len(terms) else np.zeros(0, int)
    counts = np.diff(begins, append=len(terms))
    terms, doc, lengths = terms[begins], doc[begins], np.diff(first)
    new_term = np.concatenate([[True], terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, bool)
    place = np.arange(len(terms)) - np.maximum.accumulate(np.where(new_term, np.arange(len(terms)), 0))
    blocks = np.flatnonzero(place % BLOCK == 0)
    postings = np.zeros(len(terms), _POSTING)
    postings["gap"] = np.diff(doc, prepend=0)
    postings["gap"][blocks] = 0
    postings["count"] = np.minimum(counts, _MANY)
    ends = np.append(blocks[1:], len(terms))
    many = np.flatnonzero(counts >= _MANY)
    data = pa.py_buffer(postings.tobytes())
    offsets = pa.py_buffer((np.append(blocks, len(terms)) * _POSTING.itemsize).astype(np.int32).tobytes())
    large = pa.ListArray.from_arrays(pa.array(np.searchsorted(many, np.append(blocks, len(terms))), pa.int32()), pa.array(counts[many], pa.int64()))
    n = len(blocks)
    ids = table["id"].combine_chunks() if table["id"].num_chunks != 1 else table["id"].chunk(0)
    yield pa.RecordBatch.from_pydict(
        {
            "segment": pa.array([number], pa.int64()),
            "term": pa.nulls(1, pa.int64()),
            "documents": pa.array([int(np.count_nonzero(lengths))], pa.int64()),
            "first": pa.nulls(1, pa.int64()),
            "most": pa.nulls(1, pa.int64()),
            "shortest": pa.nulls(1, pa.int64()),
            "postings": pa.nulls(1, pa.binary()),
            "large": pa.nulls(1, pa.list_(pa.int64())),
            "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "lengths": pa.array([lengths], pa.list_(pa.int64())),
        }
    )
    if n:
        yield pa.RecordBatch.from_pydict(
            {
                "segment": pa.array(np.full(n, number), pa.int64()),
                "term": pa.array(terms[blocks]),
                "documents": pa.array(ends - blocks, pa.int64()),
                "first": pa.array(doc[blocks], pa.int64()),
                "most": pa.array(np.maximum.reduceat(counts, blocks), pa.int64()),
                "shortest": pa.array(np.minimum.reduceat(lengths[doc], blocks), pa.int64()),
                "postings": pa.Array.from_buffers(pa.binary(), n, [None, offsets, data]),
                "large": large,
                "ids": pa.nulls(n, pa.list_(ids.type)),
                "lengths": pa.nulls(n, pa.list_(pa.int64())),
            }
        )


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index the terms of all texts, without a shuffle.

    Terms are runs of ASCII letters and digits and all other non-ASCII
    characters, with A to Z in lower case.  Null and empty texts have none.
    Terms are told apart by 64-bit hashes.  Write the result before it is used.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                waiting.append(part)
                size += part.nbytes
                rows = sum(p.num_rows for p in waiting)
                if size >= SEGMENT_BYTES or rows > SEGMENT_DOCS // 2:
                    yield from _pieces(number, waiting)
                    number, waiting, size = number + 1 + rows // SEGMENT_DOCS, [], 0
        if waiting:
            yield from _pieces(number, waiting)

    return rows.mapInArrow(
        index,
        "segment long, term long, documents long, first long, most long, shortest long,"
        f" postings binary, large array<long>, ids array<{kind}>, lengths array<long>",
    )


def _pieces(number: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(parts)
    for i in range(0, table.num_rows, SEGMENT_DOCS):
        yield from _segment(number + i // SEGMENT_DOCS, table.slice(i, SEGMENT_DOCS))


@dataclass
class Query:
    """The terms of one query with their weights, and its best results so far, worst first."""

    terms: np.ndarray
    weights: np.ndarray
    best: list[tuple[int, _Last]] = field(default_factory=list)  # scores and ids


class Segment:
    """One segment's blocks; each is decompressed at most once, when a query first needs it."""

    def __init__(self, table: pa.Table, documents: int, length: int):
        listed = pc.is_null(table["term"])
        own = table.filter(listed)
        self.ids = own["ids"].combine_chunks().flatten()
        lengths = own["lengths"].combine_chunks().flatten().to_numpy()
        self.damping = 8 * _length_factor(lengths, documents, length)
        blocks = table.filter(pc.invert(listed)).combine_chunks()
        self.terms, self.first = blocks["term"].to_numpy(), blocks["first"].to_numpy()
        most = blocks["most"].to_numpy()
        self.bounds = _parts(most, 8 * _length_factor(blocks["shortest"].to_numpy(), documents, length))
        self.blocks, self.read = blocks, {}
        self.scores = np.zeros(len(self.ids), np.int64)

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their scores for a term of weight 1."""
        if i not in self.read:
            postings = np.frombuffer(self.blocks["postings"][i].as_py(), _POSTING)
            counts = postings["count"].astype(np.int64)
            counts[counts == _MANY] = self.blocks["large"][i].as_py()
            docs = self.first[i] + np.cumsum(postings["gap"], dtype=np.int64)
            self.read[i] = docs, _parts(counts, self.damping[docs])
        return self.read[i]

    def search(self, query: Query, k: int) -> None:
        """Add the segment's documents that belong to the query's ``k`` best."""
        low, high = (np.searchsorted(self.terms, query.terms, side) for side in ("left", "right"))
        found = np.flatnonzero(high > low)
        most = np.array([int(self.bounds[low[t] : high[t]].max()) * int(query.weights[t]) for t in found], np.int64)
        found, most = found[np.argsort(-most, kind="stable")], -np.sort(-most)
        rest = np.append(np.cumsum(most[::-1])[::-1], 0)  # the most that the terms from here on can add
        goal = query.best[0][0] if len(query.best) == k else 1
        essential = int(np.count_nonzero(rest[:-1] >= goal))
        scores = self.scores
        for t in found[:essential]:
            for i in range(low[t], high[t]):
                docs, parts = self.block(i)
                scores[docs] += query.weights[t] * parts
        docs = np.flatnonzero(scores)
        own = scores[docs]
        scores[docs] = 0
        for at in range(essential, len(found)):
            t = found[at]
            block = low[t] + np.searchsorted(self.first[low[t] : high[t]], docs, "right") - 1
            inside = block >= low[t]
            bound = np.where(inside, self.bounds[np.maximum(block, 0)] * query.weights[t], 0)
            near = own + bound + rest[at + 1] >= goal
            docs, own, block, inside = docs[near], own[near], block[near], inside[near]
            for i in np.unique(block[inside]):
                members, parts = self.block(i)
                mine = np.flatnonzero(block == i)
                place = np.minimum(np.searchsorted(members, docs[mine]), len(members) - 1)
                hit = members[place] == docs[mine]
                own[mine[hit]] += query.weights[t] * parts[place[hit]]
        docs, own = docs[own >= goal], own[own >= goal]
        # Of equal scores the first documents count, which have the smallest ids.
        for j in np.argsort(-own, kind="stable")[:k]:
            entry = (int(own[j]), _Last(self.ids[int(docs[j])].as_py()))
            if len(query.best) < k:
                heapq.heappush(query.best, entry)
            else:
                heapq.heappushpop(query.best, entry)


class _Last:
    """An id that sorts before smaller ones, so that the worst result of a heap is the one to drop; null is the largest."""

    def __init__(self, value: object):
        self.value = value

    def __lt__(self, other: _Last) -> bool:
        if self.value is None or other.value is None:
            return other.value is not None
        return self.value > other.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Last) and self.value == other.value


def _length_factor(words: np.ndarray, documents: int, length: int) -> np.ndarray:
    """100 for a text of average length, 10 for an empty one.  Whole numbers of any size are exact."""
    values, place = np.unique(words, return_inverse=True)
    return np.array([10 + 90 * n * documents // length for n in values.tolist()], np.int64)[place]


def _parts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + damping)


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents of ``index`` that match each query best: (query, rank, id, score).

    A term counts once per query, by weight floor(1000 ln((2N + 2) / (2 df + 1))),
    where df of N documents with terms have it.  Its occurrences in a document
    add less and less, and less in long texts.  Equal scores rank by id, nulls
    last.  Queries without a matching document are absent; repeated queries
    are answered each, in ranks of their own.

    Queries are worked off in blocks of about a million terms.  For each, the
    blocks' terms and document counts pass through the driver, and the tasks go
    through the segments one by one.
    """
    spark = index.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, first = terms_of(batch["text"])
            lists = [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "query": batch["query"], "terms": pa.array(lists, pa.list_(pa.int64()))})

    rows = queries.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("query"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["query"]
    asked = materialize(spark, rows.mapInArrow(split, f"row long, query {kind}, terms array<long>"), "queries")
    documents, length = index.where("term is null").agg(
        F.sum("documents"), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))
    ).first()
    blocks = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE))
    ids = dict(index.dtypes)["ids"][len("array<") : -1]
    found = []
    for block in range(blocks if length else 0):
        own = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)
        terms = own.select("row", F.explode("terms").alias("term"))
        used = materialize(spark, index.join(terms.select("term").distinct(), "term", "left_semi"), "postings")
        counts = materialize(spark, used.groupBy("term").agg(F.sum("documents").alias("df")), "terms")
        weighted = [
            (r["row"], r["term"], math.floor(1000 * math.log((2 * documents + 2) / (2 * r["df"] + 1))))
            for r in terms.join(counts, "term").collect()
        ]
        listed = index.where("term is null").union(used.select(index.columns))
        dealt = listed.repartition(parallelism(spark), "segment").sortWithinPartitions("segment", "term", "first")
        task = _searcher([w for w in weighted if w[2] > 0], documents, length, k)
        found.append(materialize(spark, dealt.mapInArrow(task, f"row long, id {ids}, score long"), "found"))
    if not found:
        return asked.select("query", F.lit(1).alias("rank"), F.lit(None).cast(ids).alias("id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    ranked = top_per_item(best.withColumn("unknown", F.struct(F.col("id").isNull(), "id")), "row", "unknown", "score", k)
    return ranked.join(asked.select("row", "query"), "row").select("query", F.col("position").alias("rank"), "id", "score")


def _searcher(weighted: list[tuple[int, int, int]], documents: int, length: int, k: int):
    weighted = np.array(sorted(weighted), np.int64).reshape(-1, 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = np.unique(weighted[:, 0], return_index=True)
        queries = [Query(part[:, 1], part[:, 2]) for part in np.split(weighted, first[1:])] if len(rows) else []
        schema = None
        for table in _segments(batches):
            schema = table.schema.field("ids").type.value_type
            segment = Segment(table, documents, length)
            for query in queries:
                segment.search(query, k)
        out = [(row, last.value, score) for row, query in zip(rows.tolist(), queries, strict=True) for score, last in query.best]
        if out:
            columns = zip(zip(*out, strict=True), (pa.int64(), schema, pa.int64()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["row", "id", "score"])

    return run


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Put the rows of each segment together, which follow each other."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch["segment"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and waiting[-1]["segment"][0] != batch["segment"][a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


def item_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = materialize(spark, build_index(docs), "index")
    found = search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=k)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
