"""Removal of lines that repeat an earlier line of the corpus up to a few edits.

Two lines within k edits: cut the one that is not longer into k + 1 segments,
and at least one segment survives the edits unchanged.  So every line is
listed under its own segments and under those of its substrings that could
be such a segment of a line up to k characters shorter; how far a segment can
have moved is known from its place and from the lengths.  Lines that meet
under a segment are compared with a banded edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.carried import packed, unpacked
from relata.llm.linked_groups import links_within_keys
from relata.operators.graphs import components
from relata.sources.store import materialize, with_row_keys

SPACE = " \t\x0b\x0c\r"
_CELLS = 1 << 21  # characters compared at once
SAMPLE_TEXTS = 10_000  # texts that are searched for common segments
COMMON_LINES = 8  # lines of the sample that make a segment common
MOST_COMMON = 10_000  # common segments that every task is told of


def long_lines(text: str | None, least_chars: int) -> Iterator[tuple[int, str, int]]:
    """Place, text without outer white space, and 64-bit hash of the lines that are long enough."""
    for number, line in enumerate((text or "").split("\n")):
        line = line.strip(SPACE)
        if len(line) >= least_chars:
            yield number, line, int.from_bytes(xxhash.xxh64_digest(line.encode()), "big", signed=True)


@lru_cache(maxsize=4096)
def _segments(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Start, end and mark of the substrings under which a line of ``length`` characters is listed.

    The mark tells the segment's number and the length of the line that it is a segment of.
    """
    found = []
    parts = edits + 1
    for shorter in range(edits + 1):
        cut = length - shorter
        start = 0
        for part in range(parts):
            size = cut // parts + (part >= parts - cut % parts)
            # Edits before the segment shift it by as many places at most, and so do
            # those after it, counted from the end.
            low = max(start - part, start + shorter - (edits - part), 0)
            high = min(start + part, start + shorter + (edits - part), length - size)
            found += [(at, at + size, cut * parts + part) for at in range(low, high + 1)]
            start += size
    return found


def segment_keys(line: str, edits: int) -> set[int]:
    """Hashes of the segments under which a line is listed, with their number and line length."""
    segments = _segments(len(line), edits)
    if line.isascii():
        data = line.encode()
        return {xxhash.xxh64_intdigest(data[start:end], mark) for start, end, mark in segments}
    return {xxhash.xxh64_intdigest(line[start:end].encode(), mark) for start, end, mark in segments}


def _signatures(lines: np.ndarray) -> np.ndarray:
    """64 parities of character counts: an edit changes two of them at most."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    bits = np.uint64(1) << (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58))
    starts = np.cumsum([0, *map(len, lines[:-1])])
    return np.bitwise_xor.reduceat(bits, starts)


def within_edits(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """Which pairs of lines are at most ``edits`` insertions, deletions or replacements apart.

    Bit d of a register stands for the diagonal where b is d - ``edits``
    characters ahead of a; register e holds the diagonals reachable with up
    to e edits.  All pairs advance together, one character of a at a time.
    """
    lengths = np.array([[len(x), len(y)] for x, y in zip(a, b, strict=True)])
    longest = lengths[:, 0].max()
    width = 2 * edits + 1
    first = np.zeros((len(a), longest), np.uint32)
    second = np.full((len(a), longest + width), 0xFFFFFFFF, np.uint32)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        first[i, : len(x)] = np.frombuffer(x.encode("utf-32-le"), np.uint32)
        y = y[: longest + width - edits]
        second[i, edits : edits + len(y)] = np.frombuffer(y.encode("utf-32-le"), np.uint32)
    band = (1 << width) - 1
    reach = [np.full(len(a), (1 << edits) * ((2 << e) - 1) & band, np.int64) for e in range(edits + 1)]
    final = [r.copy() for r in reach]
    for i in range(longest):
        same = np.zeros(len(a), np.int64)
        for d in range(width):
            same |= (second[:, i + d] == first[:, i]).astype(np.int64) << d
        new = [reach[0] & same]
        for e in range(1, edits + 1):
            fewer = reach[e - 1]
            new.append((reach[e] & same | fewer | fewer >> 1 | new[e - 1] << 1) & band)
        reach = new
        ended = lengths[:, 0] == i + 1
        final[edits][ended] = reach[edits][ended]
    ahead = lengths[:, 1] - lengths[:, 0] + edits
    return (ahead >= 0) & (ahead < width) & (final[edits] >> np.clip(ahead, 0, width) & 1 == 1)


def similar_lines(lines: np.ndarray, left: np.ndarray, right: np.ndarray, edits: int) -> np.ndarray:
    """Which pairs of places in ``lines`` hold lines within ``edits`` edits."""
    out = np.zeros(len(left), bool)
    if not len(left):
        return out
    lengths, marks = np.array([*map(len, lines)]), _signatures(lines)
    close = np.abs(lengths[left] - lengths[right]) <= edits
    close &= np.bitwise_count(marks[left] ^ marks[right]) <= 2 * edits
    at = np.flatnonzero(close)
    at = at[np.argsort(lengths[left[at]])]
    while len(at):
        take = max(1, min(len(at), _CELLS // int(lengths[left[at[-1]]] + 1)))
        now, at = at[-take:], at[:-take]
        out[now] = within_edits(lines[left[now]].tolist(), lines[right[now]].tolist(), edits)
    return out


def _common_keys(texts: DataFrame, listed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(key, common)``: keys under which several lines of a sample of the texts are listed, the most common ones.

    They only decide how rows are dealt to tasks, never which lines are compared.
    """
    count = texts.count()
    some = texts.sample(min(1.0, SAMPLE_TEXTS / count), seed=1) if count else texts
    found = listed(some).distinct().groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") >= COMMON_LINES)
    found = found.orderBy(F.desc("lines")).limit(MOST_COMMON).select("key", F.lit(True).alias("common"))
    return materialize(texts.sparkSession, found, "keys")


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, least_chars: int = 20
) -> DataFrame:
    """``(id, lines)``: the numbers (from 0) of each document's lines that repeat an earlier line.

    Lines are compared without outer white space; blank ones are left alone.
    Lines connected by steps of up to ``edits`` edits form a class; those of
    fewer than ``least_chars`` characters, where few edits make another word,
    only with lines that equal them.  Of each class the first line
    stays: the one of the smallest id (null counts as smallest), then of the
    smallest line number.  Documents without repeated lines, null and empty
    texts are absent.  Rows that share an id lose the same lines.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, n, item) for i, t in enumerate(batch["text"]) for n, _, item in long_lines(t.as_py(), 1)]
            place, number, item = zip(*rows, strict=True) if rows else ([], [], [])
            ids = batch["id"].take(pa.array(place, pa.int64()))
            yield pa.record_batch([ids, pa.array(number, pa.int32()), pa.array(item, pa.int64())], ["id", "line", "item"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = {item: line for t in batch["text"] for _, line, item in long_lines(t.as_py(), least_chars)}
            keys = [(key, item) for item, line in distinct.items() for key in segment_keys(line, edits)]
            key, item = zip(*keys, strict=True) if keys else ([], [])
            yield pa.record_batch([pa.array(np.array(key, np.uint64).view(np.int64)), pa.array(item, pa.int64())], ["key", "item"])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = {item: line for t in batch["text"] for _, line, item in long_lines(t.as_py(), least_chars)}
            yield pa.record_batch(
                [pa.array(distinct.keys(), pa.int64()), pa.array(distinct.values(), pa.string())], ["item", "value"]
            )

    def compare(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return similar_lines(found, left, right, edits)

    id_type = dict(texts.dtypes)["id"]
    seen = materialize(spark, texts.mapInArrow(occurrences, f"id {id_type}, line int, item long"), "lines")

    def keys_of(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(listed, "key long, item long")

    keys = keys_of(texts).join(F.broadcast(_common_keys(texts, keys_of)), "key", "left")
    # A common key is known to have several lines, so its rows need not meet: each line of it is a group of its own.
    group = Window.partitionBy("key", F.when(F.col("common"), F.col("item")))
    keys = keys.withColumns({"low": F.min("item").over(group), "high": F.max("item").over(group)})
    members = keys.where("common or low < high").select("key", "item").distinct()
    members = materialize(spark, members, "lines")
    values = texts.mapInArrow(lines, "item long, value string").join(members.select("item").distinct(), "item", "left_semi")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links_within_keys(members.join(values.dropDuplicates(["item"]), "item"), partitions, compare)
    groups = components(links)

    firsts = seen.groupBy("item").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("times"))
    classed = firsts.join(groups, "item", "left").where("times > 1 or component is not null")
    classed = materialize(spark, classed.withColumn("component", F.coalesce("component", "item")), "lines")
    stays = classed.groupBy("component").agg(F.min("first").alias("stays"))
    stays = materialize(spark, classed.join(stays, "component").select("item", "stays"), "lines")
    gone = seen.join(stays, "item").where(~F.struct("id", "line").eqNullSafe(F.col("stays")))
    return gone.groupBy("id").agg(F.collect_set("line").alias("lines"))


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names; all columns and other lines stay as they are."""
    lines = removed.select(F.col("id").alias("_id"), F.col("lines").alias("_lines"))
    joined = docs.join(lines, docs[id_col].eqNullSafe(lines["_id"]), "left")
    return joined.select(*[_cut(text_col) if c == text_col else docs[f"`{c}`"] for c in docs.columns])


def _cut(text_col: str) -> Column:
    kept = F.filter(F.split(text_col, "\n"), lambda _, number: ~F.array_contains("_lines", number))
    return F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(text_col)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines; of rows that share an id or have none, each is a document of its own."""
    rows = with_row_keys(docs.sparkSession, packed(docs, id_col, text_col), F.col(id_col))
    cleaned = without_lines(rows, repeated_lines(rows, "_row", text_col), "_row", text_col)
    return unpacked(cleaned, docs.columns, id_col, text_col)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their texts without the lines that repeat an earlier line up to two edits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
