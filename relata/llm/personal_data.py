"""Personal data in texts, also where it is written in disguise.

Plain patterns find identifiers as they stand.  Disguised ones, such as
``name (at) example dot com`` or numbers spelled in words, are found in a
rewritten copy of the text that remembers where each of its characters came
from; what is found there is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have matched from the run's start.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_BRACKETED = r"[\[({]\s*(?:%s)\s*[\])}]\s*"
_DOT_HERE = rf"(?:{_BRACKETED % r'dot|\.'}|\sdot\s)"
_DOT = rf"(?:\s*{_DOT_HERE})"
# An "at" without brackets is a word like any other, unless a spelled dot follows.
_AT = rf"(?:{_BRACKETED % 'at|@'}|\sat\s(?=[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)+))"
_DIGIT = rf"\b(?:{'|'.join(DIGITS)})\b"
_REWRITE = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT_HERE})|(?P<plus>\bplus\s(?={_DIGIT}|[0-9]))|(?P<digit>{_DIGIT})", re.I)
# Every match of the above holds one of these; without leading white space, long runs of it take one pass.
_SIGN = re.compile(rf"[\[({{]\s*(?:at|@|dot|\.)|\sdot\s|\bplus\s|{_DIGIT}", re.I)
# Cyrillic and Greek letters that look like the Latin ones below them, and characters without width.
_ALIKE = str.maketrans("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo")
_NO_WIDTH = "​‌‍⁠﻿"
_LOOKS = re.compile(f"[{''.join(map(chr, _ALIKE))}{_NO_WIDTH}！-～\U0001d400-\U0001d7ff]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, searched from each @ so that long words cost no more than one pass."""
    done, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def plain_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap; those that fail their check are dropped."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _rewritten(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text in plain spelling; where its changed and unchanged pieces start, and their source ranges."""
    pieces, starts, begins, ends, size = [], [], [], [], 0

    def add(piece: str, begin: int, end: int) -> None:
        nonlocal size
        if begin < end:
            pieces.append(piece)
            starts.append(size)
            begins.append(begin)
            ends.append(end)
            size += len(piece)

    # Look-alikes first, one character for one; what has no width stays in place as U+200B.
    single = "".join(_single(c) for c in text) if _LOOKS.search(text) else text
    at = 0
    for m in re.finditer(f"{_REWRITE.pattern}|(?P<none>​+)", single, re.I):
        start = m.start()
        if single[start] in "[({":  # the white space before a bracket belongs to it
            start = at + len(single[at:start].rstrip())
        add(single[at:start], at, start)
        new = {"at": "@", "dot": ".", "plus": "+", "none": ""}.get(m.lastgroup)
        add(str(DIGITS.index(m[0].lower())) if new is None else new, start, m.end())
        at = m.end()
    add(single[at:], at, len(text))
    return "".join(pieces), starts, begins, ends


def _single(char: str) -> str:
    if char in _NO_WIDTH:
        return "​"
    plain = unicodedata.normalize("NFKC", char) if _LOOKS.match(char) else char
    return plain.translate(_ALIKE) if len(plain) == 1 else char


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans found only after rewriting; none that equals or lies in a plain one of its kind."""
    if not _SIGN.search(text) and (text.isascii() or not _LOOKS.search(text)):
        return []
    new, starts, begins, ends = _rewritten(text)

    def source(place: int) -> int:
        piece = bisect_right(starts, place) - 1
        # In an unchanged piece characters correspond one to one.
        size = (starts[piece + 1] if piece + 1 < len(starts) else len(new)) - starts[piece]
        return begins[piece] + (place - starts[piece] if size == ends[piece] - begins[piece] else 0)

    def source_end(place: int) -> int:
        piece = bisect_right(starts, place - 1) - 1
        size = (starts[piece + 1] if piece + 1 < len(starts) else len(new)) - starts[piece]
        return begins[piece] + place - starts[piece] if size == ends[piece] - begins[piece] else ends[piece]

    found = []
    for start, kind, end in plain_spans(new):
        begin, stop = source(start), source_end(end)
        inside = any(k == kind and a <= begin and stop <= b for a, k, b in plain)
        if not inside and text[begin:stop] != new[start:end]:
            found.append((begin, kind, stop))
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)``: emails, IP addresses, card and phone numbers in each text.

    A span has its ``kind``, ``start`` and ``end`` (code points, end
    exclusive) and whether it was ``disguised``; spans are sorted by start
    and kind.  Null and empty texts have none, repeated rows have the same.
    Other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        for batch in batches:
            out = []
            for value in batch["text"]:
                text = value.as_py() or ""
                plain = plain_spans(text)
                found = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)]
                out.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in sorted(found)])
            yield pa.record_batch([batch["id"], pa.array(out, spans)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return rows.mapInArrow(search, schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of plain identifiers of each kind, their digest, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    plain_kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(plain_kinds) - F.size(F.array_remove(plain_kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
