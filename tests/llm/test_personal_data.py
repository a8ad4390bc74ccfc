"""Plain identifiers against the bare patterns, and disguised ones at their source places.

All addresses and numbers are made up for these tests.
"""

import hashlib
import random
import time
import re

import pytest

from relata.llm.personal_data import _REWRITE, _SIGN, KINDS, disguised_spans, personal_data, personal_data_spans, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_spans_match_the_patterns():
    rng = random.Random(9)
    parts = ["a", "B.c", "@", ".", "-", " ", "+", "1", "25", "300", "é", "_", "(", "@ex.org", "4111 1111 1111 1111", "10.0.0.1", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        expected = sorted(
            (m.start(), KINDS.index(kind), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])
        )
        assert plain_spans(text) == expected, text


@pytest.mark.parametrize(
    ("text", "kind", "hidden"),
    [
        ("Write to ann.lee (at) mail (dot) example (dot) org today", "email", "ann.lee (at) mail (dot) example (dot) org"),
        ("Écris à ann at example dot org.", "email", "ann at example dot org"),
        ("So: аnn@example.org!", "email", "аnn@example.org"),
        ("ann＠example．org", "email", "ann＠example．org"),
        ("an​n@exam​ple.org", "email", "an​n@exam​ple.org"),
        ("call plus one five five five zero one two three four now", "phone", "plus one five five five zero one two three four"),
        ("card 4111 one one one 1 1111 1111 1.", "card", "4111 one one one 1 1111 1111"),
        ("host １０.0.0.1", "ip", "１０.0.0.1"),
    ],
)
def test_disguised_spans_map_back(text, kind, hidden):
    if kind == "card":
        text = text.replace(" 1.", ".")
    found = disguised_spans(text, plain_spans(text))
    assert [(KINDS[k], text[a:b]) for a, k, b in found] == [(kind, hidden)]


@pytest.mark.parametrize(
    ("hidden", "kind"),
    [
        *[(f"ann@example{a}{dot}{b}com", "email") for a, b in ("[]", "()", "{}") for dot in (".", "dot", " DOT ")],
        *[(f"ann {a}{at}{b} example.com", "email") for a, b in ("[]", "()", "{}") for at in ("@", "at", " At ")],
        ("192[.]168[.]1[.]1", "ip"),
        ("ann@example\tdot\tcom", "email"),
        ("plus 49 170 1234567", "phone"),
        ("+4917012345(six", "phone"),
    ],
)
def test_each_disguise_is_found_alone(hidden, kind):
    for text in (hidden, f"Write: {hidden}, please"):
        found = disguised_spans(text, plain_spans(text))
        assert [(KINDS[k], text[a:b]) for a, k, b in found] == [(kind, hidden)]


def test_whatever_would_be_rewritten_is_looked_at():
    rng = random.Random(3)
    parts = ["at", "dot", "plus", "six", "@", ".", " ", "\n", "[", "]", "(", ")", "{", "}", "a", "1", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(20_000)]
    assert all(_SIGN.search(text) for text in texts if _REWRITE.search(text))


def test_ordinary_text_is_left_alone():
    for text in ("Meet me at home.Then at nine or ten dot your lines", "one two three four", "Привет, мир. Она там", "ann@example.org at noon"):
        assert disguised_spans(text, plain_spans(text)) == []


def test_rows(spark):
    rows = [(1, "é ann@example.org", 0), (2, None, 0), (None, "", 0), (1, "é ann@example.org", 0), (3, "x" * 200_000 + "@", 0)]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert [(r["id"], [tuple(s) for s in r["spans"]]) for r in found] == [
        (1, [("email", 2, 17, False)]), (2, []), (None, []), (1, [("email", 2, 17, False)]), (3, [])
    ]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_counts_and_digest_of_plain_spans(spark, tmp_path):
    rows = [(1, "a@x.org b@x.org 10.0.0.1 c (at) x (dot) org +1 555 010 0199"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in personal_data_spans(spark, str(tmp_path)).collect()}
    plain = "email:0:7,email:8:15,ip:16:24,phone:44:59"
    spans = "email:0:7,email:8:15,ip:16:24,email:25:43,phone:44:59"
    assert found[1] == (2, 1, 0, 1, hashlib.sha256(plain.encode()).hexdigest(), spans)
    assert found[2] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_very_long_numbers_and_spaces():
    """Time grows with the text only: a run of characters isn't searched anew from each of its places."""
    zeros, spaces = "0" * 5000 + "1", " " * 1_000_000
    assert plain_spans(f"{zeros}.0.0.{zeros}") == [(0, 1, 10007)]
    assert plain_spans("9" * 5000 + ".0.0.1") == []
    text = f"six{spaces}ann{spaces}(at){spaces}example dot org{spaces}"
    start = time.perf_counter()
    found = disguised_spans(text, plain_spans(text))
    assert found == [(1_000_003, 0, len(text) - 1_000_000)]
    assert time.perf_counter() - start < 5
