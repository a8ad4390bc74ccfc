"""Similar lines against the plain edit distance, and which lines stay."""

import random
from itertools import combinations

import numpy as np

from relata.llm.line_dedup import repeated_lines, segment_keys, similar_lines, without_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "x", "é", "\U0001f600"]) + line[at + rng.randint(0, 1) :]
    return line


def test_similar_lines_match_the_plain_distance_and_share_a_segment():
    rng = random.Random(4)
    for edits in (0, 1, 2, 3):
        lines = ["".join(rng.choices("ab é", k=rng.randint(edits + 1, 30))) for _ in range(12)]
        lines += [edited(rng, line, rng.randint(0, 4)) for line in lines * 3]
        lines = [x for x in lines if len(x) > edits]
        pairs = np.array(list(combinations(range(len(lines)), 2)))
        found = similar_lines(np.array(lines, object), pairs[:, 0], pairs[:, 1], edits)
        expected = [distance(lines[i], lines[j]) <= edits for i, j in pairs]
        assert found.tolist() == expected and any(expected)
        keys = [segment_keys(x, edits) for x in lines]
        assert all(keys[i] & keys[j] for (i, j), near in zip(pairs, expected, strict=True) if near)


def test_first_line_of_each_class_stays(spark):
    rng = random.Random(6)
    bases = ["".join(rng.choices("abcdefgh ", k=rng.randint(24, 60))).strip().ljust(22, "z") for _ in range(15)]
    texts = [None, "", "\n\n", "short\nshort"]
    for _ in range(40):
        lines = [edited(rng, rng.choice(bases), rng.choice([0, 0, 1, 2, 9])) for _ in range(rng.randint(0, 5))]
        texts.append("\n".join([*lines, "short", f"  {rng.choice(bases)} "]))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    seen = [(i, n, x.strip()) for i, t, _ in rows for n, x in enumerate((t or "").split("\n")) if x.strip()]
    group = list(range(len(seen)))
    for i, j in combinations(range(len(seen)), 2):
        a, b = seen[i][2], seen[j][2]
        if group[i] != group[j] and (a == b or min(len(a), len(b)) >= 20 and distance(a, b) <= 2):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    gone = {seen[i][:2] for i, g in enumerate(group) if g != i}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    removed = repeated_lines(docs)
    assert {(r["id"], n) for r in removed.collect() for n in r["lines"]} == gone
    for row in without_lines(docs, removed).collect():
        text = texts[row["doc_id"]]
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (row["doc_id"], n) not in gone)
        assert row["text"] == kept and row["lines"] == "x"


def test_short_lines_go_only_as_exact_copies(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nread more"), (2, " Read more\n\nend")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(2, [0])]


def test_rows_without_ids_and_empty_tables(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(None, line), (4, line + "\nend"), (4, line + "\nend")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(4, [0])]
    assert [r["text"] for r in without_lines(docs, repeated_lines(docs)).orderBy("doc_id").collect()] == [line, "end", "end"]
    assert repeated_lines(docs.limit(0)).count() == 0


def test_a_segment_shared_by_very_many_lines(spark):
    """More lines begin alike than are compared in one task; only the edited copies go."""
    rng = random.Random(8)
    bases = ["the same beginning of a line " + "".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(2500)]
    rows = [*enumerate(bases), *[(5000 + i, f"{line}!") for i, line in enumerate(bases[:50])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r["id"] for r in repeated_lines(docs).collect()} == set(range(5000, 5050))
