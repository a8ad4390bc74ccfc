"""Chat turns from plain transcripts with all kinds of speaker markers, or none.

Each line of a transcript is one step of a hidden Markov model whose states
are a role and whether the line opens a turn.  What is seen of a line is its
speaker marker or another name with a colon, if any, its length, whether it asks a question and whether a
blank line stands before it.  The likeliest sequence of states gives the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that stand for a speaker at the start of a line, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
}
ROLES = tuple(SPEAKERS)
MARKERS = tuple(word for words in SPEAKERS.values() for word in words)
_MARKER = re.compile(rf"\s*[\[<(*#]*\s*({'|'.join(MARKERS)})\s*[\])*>]*\s*[:>\])]+[*]*\s*", re.I)
# Up to three words and a colon at the start of a line may name any other speaker.
_NAME = re.compile(r"\s*[\[<(*#]*\s*[^\W\d_][\w.'-]*(?: [\w.'-]+){0,2}\s*[\])>*]*\s*:[*]*\s+")
_LENGTHS = (40, 120, 400, 1000)
_FEATURES = (len(MARKERS) + 2, len(_LENGTHS) + 1, 2, 2)
_SMOOTHING = 0.5
_MARKER_PRIOR = 20  # lines that a speaker's word counts for its role before any is seen
_UNMARKED_PRIOR = 200  # lines without a marker that go on with a turn


def observed(text: str | None) -> list[tuple[str, str, tuple[int, int, int, int]]]:
    """Every line that isn't blank, whole and without its marker, and what is seen of it."""
    out, blank = [], 0
    for line in re.split(r"\r?\n", text or ""):
        if not line.strip():
            blank = 1
            continue
        found = _MARKER.match(line)
        marker = MARKERS.index(found[1].lower()) + 1 if found else 0
        if not found and (found := _NAME.match(line)):
            marker = len(MARKERS) + 1
        rest = line[found.end() :] if found else line
        size = sum(len(rest) > most for most in _LENGTHS)
        out.append((line, rest, (marker, size, int(rest.rstrip().endswith("?")), blank)))
        blank = 0
    return out


@dataclass
class RoleModel:
    """Log probabilities: first state, next state given the last, and each feature given the state."""

    first: np.ndarray
    following: np.ndarray
    features: list[np.ndarray]

    def states(self, seen: list[tuple[int, int, int, int]]) -> list[int]:
        """The likeliest states (twice the role's number, plus one if the line goes on with a turn)."""
        likely = sum(table[:, [s[i] for s in seen]] for i, table in enumerate(self.features)).T
        score, back = self.first + likely[0], []
        for step in likely[1:]:
            ways = score[:, None] + self.following
            back.append(ways.argmax(0))
            score = ways.max(0) + step
        path = [int(score.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """``(role, text)`` of each turn."""
        lines = observed(text)
        turns: list[tuple[str, list[str]]] = []
        for (line, rest, _), state in zip(lines, self.states([s for *_, s in lines]) if lines else [], strict=True):
            if state % 2 == 0:
                turns.append((ROLES[state // 2], [rest]))
            else:  # what looks like a marker here belongs to the text
                turns[-1][1].append(line)
        return [(role, "\n".join(part).strip()) for role, part in turns]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Estimate the model from transcripts whose turns are known.

    ``labelled`` has ``text`` and ``roles``: for each line of the text that
    isn't blank, the role where it opens a turn and null where it goes on
    with one.  Texts with another number of lines, or that begin without a
    role, are passed over.  Only counts per state and feature leave the
    executors.
    """
    columns = "kind int, a int, b int, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[int, int, int], int] = {}
            for text, roles in zip(batch["text"].to_pylist(), batch["roles"].to_pylist(), strict=True):
                seen = [s for *_, s in observed(text)]
                if not seen or len(seen) != len(roles or []) or roles[0] not in ROLES:
                    continue
                last = state = -1
                for features, role in zip(seen, roles, strict=True):
                    state = 2 * ROLES.index(role) if role in ROLES else last // 2 * 2 + 1
                    for key in [(-1, last, state), *((i, state, value) for i, value in enumerate(features))]:
                        rows[key] = rows.get(key, 0) + 1
                    last = state
            table = [(*key, n) for key, n in rows.items()]
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64())
            arrays = [pa.array([r[i] for r in table], k) for i, k in enumerate(kinds)]
            yield pa.record_batch(arrays, ["kind", "a", "b", "n"])

    sums = labelled.select("text", "roles").mapInArrow(count, columns).groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))
    size = 2 * len(ROLES)
    steps, tables = np.full((size + 1, size), _SMOOTHING), [np.full((size, n), _SMOOTHING) for n in _FEATURES]
    for role, words in enumerate(SPEAKERS.values()):
        tables[0][2 * role, [MARKERS.index(w) + 1 for w in words]] += _MARKER_PRIOR
        tables[0][2 * role, -1] += _MARKER_PRIOR * (role > 0)  # persons have names of their own, the system doesn't
        tables[0][2 * role + 1, 0] += _UNMARKED_PRIOR
    steps[-1, 1::2] = 1e-9  # nothing goes on before the first turn
    for kind, a, b, n in sums.collect():
        (steps if kind < 0 else tables[kind])[a, b] += n
    for role in range(len(ROLES)):  # a turn goes on only with its own role
        others = [s for s in range(size) if s // 2 != role]
        steps[others, 2 * role + 1] = 1e-9
    steps, *tables = (np.log(t / t.sum(1, keepdims=True)) for t in (steps, *tables))
    return RoleModel(steps[-1], steps[:-1], tables)


def format_chats(transcripts: DataFrame, model: RoleModel, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """``(id, turns, chat)``: the recovered turns, and their canonical text.

    Each turn is written as ``<|role|>``, a line break, its text and
    ``<|end|>``.  Markers that open a turn and blank lines are dropped.  Null, empty and
    blank transcripts have no turns and an empty chat; repeated rows are
    formatted each time.  Other columns are not read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [[{"role": r, "text": t} for r, t in model.turns(text.as_py())] for text in batch["text"]]
            yield pa.record_batch([batch["id"], pa.array(found, turn)], ["id", "turns"])

    rows = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parsed = rows.mapInArrow(parse, f"id {dict(rows.dtypes)['id']}, turns array<struct<role:string,text:string>>")
    written = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>")))
    return parsed.withColumn("chat", F.array_join(written, "\n"))
