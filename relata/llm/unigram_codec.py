"""Encoding texts as vocabulary pieces and decoding them without loss.

A text is cut into the pieces with the highest total log score.  Spaces
belong to the pieces (SentencePiece writes them as U+2581), a space is put
before the text, and characters outside the vocabulary become one piece per
UTF-8 byte.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.text_arrays import slices

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # how far the score of a byte-wise character lies below the lowest piece's
_REMEMBERED = 1 << 19


class DoubleArray:
    """A trie of byte strings in two arrays.

    The child of ``state`` by ``byte`` is ``base[state] + byte``, if
    ``check`` of that place names ``state``.
    """

    def __init__(self, keys: list[bytes]):
        trie: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in trie[node]:
                    trie[node][byte] = len(trie)
                    trie.append({})
                node = trie[node][byte]
            ends[node] = number
        size = 8 * len(trie) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = bytearray(size)
        used[0] = 1
        waiting = deque([(0, 0)])
        free = [1] * 257  # by number of children: where the last such node found room
        while waiting:
            node, state = waiting.popleft()
            self.value[state] = ends.get(node, -1)
            children = sorted(trie[node])
            if not children:
                continue
            at = max(free[len(children)], children[0])
            while any(used[at - children[0] + c] for c in children):
                at += 1
            free[len(children)] = at
            base = at - children[0]
            self.base[state] = base
            for byte in children:
                used[base + byte] = 1
                self.check[base + byte] = state
                waiting.append((trie[node][byte], base + byte))

    def matches(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Start, end and number of all keys found in ``data``; ``ends`` limits the match from each place."""
        start = np.arange(len(data))
        state, at = np.zeros(len(data), np.int64), start
        while len(start):
            following = self.base[state].astype(np.int64) + data[at]
            going = self.check[following] == state
            start, state, at = start[going], following[going], at[going] + 1
            number = self.value[state]
            found = number >= 0
            yield start[found], at[found], number[found]
            open_ = at < ends[start]
            start, state, at = start[open_], state[open_], at[open_]


@dataclass
class Vocabulary:
    """Pieces with log scores.  ``pieces`` holds (id, text, log score); ``byte_ids`` the 256 byte pieces."""

    pieces: list[tuple[int, str, float]]
    byte_ids: np.ndarray

    def __post_init__(self) -> None:
        texts = [text.replace(MARKER, " ") for _, text, _ in self.pieces]
        if any(re.search(r"[^ ] ", text) for text in texts):
            raise ValueError("a piece has a space after another character")
        self.ids = np.array([i for i, _, _ in self.pieces], np.int32)
        self.scores = np.array([s for _, _, s in self.pieces], np.float32)
        self.trie = DoubleArray([text.encode() for text in texts])
        self.unknown = np.float32(self.scores.min() - UNKNOWN_PENALTY)
        # No piece reaches over the start of a run of spaces, nor over a line break
        # that is in no piece: between those places texts can be cut one by one.
        apart = not any("\n" in text for text in texts)
        self.units = re.compile(r"\n| *[^ \n]+| +" if apart else r" *[^ ]+| +")
        self.bytes_of = {int(i): text.encode() for i, text in zip(self.ids, texts, strict=True)}
        self.bytes_of |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}

    @classmethod
    def from_model(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        A byte-pair model has ranks for scores, which are whole numbers.
        Their log scores follow Zipf's law: a piece's share falls as 1 / rank.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if np.array_equal(scores, np.round(scores)):
            rank = np.empty(len(scores))
            rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
            scores = -np.log(rank) - np.log(np.sum(1 / rank))
        pieces = [(i, model.id_to_piece(i), float(s)) for i, s in zip(plain, scores, strict=True)]
        return cls(pieces, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32))

    def segment(self, units: list[str]) -> list[bytes]:
        """The best pieces of each unit, as the bytes of 32-bit ids: Viterbi search over all units at once."""
        encoded = [u.encode() for u in units]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        sizes = np.array([len(u) for u in encoded])
        last = np.cumsum(sizes)
        first = last - sizes
        found = list(self.trie.matches(data, np.repeat(last, sizes)))
        start, end, number = (np.concatenate([x[i] for x in found]) for i in range(3))
        # Characters that are no piece: a step for each byte, the first with the score.
        opens = (data & 0xC0) != 0x80
        places = np.flatnonzero(opens)
        known = np.zeros(len(data), bool)
        known[start[end == np.append(places[1:], len(data))[np.cumsum(opens) - 1][start]]] = True
        loose = np.flatnonzero(~known[places[np.cumsum(opens) - 1]])
        start, end = np.concatenate([start, loose]), np.concatenate([end, loose + 1])
        piece = np.concatenate([self.ids[number], self.byte_ids[data[loose]]])
        score = np.concatenate([self.scores[number], np.where(opens[loose], self.unknown, np.float32(0))])

        # Places in the units are kept apart by one: each unit has an end of its own.
        unit = np.repeat(np.arange(len(units)), sizes)[start]
        depth = start - first[unit]
        order = np.argsort(depth.astype(np.uint16) if sizes.max() < 1 << 16 else depth, kind="stable")
        start, end, piece, score = (start + unit)[order], (end + unit)[order], piece[order], score[order]
        best = np.full(len(data) + len(units), -np.inf, np.float32)
        best[first + np.arange(len(units))] = 0
        came, chosen = np.zeros(len(best), np.int64), np.zeros(len(best), np.int32)
        cuts = np.flatnonzero(np.diff(depth[order], prepend=-1))
        for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(start)], strict=True):
            total = best[start[low:high]] + score[low:high]
            better = total > best[end[low:high]]
            to = end[low:high][better]
            best[to], came[to], chosen[to] = total[better], start[low:high][better], piece[low:high][better]

        on_path = np.zeros(len(best), bool)
        at, begin = last + np.arange(len(units)), first + np.arange(len(units))
        while len(at):
            on_path[at] = True
            at = came[at]
            going = at > begin
            at, begin = at[going], begin[going]
        ids = chosen[on_path].tobytes()
        stops = 4 * np.cumsum(on_path)[last + np.arange(len(units))]
        return [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def decode(self, ids: list[int]) -> str:
        """The text of pieces made by encoding, without the space put before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")[1:]


class Encoder:
    """Encodes texts and remembers the pieces of recent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        units = [None if t is None else self.vocabulary.units.findall(f" {t}") if t else [] for t in texts]
        needed = set().union(*filter(None, units))
        if len(self.known) + len(needed) > _REMEMBERED:
            self.known.clear()
        if new := list(needed - self.known.keys()):
            self.known.update(zip(new, self.vocabulary.segment(new), strict=True))
        return [None if u is None else np.frombuffer(b"".join(map(self.known.__getitem__, u)), np.int32) for u in units]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, pieces, restored)``: each text's piece ids, and whether decoding them gives the text again.

    Null texts have null pieces, empty ones none; both count as restored.
    Repeated rows are encoded each time.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            texts = batch["text"].to_pylist()
            found = encoder.encode(texts)
            restored = [t is None or encoder.vocabulary.decode(p.tolist()) == t for t, p in zip(texts, found, strict=True)]
            yield pa.record_batch([batch["id"], pa.array(found, pa.list_(pa.int32())), pa.array(restored)], ["id", "pieces", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, pieces array<int>, restored boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(id, text)`` from the ``id`` and ``pieces`` of :func:`encode_documents`."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if p is None else shared.value.decode(p) for p in batch["pieces"].to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "pieces").mapInArrow(decode, f"id {dict(encoded.dtypes)['id']}, text string")


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 32,000-piece vocabulary in ``folder`` or in the one that TOKENIZER_DIR names."""
    return Vocabulary.from_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text as vocabulary pieces."""
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
    return found.select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces", "restored")
