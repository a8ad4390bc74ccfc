"""Finding and removing benchmark text in training documents."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.text_arrays import byte_class, slices, utf8, word_hashes, word_spans
from relata.sources.store import materialize

_PIECE = 2 << 20  # bytes of text searched at once
_WORD = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each lower-cased word, and each text's first word."""
    data, offsets = utf8(texts)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, _WORD)
    return word_hashes(data, starts, ends), starts, ends, first


class ItemAutomaton:
    """A suffix automaton over the words of many test items.

    Each state stands for the word sequences that end at the same places of
    the items.  Feeding a document's words keeps track of the longest
    sequence of items that ends at each word.
    """

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: list[tuple[tuple[int, str], ...]] = [()]  # short items that end in the state: words and id
        self.shortest = window
        self._texts: list[tuple[str, list[int]]] = []

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence of ``last`` followed by ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:  # it also stands for longer sequences: part them
            copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
            self.link[target] = copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def add(self, item: str, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)
        self._texts.append((item, words))

    def finish(self) -> ItemAutomaton:
        """Note which items each state's sequences belong to."""
        self.items = [set() for _ in self.next]
        whole: dict[int, list[tuple[int, str]]] = {}
        for item, words in self._texts:
            state = 0
            for word in words:
                state = at = self.next[state][word]
                while at > 0 and item not in self.items[at]:
                    self.items[at].add(item)
                    at = self.link[at]
            if 0 < len(words) < self.window:
                whole.setdefault(state, []).append((len(words), item))
                self.shortest = min(self.shortest, len(words))
        self.whole = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = (*whole.get(state, ()), *self.whole[self.link[state]])
        self._texts = []
        return self

    def match(self, words: list[int], hit: np.ndarray, found: set[str]) -> None:
        """Mark in ``hit`` the words inside occurring windows and add those windows' items."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                at = state
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                hit[i - self.window + 1 : i + 1] = True
                # A state's items are those of all its sequences that long
                # items hold; a shorter item has only its own window.
                found.update(self.items[at])
            for size, item in self.whole[state]:
                if size <= length:
                    hit[i - size + 1 : i + 1] = True
                    found.add(item)


def automata(items: Iterable[tuple[str, str | None]], window: int, most_words: int) -> Iterator[tuple[np.ndarray, ItemAutomaton]]:
    """Automata over up to ``most_words`` words of items each (or one longer item), with their sorted word hashes."""

    def built(part: list[tuple[str, np.ndarray]]) -> tuple[np.ndarray, ItemAutomaton]:
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[w for _, w in part]]))
        automaton = ItemAutomaton(window)
        for item, words in part:
            automaton.add(item, np.searchsorted(known, words).tolist())
        return known, automaton.finish()

    part: list[tuple[str, np.ndarray]] = []
    size = 0
    for item, text in items:
        words = normal_words(pa.array([text], pa.string()))[0]
        if part and size + len(words) > most_words:
            yield built(part)
            part, size = [], 0
        part.append((item, words))
        size += len(words)
    if size:
        yield built(part)


@lru_cache(maxsize=1)
def _loaded(shard: Broadcast) -> tuple[np.ndarray, ItemAutomaton]:
    """One automaton at a time, kept for the next texts if it is the only one."""
    return pickle.loads(shard.value)


def _matches(words: np.ndarray, first: np.ndarray, shards: list[Broadcast]) -> tuple[np.ndarray, list[set[str]]]:
    """Which words are hit, and each text's items."""
    hit, found = np.zeros(len(words), bool), [set() for _ in first[1:]]
    for shard in shards:
        known, automaton = _loaded(shard)
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        # Only unbroken runs of words that the items use can hold a window.
        inside = known[place] == words
        begins, ends = inside.copy(), inside.copy()
        cuts = first[(first > 0) & (first < len(words))]
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        long = ends - begins >= automaton.shortest
        text = np.searchsorted(first, begins[long], "right") - 1
        for begin, end, i in zip(begins[long].tolist(), ends[long].tolist(), text.tolist(), strict=True):
            automaton.match(place[begin:end].tolist(), hit[begin:end], found[i])
    return hit, found


def _without(text: str | None, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str | None:
    """The text without the byte ranges from the first to the last word of each hit run."""
    if text is None or not hit.any():
        return text
    edges = np.diff(hit.astype(np.int8), prepend=0, append=0)
    data, out, at = text.encode(), [], 0
    for begin, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        out.append(data[at : starts[begin]])
        at = ends[end - 1]
    return b"".join([*out, data[at:]]).decode()


def compiled(items: DataFrame, window: int, most_words: int) -> DataFrame:
    """The automata of all ``(id, text)``, each a row with the column ``automaton``; tasks build them."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), t.as_py()) for batch in batches for i, t in zip(*batch.columns, strict=True))
        for shard in automata(rows, window, most_words):
            yield pa.record_batch([pa.array([pickle.dumps(shard)], pa.binary())], ["automaton"])

    size = items.agg(F.sum(F.octet_length(items.columns[1]))).first()[0] or 0
    # Few tasks make few automata, and every document has to pass through each.
    few = items.distinct().coalesce(1 + size // (8 * most_words))
    return materialize(items.sparkSession, few.mapInArrow(build, "automaton binary"), "automata")


def _rounds(shards: DataFrame, most_bytes: int) -> Iterator[list[Broadcast]]:
    """Send the automata to the workers, up to ``most_bytes`` (or one larger automaton) in each round."""
    sent: list[Broadcast] = []
    size = 0
    for row in shards.toLocalIterator():
        data = bytes(row["automaton"])
        if sent and size + len(data) > most_bytes:
            yield sent
            sent, size = [], 0
        sent.append(shards.sparkSession.sparkContext.broadcast(data))
        size += len(data)
    yield sent


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    most_words: int = 100_000,
    with_text: bool = True,
    most_bytes: int = 128 << 20,
) -> DataFrame:
    """Find the test items whose word windows occur in each document.

    Words are runs of digits, letters and non-ASCII characters, lower-cased
    (A-Z).  A window is ``window`` consecutive words of an item, or the whole
    item if it has fewer words.  Returns one row per input row: ``id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (ids as sorted strings) and ``clean_text``, the text without
    the hit words and what stands between them (left out unless
    ``with_text``).

    Null and empty texts have no words, null or empty items no windows, and
    repeated items count once.  Items without an id are found but not listed.
    Other columns are not read.

    Tasks compile the items into automata of at most ``most_words`` words
    each, and a task that searches documents holds one of them at a time.
    The workers get ``most_bytes`` of compiled automata at once.  Where there
    are more, the documents are searched in several rounds, each of which
    writes what it has found so far.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(texts.dtypes)["id"]

    def searched(batches: Iterator[pa.RecordBatch], shards: list[Broadcast]) -> Iterator[tuple]:
        size = _PIECE * max(1, min(len(shards), 16))  # loading an automaton pays for many texts
        for batch in (piece for whole in batches for piece in slices(whole, "text", size)):
            words, starts, ends, first = normal_words(batch["text"])
            hit, found = _matches(words, first, shards)
            if "hit" in batch.schema.names:
                hit |= np.frombuffer(b"".join(batch["hit"].to_pylist()), bool)
                found = [own | set(before) for own, before in zip(found, batch["items"].to_pylist(), strict=True)]
            yield batch, starts, ends, first, hit, found

    def search(shards: list[Broadcast]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, _, _, first, hit, found in searched(batches, shards):
                marks = pa.array([hit[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
                listed = pa.array([list(own) for own in found], pa.list_(pa.string()))
                yield pa.record_batch([batch["id"], batch["text"], marks, listed], ["id", "text", "hit", "items"])

        return run

    def report(shards: list[Broadcast]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, starts, ends, first, hit, found in searched(batches, shards):
                sums = np.concatenate([[0], np.cumsum(hit)])
                listed = [sorted(x for x in own if x is not None) for own in found]
                out = {
                    "id": batch["id"],
                    "n_words": pa.array(np.diff(first)),
                    "n_hit": pa.array(sums[first[1:]] - sums[first[:-1]]),
                    "items": pa.array(listed, pa.list_(pa.string())),
                }
                if with_text:
                    _, offsets = utf8(batch["text"])
                    places = zip(batch["text"], first[:-1], first[1:], offsets[:-1], strict=True)
                    clean = [_without(t.as_py(), hit[a:b], starts[a:b] - o, ends[a:b] - o) for t, a, b, o in places]
                    out["clean_text"] = pa.array(clean, pa.string())
                yield pa.RecordBatch.from_pydict(out)

        return run

    rounds = _rounds(compiled(items.select(F.col(item_col).cast("string"), item_text_col), window, most_words), most_bytes)
    shards = next(rounds)
    for following in rounds:
        found = texts.mapInArrow(search(shards), f"id {id_type}, text string, hit binary, items array<string>")
        texts = materialize(spark, found, "searched")
        for shard in shards:
            shard.unpersist()
        shards = following
    return texts.mapInArrow(report(shards), f"id {id_type}, n_words long, n_hit long, items array<string>" + ", clean_text string" * with_text)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items, with_text=False).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
