"""Words of whole Arrow text columns as numpy arrays.

Splitting and hashing run over the UTF-8 bytes of many documents at once, so
a batch costs a few array passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CHUNK = 1 << 20  # bytes hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)  # any odd number: it needs an inverse modulo 2**64
_POWERS: dict[str, np.ndarray] = {}


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the bytes in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(WHITE_SPACE)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``most_bytes`` of text, or one longer row."""
    _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``member`` bytes, and each text's first run (n + 1 entries).

    A run never crosses from one text into the next.
    """
    inside = member[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    begins[firsts], stops[lasts] = inside[firsts], inside[lasts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(_CHUNK + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, from running polynomial sums."""
    up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + _CHUNK, "right"))
        if j <= i:  # one word longer than a chunk
            out[i] = xxhash.xxh64_intdigest(data[low : ends[i]].tobytes())
            i += 1
            continue
        part = data[low : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        begin, end = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mixed((sums[end] - sums[begin]) * down[begin])
        i = j
    return out


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, by joining runs of doubling length."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, span, factor = None, 0, words, 1, int(_BASE)
    while True:
        if size & 1:
            out = block[:n] if out is None else out * np.uint64(factor) + block[done : done + n]
            done += span
        size >>= 1
        if not size:
            return mixed(out)
        block = block[:-span] * np.uint64(factor) + block[span:]
        span, factor = 2 * span, factor * factor % (1 << 64)


def inside_one_text(first_words: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` runs of ``size`` words lie in a single text."""
    text = np.repeat(np.arange(len(first_words) - 1), np.diff(first_words))
    return text[:count] == text[size - 1 : size - 1 + count] if count > 0 else np.zeros(0, bool)
