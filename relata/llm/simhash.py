"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into three segments.  A pair with at most four differing
bits has two segments that together differ in at most two, as four errors
counted over all three pairs of segments make eight.  For such a pair of
segments there is a value in the middle, one bit or less away from both
fingerprints.  The (23, 12) Golay code is perfect: every 23-bit word has
exactly one codeword within three bits.  So each fingerprint is listed under
the codewords nearest to its two segments and to all their values one bit
away, about ten keys of 24 bits, and the pair meets under the key of the
middle value.  The bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.linked_groups import links_within_keys
from relata.operators.graphs import components
from relata.sources.store import materialize

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
MOST_BITS = 4
_GOLAY_GENERATOR = 0b101011100011
_SHINGLES_AT_ONCE = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@cache
def nearest_codeword() -> np.ndarray:
    """For each 23-bit word, the number (0 to 4095) of the only Golay codeword within three bits."""
    message = np.arange(4096, dtype=np.int64)
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= np.where(message >> bit & 1, _GOLAY_GENERATOR << bit, 0)
    out = np.zeros(1 << 23, np.int16)
    for errors in range(4):
        for bits in combinations(range(23), errors):
            out[codewords ^ sum(1 << b for b in bits)] = message
    return out


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all word shingles."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, count, _SHINGLES_AT_ONCE):
        end = min(count, begin + _SHINGLES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(begin, end)], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(key, place in prints)`` under which the fingerprints are listed, each once."""
    nearest = nearest_codeword()
    own, near = [], []
    for low, width in SEGMENTS:
        value = (prints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        own.append(nearest[value].astype(np.int64))
        flips = np.concatenate([[0], 1 << np.arange(width)])
        near.append(nearest[value[:, None] ^ flips].astype(np.int64))
    found = []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        pairs = np.concatenate([near[i] << 12 | own[j][:, None], own[i][:, None] << 12 | near[j]], axis=1)
        pairs.sort(axis=1)
        fresh = np.diff(pairs, axis=1, prepend=-1) > 0
        found.append((pairs[fresh] | number << 24, np.nonzero(fresh)[0]))
    return np.concatenate([k for k, _ in found]), np.concatenate([p for _, p in found])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, most_bits: int = MOST_BITS
) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by links of few differing bits.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A text of
    fewer words than a shingle is one shingle; null, empty and blank texts
    have fingerprint 0 and link like any other.  Returns one row per input
    row: ``id``, ``fingerprint`` (long) and ``component``, the smallest id
    reachable over links of at most ``most_bits`` (up to 4) bits, itself
    included.  Null ids are passed over in that choice; a group without any
    id has a null component.  Other columns are not read.

    Only different fingerprints are compared, so exact copies cost nothing.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find links of up to {MOST_BITS} bits, not {most_bits}")
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch([batch["id"], pa.array(found, pa.int64())], ["id", "fingerprint"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            keys, place = keys_of(own)
            yield pa.record_batch([pa.array(keys), pa.array(own[place])], ["key", "item"])

    def alike(prints: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= most_bits

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    printed = materialize(spark, rows.mapInArrow(prints, f"id {id_type}, fingerprint long"), "fingerprints")
    distinct = materialize(spark, printed.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprints")
    keys_each = 30
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), distinct.count() * keys_each // 1_000_000 + 1
    )
    members = distinct.select("fingerprint").mapInArrow(listed, "key long, item long")
    groups = components(links_within_keys(members, partitions, alike))
    joined = distinct.join(groups, distinct["fingerprint"] == groups["item"], "left")
    joined = joined.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    smallest = joined.groupBy("group").agg(F.min("least").alias("component"))
    named = materialize(spark, joined.join(smallest, "group").select("fingerprint", "component"), "fingerprints")
    return printed.join(named, "fingerprint").select("id", "fingerprint", "component")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
